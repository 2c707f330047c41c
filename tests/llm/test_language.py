import random

import numpy as np
import pytest

from roadrisk.llm import language


def speech(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(words))


ONE, TWO = ["ka", "lo", "mi", "tu"], ["sch", "eit", "ung", "ber"]


def test_languages_are_told_apart_and_strangers_rejected(documents):
    rng = random.Random(1)
    taught = documents([speech(rng, (ONE, TWO)[k % 2], 80) for k in range(60)] + [None, "x"],
                       ["one", "two"] * 30 + ["one", None])
    texts = [speech(rng, ONE, 50), speech(rng, TWO, 50), None, "", "12 #!", speech(rng, ["жы", "що"], 100),
             speech(rng, ONE, 30_000)]
    docs = documents(texts).selectExpr("*", "'x' as lang_pred", "'y' as limit")
    got = {r.doc_id: r for r in language.identify_languages(docs, taught).collect()}
    assert [got[k].lang_pred for k in (0, 1, 2, 3, 4, 6)] == ["one", "two", "und", "und", "und", "one"]
    assert [got[k].lang_rejected for k in range(7)] == [False, False, True, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_labelled_texts_do_not_switch_rejection_off(documents):
    rng = random.Random(5)
    # Three languages in the same letters, made up for the test; the third is never taught.
    three = ["kal", "omi", "tul", "ami"]
    texts = [speech(rng, (ONE, TWO)[k % 2], 80) for k in range(400)]
    langs = ["one", "two"] * 200
    odd = [speech(rng, TWO, 80), "".join(rng.choices("kalomitu ", k=600))]
    taught = documents(texts + odd, langs + ["one", "one"])
    docs = documents([speech(rng, three, 80) for _ in range(20)] + [speech(rng, ONE, 80) for _ in range(20)])
    got = {r.doc_id: r.lang_rejected for r in language.identify_languages(docs, taught).collect()}
    assert all(got[k] for k in range(20)) and not any(got[k] for k in range(20, 40))


def test_nothing_to_learn_from(documents):
    docs = documents(["some text", None])
    got = sorted(language.identify_languages(docs, docs).collect())
    assert [(r.lang_pred, r.lang_rejected) for r in got] == [("und", False), ("und", True)]
    assert not language.identify_languages(documents([]), documents([])).collect()


@pytest.mark.parametrize("context", ["", "k", "ka", "kal", "lom"])
def test_chances_after_a_context_add_up(context):
    rng = random.Random(3)
    model = language.CharacterModel.learn([speech(rng, ONE, 1) for _ in range(300)])
    total = 0.0
    for last in ["", *"kalomitu"]:
        grams, word = language._grams([context + last])
        at = np.array([np.flatnonzero(word >= 0)[-1 if not last else -2]])
        keys = [language._key(grams[n, at], n) for n in range(language.ORDER, 0, -1)]
        before = [language._key(grams[n - 1, at - 1], n) for n in range(language.ORDER, 0, -1)]
        total += 2 ** -model.bits(keys, before)[0]
    assert 0.9 < total <= 1.0001  # the rest is left for unknown characters

import math
import random
import re

import pytest

from roadrisk.llm import quality

SPACE = " \t\n\v\f\r"


def plain_measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = {}
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k:k + 5]), []).append(k)
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_follow_their_definitions(documents):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 40, "é#ß |<>\n\n é#ß |<>\n", "\xa0 \x1c b"]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) + "\n" + "".join(rng.choices("a#É9 \n,", k=50))
              for _ in range(40)]
    got = quality.judge_quality(documents(texts).selectExpr("*", "5 as n_words", "6 as row")).collect()
    assert len(got) == len(texts)
    for r in got:
        own = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert own == plain_measures(texts[r.doc_id])
        assert r.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r.base_failed and r.kept)


def test_distance_has_known_values(spark):
    df = spark.sql("select array(1D, 0D) a, array(0D, 1D) b, array(0.5D, 0.5D) c")
    row = df.select(*[quality.jensen_shannon(df[x], df[y]) for x, y in ("aa", "ab", "ac")]).first()
    expected = math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2)
    assert row[0] == 0 and row[1] == 1 and row[2] == pytest.approx(expected)


def test_noise_is_dropped_and_running_text_kept(documents):
    rng = random.Random(4)
    words = ["the", "of", "and", "to", "in", "house", "river", "walks", "green", "letter", "never", "morning"]
    good = [" ".join(rng.choices(words, k=200)).capitalize() + "." for _ in range(40)]
    noise = ["## ".join(rng.choices(words, k=200)) for _ in range(3)]
    got = {r.doc_id: r.kept for r in
           quality.judge_quality(documents(good + noise, ["en"] * 42 + [None])).collect()}
    assert all(got[k] for k in range(40)) and not any(got[k] for k in range(40, 43))
    assert not quality.judge_quality(documents([])).collect()


def test_documents_without_a_language_are_judged_by_the_nearest(documents):
    rng = random.Random(6)
    speech = {"en": "the of and to in house river walks green letter never morning".split(),
              "de": "der und nicht ein mit Haus Fluss geht Wald Brief niemals Morgen".split(),
              "es": "el los por con una casa lago camina verde carta nunca tarde".split()}
    texts = [" ".join(rng.choices(words, k=300)) for words in speech.values() for _ in range(21)]
    langs = [lang if k else None for lang in speech for k in range(21)]
    noise = "## ".join(rng.choices(speech["en"], k=300))
    got = {r.doc_id: r.kept for r in quality.judge_quality(documents([*texts, noise], [*langs, None])).collect()}
    assert all(got[k] for k in range(63)) and not got[63]


def test_every_language_is_judged_by_its_own_commonest_words(documents):
    rng = random.Random(8)
    spoken = "ka lo mi tu se kalo mitu selo tuka mise loka tumi".split()  # a language made up for the test
    strange = "ki la mo ta su kila motu sela taku misa loku tuma".split()
    texts = [" ".join(rng.choices(spoken, k=300)) for _ in range(40)]
    texts += [" ".join(rng.choices(strange, k=300)), "the " * 30, None]
    docs = documents(texts, ["xx"] * 40 + ["xx", "en", "yy"])
    words = {r.of: r.words for r in quality.common_words(docs, count=12).collect()}
    assert words == {"xx": sorted(spoken), "en": ["the"], None: sorted([*spoken, "the"])}
    got = {r.doc_id: r for r in quality.judge_quality(docs, count=12).collect()}
    assert all(got[k].kept for k in range(40)) and not got[40].kept
    assert got[40].word_distance > 0.9 and got[40].class_distance < 0.1
    assert sum(got[0].common) == 300 and got[0].common[12] == 0 and got[42].n_words == 0

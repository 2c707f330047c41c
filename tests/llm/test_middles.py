import hashlib
import random
import re

import numpy as np
import pytest

from roadrisk.llm import middles

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


@pytest.mark.parametrize("share", [0.001, 0.3, 0.7, 0.999])
def test_positions_are_selected_from_every_container(share):
    rng = np.random.default_rng(1)
    marks = rng.random(3 * middles.CONTAINER + 777) < share
    marks[middles.CONTAINER:middles.CONTAINER + 60_000] = True  # a container of few runs
    marks[2 * middles.CONTAINER:3 * middles.CONTAINER] = share > 0.5  # one that is empty or full
    held = middles.Positions()
    for start in range(0, len(marks), middles.CONTAINER):
        held.append(marks[start:start + middles.CONTAINER])
    wanted = np.flatnonzero(marks)
    assert len(held) == len(wanted)
    for rank in [0, len(wanted) - 1, *rng.integers(0, len(wanted), 500).tolist()]:
        assert held.select(rank) == wanted[rank]


def test_ends_of_tokens():
    rng = random.Random(2)
    texts = ["", "a", "-", "ab", "Hello, World", "é\U0001f642xK[`{@", "z" * 200_000, "ab " * 50_000]
    texts += ["".join(rng.choices("abYZ 1é\n", k=rng.randrange(200_000))) for _ in range(3)]
    for text in texts:
        ends = middles.token_ends(text)
        wanted = [m.end() - 1 for m in TOKEN.finditer(text)]
        assert len(ends) == len(wanted)
        for rank in {0, len(wanted) // 2, len(wanted) - 1} if wanted else ():
            assert ends.select(rank) == wanted[rank]


def plain_form(key, text):
    """The same by a list of all tokens."""
    text = text or ""
    units = TOKEN.findall(text)
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_and_restored(documents):
    rng = random.Random(3)
    texts = [None, "", "one <P> mark", "<", "<P", "S>", ">\n>", "\U0001f642" * 9, "word " * 40_000]
    texts += ["".join(rng.choices(["<", ">", "P", "S", "M", "ab", " ", "é"], k=12)) for _ in range(300)]
    docs = documents(texts).selectExpr("*", "1 as form", "2 as output")
    found = middles.fill_in_middle(docs)
    rows = found.withColumn("again", middles.restored(found["form"], found["output"])).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert tuple(r)[1:6] == plain_form(r.doc_id, texts[r.doc_id])
        assert r.again == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_rows_without_id_and_no_rows(documents):
    twice = documents(["some words here"] * 2).selectExpr("cast(null as long) as doc_id", "text")
    assert len(set(middles.fill_in_middle(twice).collect())) == 1
    assert not middles.fill_in_middle(documents([])).collect()

import random
from collections import Counter

import pytest
import xxhash

from roadrisk.llm import simhash
from roadrisk.llm.components import connected_components


def plain_fingerprint(text, size=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


TEXTS = [None, "", " \t\n", "One", "one", "one two three", "ONE two\x0bthree\x0cfour", "É é\xa0x y z",
         "a b c d e", "word " * 3000, "\x1cseparate\x1c words here now", "über Straße ß ẞ İ K"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    data = None if text is None else text.encode()
    assert simhash.fingerprint(data) == plain_fingerprint(text)


def test_votes_add_up_over_chunks(monkeypatch):
    text = " ".join(str(random.Random(k).random()) for k in range(300)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "VOTES", 7)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("cell_rows", [3, 1 << 16])
def test_groups_equal_brute_force(spark, cell_rows):
    rng = random.Random(5)
    codes = {0, (1 << 64) - 1}
    for _ in range(60):
        code = rng.getrandbits(64)
        codes.add(code)
        for _ in range(rng.randrange(6)):
            for _ in range(rng.randrange(1, 6)):
                code ^= 1 << rng.randrange(64)
            codes.add(code)
    codes = dict(enumerate(rng.sample(sorted(codes), len(codes))))
    links = [(a, b) for a in codes for b in codes
             if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    signed = [(n, c - (1 << 64) if c >> 63 else c) for n, c in codes.items()]
    df = spark.createDataFrame(signed, "node long, fingerprint long")
    found = connected_components(simhash.near_pairs(df, cell_rows=cell_rows))
    got = {n: n for n in codes} | {r.node: r.component for r in found.collect()}
    assert got == plain_groups(codes, links)


def test_components_of_chains_and_empty_tables(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {k: 0 for k in range(1, 41)} | {100: 90}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def test_near_duplicates_of_odd_documents(spark, documents):
    long_text = " ".join(f"w{k}" for k in range(3000))
    docs = documents([*TEXTS, long_text, long_text + " end", long_text]).selectExpr(
        "*", "1 as fingerprint", "2 as id", "3 as node")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS) + 3
    assert Counter(r.component_id for r in got.values())[0] == 3
    assert got[3].component_id == got[4].component_id == 3
    assert {got[len(TEXTS) + k].component_id for k in range(3)} == {len(TEXTS)}
    assert not simhash.near_duplicates(documents([])).collect()


def test_documents_without_ids(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "y"), (4, "y")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1)
                 for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, -1), (-1, 4), (4, 4)]

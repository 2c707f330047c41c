import random

import numpy as np
import pytest

from roadrisk.llm import repeats


def plain_runs(words):
    """Every run by comparing each word with the one a lag further on, for all lags."""
    found = []
    for q in range(1, len(words) // repeats.LEAST_PERIODS + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                inside = any(s <= start and start + length <= s + n for s, n, p in found if q % p == 0)
                if length >= max(repeats.LEAST_WORDS, repeats.LEAST_PERIODS * q) and not inside:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng):
    """Random words with loops of all kinds between them, some inside one another."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        words += rng.choices(range(rng.choice([2, 4, 50])), k=rng.randrange(40))
        loop = rng.choices(range(rng.choice([2, 3, 60])), k=rng.randrange(1, 30))
        if rng.random() < 0.3:
            loop = loop * 4 + rng.choices(range(5), k=3)
        words += (loop * 9)[:rng.randrange(len(loop) * 9)]
    return words


def test_runs_equal_those_of_all_lags():
    rng = random.Random(5)
    seen = 0
    for _ in range(400):
        words = made_up(rng)
        got = list(map(tuple, repeats.find_runs(np.array(words, np.int64)).tolist()))
        assert got == plain_runs(words)
        seen += len(got)
    assert seen > 300


def test_rare_words_split_until_nothing_changes():
    # 7 is frequent in the whole, but not in the part that 9 cuts off; the loop of 1, 2, 3 stays.
    words = np.array([7] + [1, 2, 3] * 9 + [9] + [7, 8] + [5] * 23)
    assert repeats.surviving_words(words).tolist() == list(range(1, 28))
    assert not len(repeats.surviving_words(np.arange(100)))
    assert not len(repeats.surviving_words(np.array([], np.int64)))


def test_documents_with_nulls_copies_and_long_texts(documents):
    loop = "so it goes on\nand "
    texts = [None, "", " \t ", "once only", loop * 8, loop * 8, "a b " * 50_000, "x y " * 24,
             "start " + "again " * 23, "start " + "again " * 24 + "end  here"]
    docs = documents(texts).selectExpr("*", "1 as runs", "2 as collapsed")
    rows = {r.doc_id: r for r in repeats.periodic_runs(docs).collect()}
    runs = {k: [tuple(run) for run in r.runs] for k, r in rows.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 40, 5)], 5: [(0, 40, 5)], 6: [(0, 100_000, 2)],
                    7: [(0, 24, 1)], 8: [], 9: [(1, 24, 1)]}
    left = [rows[k].collapsed for k in range(10)]
    assert left[:8] == ["", "", "", "once only", "so it goes on and", "so it goes on and", "a b", "x y"]
    assert left[9] == "start again end here"
    assert not repeats.periodic_runs(documents([])).collect()


def test_report_names_the_run_with_most_periods(documents):
    # 24 of one word, then 25 words of period 1: longer wins; then the first of two equal ones.
    texts = ["b " * 25 + "x " + "a " * 25 + "y " + "k l m n " * 7, "nothing", None]
    rows = {r.doc_id: r for r in repeats.run_report(documents(texts)).collect()}
    first = rows[0]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 25, 1, 25000)
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    import hashlib
    lines = "0,25,1\n26,25,1\n52,28,4\n"
    assert first.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"b x a y k l m n").hexdigest()
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("size", [8, 9, 16, 17, 1000])
def test_periods_around_shingle_lengths(size):
    words = np.concatenate([[-1 + 5000], np.arange(size), np.arange(size), np.arange(size), [4999]])
    assert repeats.find_runs(words).tolist() == ([[1, 3 * size, size]] if size >= 8 else [])

"""Stretches of a document that repeat themselves, as broken generators and scrapers leave them.

A run is a stretch of words that repeats with some period at least three times and is as long as
it can be. Most text is ruled out before any comparison: a word of a run occurs once per period, so
a word that occurs less often within its segment is in no run and splits the segment. The parts
are counted anew until none splits any more. Only what survives is scanned for lags at which it
repeats.

The scan takes the distance from each shingle to its next copy. Inside a run that distance is the
period, provided that the shingle is as long as the period. So shingle lengths double from pass
to pass, and each pass reports the runs with periods between half its length and the whole. Every
pass is a sort, so long documents cost little more per word than short ones.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
"""A run has at least so many words, and repeats at least so often."""

_SHORTEST = LEAST_WORDS // LEAST_PERIODS
"""Shingle length of the first pass. A run of the shortest kind still holds several of them twice."""

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _starts(at: np.ndarray) -> np.ndarray:
    """Where stretches of consecutive numbers begin in ``at``."""
    return np.flatnonzero(np.diff(at, prepend=-2) != 1)


def _long_stretches(at: np.ndarray) -> np.ndarray:
    """The numbers of ``at`` that lie in stretches of at least ``LEAST_WORDS``."""
    sizes = np.diff(_starts(at), append=len(at))
    return at[np.repeat(sizes >= LEAST_WORDS, sizes)]


def surviving_words(words: np.ndarray) -> np.ndarray:
    """Places of the words that frequency alone doesn't rule out, ascending.

    ``words`` holds a number for each word. Words that occur fewer than ``LEAST_PERIODS`` times in
    their segment split it, and so on within the parts that changed, until no part does.
    """
    at = _long_stretches(np.flatnonzero(np.bincount(words, minlength=1)[words] >= LEAST_PERIODS))
    stable = [at[:0]]
    while len(at):
        starts = _starts(at)
        segment = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
        _, kind, counts = np.unique(segment * (int(words.max()) + 1) + words[at],
                                    return_inverse=True, return_counts=True)
        frequent = counts[kind] >= LEAST_PERIODS
        whole = np.logical_and.reduceat(frequent, starts)[segment]
        stable.append(at[whole])
        at = _long_stretches(at[~whole & frequent])
    return np.sort(np.concatenate(stable))


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a document as rows ``start, length, period``, ordered by start, then period."""
    at = surviving_words(words)
    found = [np.empty((0, 3), np.int64)]
    if len(at):
        starts = _starts(at)
        longest = int(np.diff(starts, append=len(at)).max())
        # A mark that occurs only once stands before each segment, so no shingle repeats across two.
        place = np.insert(at, starts, -1)
        code = np.insert(words[at], starts, int(words.max()) + 1 + np.arange(len(starts)))
        length = 1
        while LEAST_PERIODS * length < 2 * longest:
            if length >= _SHORTEST:
                order = np.argsort(code, kind="stable")
                again = code[order[1:]] == code[order[:-1]]
                if not again.any():
                    break
                lag = np.zeros(len(code), np.int64)
                lag[order[:-1][again]] = np.diff(order)[again]
                fits = (lag <= length) & (lag > (length // 2 if length > _SHORTEST else 0))
                lag[~fits] = 0
                first = np.flatnonzero(np.diff(lag, prepend=0))
                period = lag[first]
                size = np.diff(first, append=len(lag)) - 1 + length + period
                run = (period > 0) & (size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
                found.append(np.column_stack([place[first], size, period])[run])
            if len(code) <= length:
                break
            pairs = code[:-length] * (int(code.max()) + 1) + code[length:]
            code = np.unique(pairs, return_inverse=True)[1]
            length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _document(text: bytes | None) -> tuple[list[tuple], bytes]:
    """Runs of a UTF-8 text, and its words without what the runs repeat."""
    words = (text or b"").split()
    if len(words) < LEAST_WORDS:
        return [], b" ".join(words)
    number = defaultdict(itertools.count().__next__)
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = itertools.compress(words, np.cumsum(change[:-1]) == 0)
    return [tuple(run) for run in runs.tolist()], b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every document and collapse each to its first period.

    Returns ``id_col``, ``runs`` (array of ``start, length, period`` in words, ordered by start, then
    period) and ``collapsed``, the words that are left, joined by single spaces. Words are runs of
    anything but ASCII white space. Null and empty texts have no runs and an empty ``collapsed``.
    Null and repeated ids do no harm; each row is judged alone. Further columns are ignored, and an
    empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                found = [_document(text.as_py()) for text in some.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([runs for runs, _ in found], _RUNS),
                     pa.array([left for _, left in found], pa.binary())],
                    [id_col, "runs", "collapsed"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(run, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, "
                                 "period: long>>, collapsed binary")
    return found.select(id_col, "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run that repeats most often (the first of
    equals) and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

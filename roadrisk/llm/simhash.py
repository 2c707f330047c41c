"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a whole text in 64 bits; similar texts differ in
few of them. Fingerprints are compared exactly, in tiles: blocks of numbers that fit the
processor's cache, combined by exclusive-or and counted bit by bit. A pair of tiles is
skipped when the population counts of its members (how many bits are set) lie further apart
than the radius, since the distance of two numbers is never less than that difference.

Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` runs of bits.
So tiles are only built among fingerprints that share such a run: the work of a task stays
small, and no pair within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.staging import stage

SHINGLE_WORDS = 4
RADIUS = 4

CELL_ROWS = 1 << 16
"""Fingerprints that share a run of bits and are compared in one task; more are dealt to
several tasks, each pair of parts to one."""

TILE = 1024
VOTES = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text, as an unsigned 64-bit number.

    A-Z count as a-z, words are runs of anything but ASCII white space, and every shingle of
    ``size`` words has one vote per occurrence: a bit is set when over half the shingles' XXH64
    (seed 42) set it. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = [0, *(ends[:-size] + 1).tolist()] if len(words) > size else [0]
    last = ends[size - 1:].tolist() if len(words) >= size else [len(joined)]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, len(first), VOTES):
        hashes = np.array([digest(joined[s:e], 42)
                           for s, e in zip(first[k:k + VOTES], last[k:k + VOTES])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(first), bitorder="little").tobytes(),
                          "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every document; the fingerprint's 64 bits are held as a long.
    Null and empty texts get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def near_pairs(codes: DataFrame, radius: int = RADIUS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links among distinct fingerprints at most ``radius`` bits apart.

    ``codes`` has ``node`` (long, unique) and ``fingerprint``. Returns ``a, b``: not every pair,
    but enough links to connect whatever a chain of such pairs connects, so that a group of
    many near copies gives rows in proportion to its size.
    """
    blocks = radius + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    runs = F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start)
                 .alias("bits"))
        for k, (start, end) in enumerate(zip(cuts, cuts[1:]))])
    cells = codes.select("node", "fingerprint", F.inline(runs))
    large = (cells.groupBy("block", "bits").count().filter(F.col("count") > cell_rows)
             .select("block", "bits", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (cells.join(large, ["block", "bits"], "left")
             .select("node", "fingerprint", "block", "bits", part.alias("part"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select(F.xxhash64("block", "bits", F.least("part", "other"),
                                F.greatest("part", "other")).alias("cell"),
                     "fingerprint", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes_, nodes in _groups(batches):
            a, b = _forest(codes_.view(np.uint64), nodes, radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long").distinct())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The other columns of each run of rows with an equal first column."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        cols = [c.to_numpy() for c in batch.columns]
        if held is not None:
            cols = [np.concatenate(pair) for pair in zip(held, cols)]
        cuts = [0, *(np.flatnonzero(np.diff(cols[0])) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield [c[start:end] for c in cols[1:]]
        held = [c[cuts[-1]:] for c in cols]
    if held is not None and len(held[0]):
        yield held[1:]


def _forest(codes: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``node, smallest node`` of the groups that codes within ``radius`` bits form."""
    if len(codes) < 2:
        return nodes[:0], nodes[:0]
    ones = np.bitwise_count(codes)
    order = np.argsort(ones, kind="stable")
    codes, nodes, ones = codes[order], nodes[order], ones[order].astype(np.int64)
    group = np.arange(len(codes))
    for i in range(0, len(codes), TILE):
        rows = codes[i:i + TILE, None]
        most = ones[min(i + TILE, len(codes)) - 1] + radius
        for j in range(i, len(codes), TILE):
            if ones[j] > most:
                break
            near = np.bitwise_count(rows ^ codes[None, j:j + TILE]) <= radius
            x, y = np.nonzero(near)
            x, y = x + i, y + j
            _union(group, x[x < y], y[x < y])
    smallest = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, nodes)
    smallest = smallest[group]
    linked = smallest != nodes
    return nodes[linked], smallest[linked]


def _union(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of ``x[k]`` and ``y[k]``, in place; each group is named by one member."""
    while len(x):
        a, b = group[x], group[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, radius: int = RADIUS,
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``id_col, fingerprint`` (long) and ``component_id``, the smallest id of the group,
    for every document. Ids are whole numbers. Null and empty texts share fingerprint 0 and so
    one group; equal texts always share a group. A document without an id gets the group of
    its fingerprint but names none. An empty table gives an empty table, and further columns
    of ``docs`` are ignored.
    """
    codes = stage(fingerprints(docs, id_col, text_col, size))
    distinct = (codes.filter("id is not null").groupBy("fingerprint")
                .agg(F.min("id").cast("long").alias("node")))
    groups = connected_components(near_pairs(distinct, radius, cell_rows))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return codes.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all stored documents, fingerprints as 16 hex digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")

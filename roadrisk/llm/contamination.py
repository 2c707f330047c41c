"""Benchmark items found inside documents.

A short test item is a tiny part of a long document, so their similarity as wholes says
nothing. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and
each partition is searched with windows of fitting size: whatever holds the item also has a
MinHash signature that agrees with the item's in many places. Documents with an agreement are
then checked exactly: what part of the item's word shingles do they hold?
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.staging import stage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

HASHES = 40
"""Signature length. A window is at most four times as long as an item, so at least a fifth of the
hashes agree on average where four fifths of the item are present: the chance to miss such a
place is about 0.0002, and below 0.00002 for a whole item."""

FILTER_BITS = 1 << 24
"""Size of the filter that holds the items' signatures in every task (2 MB), however many items
there are. A fuller filter passes more documents on; it never loses one."""

_FACTORS = np.random.default_rng(7).integers(1 << 31, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_PROBES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
_CHUNK = 1 << 14


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z."""
    return (text or b"").lower().split()


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 32-bit hash of every shingle, in order."""
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return np.empty(0, np.uint32)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k:k + count]
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each hash function in consecutive blocks: functions x blocks."""
    parts = []
    step = max(width, _CHUNK // width * width)
    for start in range(0, len(hashes), step):
        some = hashes[start:start + step]
        parts.append(np.minimum.reduceat(some[None, :] * _FACTORS[:, None],
                                         np.arange(0, len(some), width), axis=1))
    return np.concatenate(parts, axis=1)


def _size_class(shingles: int) -> int:
    return shingles.bit_length() - 1


def _probe(values: np.ndarray, size_class: int, probe: int) -> np.ndarray:
    """Filter positions of signature values: functions x windows."""
    place = np.arange(HASHES, dtype=np.uint32)[:, None] + np.uint32(size_class * HASHES + 1)
    mixed = (values ^ place * np.uint32(0xC2B2AE3D)) * _PROBES[probe]
    mixed ^= mixed >> np.uint32(15)
    return mixed * np.uint32(0x27D4EB2F) >> np.uint32(32 - FILTER_BITS.bit_length() + 1)


def _item_signatures(items: DataFrame) -> DataFrame:
    """``item`` (row number), ``size_class``, ``function``, ``value`` and two filter positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                hashes = _shingle_hashes(_words(text.as_py()))
                if not len(hashes):
                    continue
                kind = _size_class(len(hashes))
                value = _smallest(hashes, len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * HASHES, pa.int64()),
                     pa.array([kind] * HASHES, pa.int32()), pa.array(np.arange(HASHES, dtype=np.int32)),
                     *[pa.array(x[:, 0].astype(np.int64)) for x in
                       (value, _probe(value, kind, 0), _probe(value, kind, 1))]],
                    ["item", "size_class", "function", "value", "first", "second"])

    return items.mapInArrow(run, "item long, size_class int, function int, value long, "
                                 "first long, second long")


def _filter(signatures: DataFrame, column: str) -> np.ndarray:
    """A bit for every filter position taken, gathered as bitmaps of 4 KB each."""
    at = F.col(column) + 1  # bitmap functions count from 1
    maps = (signatures.groupBy(F.bitmap_bucket_number(at).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, data in maps:
        bits[(part - 1) * len(data):part * len(data)] = np.frombuffer(data, np.uint8)
    return bits


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item it holds.

    Returns ``id_col, item_id_col`` and ``containment``, the part of the item's distinct shingles of
    five words that the document holds, for every pair found that reaches ``containment``. Case
    of A-Z and the kind of white space do not count. Items of fewer than five words have no
    shingle and are never found; null and empty texts hold nothing. Rows that repeat an id are
    rows of their own. Without documents or items the result is empty.
    """
    items = stage(items.select(F.monotonically_increasing_id().alias("item"),
                               F.col(item_id_col).alias("item_id"),
                               F.col(item_text_col).cast("binary").alias("item_text")))
    signatures = stage(_item_signatures(items.select("item", "item_text")))
    classes = sorted(r[0] for r in signatures.select("size_class").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(
        [_filter(signatures, "first"), _filter(signatures, "second")])

    def search(text: bytes | None) -> list[tuple[int, int, int]]:
        """Signature values that the filter knows, as (size class, function, value)."""
        hashes, found = _shingle_hashes(_words(text)), []
        if not len(hashes) or not classes:
            return found
        finest = classes[0]
        blocks = _smallest(hashes, 2 << finest)
        for kind in classes:
            while finest < kind:
                blocks = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], 2), axis=1)
                finest += 1
            # Two blocks in a row hold any stretch as long as one.
            windows = (np.minimum(blocks[:, 1:], blocks[:, :-1]) if blocks.shape[1] > 1 else blocks)
            at = _probe(windows, kind, 0)
            function, window = np.nonzero(bits.value[0][at >> 3] >> (at & 7).astype(np.uint8) & 1)
            if len(function):
                values = windows[function, window]
                at = _probe(windows, kind, 1)[function, window]
                known = (bits.value[1][at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                found += {(kind, f, v) for f, v in
                          zip(function[known].tolist(), values[known].tolist())}
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct([("size_class", pa.int32()), ("function", pa.int32()),
                                    ("value", pa.int64())]))
        for batch in batches:
            rows, places = [], []
            for k, text in enumerate(batch.column(1)):
                if found := search(text.as_py()):
                    rows.append(k)
                    places.append([dict(zip(("size_class", "function", "value"), x)) for x in found])
            if rows:
                some = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(places, place)],
                                                 ["id", "text", "places"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    hits = stage(texts.mapInArrow(
        scan, f"id {kind}, text binary, places array<struct<size_class:int,function:int,value:long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    pairs = (hits.select("row", F.inline("places"))
             .join(signatures, ["size_class", "function", "value"]).select("row", "item").distinct())
    listed = (pairs.join(items, "item").groupBy("row")
              .agg(F.collect_list(F.struct("item", "item_text")).alias("items")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, parts = [], [], []
            for k, row in enumerate(batch.select(["text", "items"]).to_pylist()):
                held = _shingles(row["text"])
                for item in row["items"]:
                    wanted = _shingles(item["item_text"])
                    ids.append(k)
                    numbers.append(item["item"])
                    parts.append(len(wanted & held) / len(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int32())), pa.array(numbers, pa.int64()),
                 pa.array(parts, pa.float64())], ["id", "item", "containment"])

    checked = hits.join(listed, "row").select("id", "text", "items").mapInArrow(
        verify, f"id {kind}, item long, containment double")
    return (checked.filter(F.col("containment") >= containment)
            .join(items.select("item", "item_id"), "item")
            .select(F.col("id").alias(id_col), F.col("item_id").alias(item_id_col), "containment"))


def _shingles(text: bytes | None) -> set[bytes]:
    words = _words(text)
    return {b" ".join(words[k:k + SHINGLE_WORDS]) for k in range(len(words) - SHINGLE_WORDS + 1)}


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stored documents hold, with the part that each holds."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))

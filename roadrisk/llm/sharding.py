"""Shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seed and ranked; a row's fractional rank says how far
down its source it stands. Sorted by that fraction, all sources run out at the same pace, so
any stretch of the order holds them in proportion. The order is cut into equal stretches.

Ranks over all rows are exact without one task seeing them all: rows are ranked inside
buckets of bounded size, and the rows of earlier buckets are added from a table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.staging import stage

SHARDS = 24
SEED = 42

BUCKET_ROWS = 20_000
"""About how many rows one task sorts."""


def _ranked(rows: DataFrame, group: list[Column], bucket: Column, order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, their rank from 1 within ``group``, and ``total``, its rows.

    ``bucket`` must not fall as ``order`` rises. Groups are compared null-safely.
    """
    keys = [c.alias(f"key{k}") for k, c in enumerate([*group, bucket])]
    names = [f"key{k}" for k in range(len(keys))]
    keyed = rows.select("*", *keys)
    whole = Window.partitionBy(*names[:-1]) if group else Window.partitionBy(F.lit(0))
    before = whole.orderBy(names[-1]).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.select(*keys).groupBy(*names).agg(F.count("*").alias("n"))
              .select(*[F.col(n).alias(f"of_{n}") for n in names],
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                      F.sum("n").over(whole).alias("total")))
    inside = F.row_number().over(Window.partitionBy(*names).orderBy(*order))
    same = [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in names]
    return (keyed.withColumn("inside", inside).join(counts, same)
            .withColumn("place", F.col("earlier") + F.col("inside"))
            .drop(*names, *[f"of_{n}" for n in names], "inside", "earlier"))


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                       source_col: str = "source", seed: int = SEED,
                       bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Deal all rows to ``shards`` shards, numbered from 0.

    Returns the rows with all their columns, ``shard`` and ``slot``, the place in the shard
    from 0. Shards differ by one row at most, and so do the rows that two shards hold of one
    source, give or take one more at the cuts. Rows without a source form a source of their
    own; rows with equal ids, or none, are dealt like any others. An empty table gives an
    empty table. The columns ``shard`` and ``slot`` of the input, if any, are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    buckets = -(-rows // bucket_rows) or 1
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    kept = docs.select(F.struct("*").alias("row"), mixed.alias("mixed"),
                       F.col(source_col).alias("source"))
    shuffled = F.shiftright(F.shiftright("mixed", 32) * buckets, 31)
    in_source = _ranked(kept, [F.col("source")], shuffled, [F.col("mixed")])
    down = ((F.col("place") - 0.5) / F.col("total")).alias("down")
    spread = stage(in_source.select("row", "mixed", "source", down))
    in_all = _ranked(spread, [], F.floor(F.col("down") * buckets),
                     [F.col("down"), F.col("source"), F.col("mixed")])
    at, total = F.col("place") - 1, F.lit(max(rows, 1))
    shard = F.floor(at * shards / total) if rows * shards < 1 << 52 else F.expr(
        f"(place - 1) * {shards} div {rows}")
    return (in_all.withColumn("shard", shard.cast("int"))
            .select("row.*", "shard",
                    (at - F.ceil(F.col("shard") * total / shards)).cast("long").alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all stored documents to 24 shards, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

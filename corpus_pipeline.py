"""Turn a documents table into packed training sequences.

Each stage takes all rows that the one before it kept and writes its result, so a stage that
fails is the only one to repeat. Stages are functions of ``(spark, docs, data_dir)``; all but the
last return the columns of ``docs``. None needs ids or texts to be present or unique: rows
without a text go in the first stage, and filters judge rows, not ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import contamination, language, line_dedup, packing, simhash
from roadrisk.llm.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, and those without any letter. Missing language
    labels are filled in; the labels present teach the models."""
    found = language.identify_languages(docs, docs).filter("not lang_rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line holds, and documents that consist of them."""
    kept = line_dedup.keep_lines_once(docs).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows, "_row").select("_row", F.col("component_id").alias("_group"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("_group").agg(
        F.min(place).alias("_first")).select("_first._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    # Rows equal in id and text hold the same items, whichever of them is searched.
    keyed = docs.withColumn("_key", F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text"), F.hash("text")))
    leaks = contamination.contaminated(keyed, items, "_key").select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack_pieces(packing.tokenize_documents(docs, vocabulary))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", keep_lines_once),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, data_dir))
    return docs

"""Readers and writers of the stored tables.

Parquet is the storage format between jobs; CSV and JSON are for import and export. Every
reader passes an explicit schema. Doubles read from text may hold NaN, which Spark does not
treat as NULL (its ``avg`` propagates NaN and sorts it above every number), so text readers
turn NaN into NULL.
"""

from __future__ import annotations

import csv
import io
import sys
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.session import delete_folder, path_exists
from roadrisk.sources.schemas import TABLES

VIDEO_KEY = "video_key"
"""Partition column of stored per-video tables: a 64-bit hash of ``video_path``. Paths can
be longer than a file name may be, so they are not used as folder names themselves."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every double column."""
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV export with an explicit schema. The header must name the schema's
    columns in order; a mismatch fails instead of binding columns wrongly."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return nan_to_null(df)


def parse_calibration(files: DataFrame) -> DataFrame:
    """Cameras described in JSON texts: one object over any number of lines, or one per line.

    ``files`` has ``file_path``, ``content`` and ``camera_id``, for objects that name no camera. Returns
    ``file_path`` and the columns of the cameras table, a row per object; keys that are missing
    give null. A text that is not JSON throughout gives one row with ``unreadable`` true."""
    lines = F.filter(F.split("content", r"[\r\n]+"), lambda x: F.trim(x) != "")

    def objects(text):
        found = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
        return F.when(F.forall(found, lambda v: F.schema_of_variant(v).startswith("OBJECT")), found)

    found = F.coalesce(objects(F.col("content")), objects(F.array_join(lines, ",")))
    rows = files.select("file_path", F.col("camera_id").alias("_of"), found.alias("_all")).select(
        "file_path", "_of", F.col("_all").isNull().alias("unreadable"), F.explode_outer("_all").alias("_one"))

    def value(key: str, kind: str = "double"):
        return F.try_variant_get("_one", f"$.{key}", kind)

    sides = ["x_min", "x_max", "y_min", "y_max"]
    roi = F.struct(*[value(f"roi.{side}").alias(side) for side in sides])
    return rows.where("unreadable or _one is not null").select(
        "file_path", F.coalesce(value("camera_id", "string"), "_of").alias("camera_id"),
        F.when(F.try_variant_get("_one", "$.roi", "variant").try_cast("map<string,variant>").isNotNull(), roi)
        .alias("roi"),
        value("meters_per_pixel_y").alias("meters_per_pixel_y"),
        value("counting_line_y").alias("counting_line_y"),
        value("time_window_sec").cast("long").alias("time_window_sec"), "unreadable")


SITE_MEASURES = ["window_start_sec", "flow_count", "speed_mean_mps", "occupancy_mean",
                 "speed_mean_kmh", "accident_time_sec"]

SITE_FILE_NEEDS = {
    "timeseries": [{"window_start_sec"}, {"flow_count"}, {"occupancy_mean"},
                   {"speed_mean_mps", "speed_mean_kmh"}],
    "accidents": [{"accident_time_sec"}],
}
"""Columns that a site's CSV file must have, by kind; of each set, one is enough."""


def _site_rows(kind: str, content: str) -> Iterator[dict]:
    """Measures of each line of a CSV text, or a single row that names what it lacks."""
    csv.field_size_limit(sys.maxsize)  # descriptions may be long
    lines = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header = [name.strip() for name in next(lines, [])]
    missing = [" or ".join(sorted(names)) for names in SITE_FILE_NEEDS[kind]
               if names.isdisjoint(header)]
    if missing:
        yield {"missing": ", ".join(missing)}
        return
    for line in filter(None, lines):
        row = {name: float(value) if value.strip() else None
               for name, value in zip(header, line) if name in SITE_MEASURES}
        if kind == "timeseries":
            if "speed_mean_kmh" not in header and row.get("speed_mean_mps") is not None:
                row["speed_mean_kmh"] = row["speed_mean_mps"] * 3.6
            if "speed_mean_mps" not in header and row.get("speed_mean_kmh") is not None:
                row["speed_mean_mps"] = row["speed_mean_kmh"] / 3.6
        yield row


def parse_site_files(files: DataFrame) -> DataFrame:
    """Lines of the CSV files of single-camera sites, which name neither camera nor video.

    ``files`` has the columns of the site files table. Returns its keys, ``kind``, the measures as
    doubles and ``missing``. Columns are found by their header, in any order. A file that lacks a
    needed column gives one row, with the column's name in ``missing``."""
    keys = ["file_path", "camera_id", "video_path", "kind"]
    columns = [*keys, "missing", *SITE_MEASURES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for *key, content in batch.itertuples(index=False):
                rows = pd.DataFrame([dict(zip(keys, key)) | row for row in _site_rows(key[-1], content)],
                                    columns=columns, dtype=object)
                yield rows.astype(dict.fromkeys(SITE_MEASURES, float))

    known = files.where(F.col("kind").isin(*SITE_FILE_NEEDS) & F.col("content").isNotNull())
    return nan_to_null(known.select(*keys, "content").mapInPandas(
        run, ", ".join([f"{c} string" for c in columns[:5]] + [f"{c} double" for c in SITE_MEASURES])))


def read_calibration_json(spark: SparkSession, path: str, camera_id: str | None = None) -> DataFrame:
    """Read camera calibration kept as JSON files, in the layout of the cameras table.
    ``camera_id`` names the camera of files that do not. Unreadable files are left out."""
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"),
        F.lit(camera_id).cast("string").alias("camera_id"))
    found = parse_calibration(files).where("not unreadable")
    return found.select(*[F.col(f.name) if f.name in found.columns
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in TABLES["cameras"].fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Export with a header, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)


def with_video_key(df: DataFrame) -> DataFrame:
    return df.withColumn(VIDEO_KEY, F.xxhash64("video_path"))


def in_folders(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a stored table in the partition folders that ``keys`` names. Spark picks the folders before it
    reads any, but only if the keys look filtered (the comparison is true for all of them) and are sent to every
    task. They are few, one per folder, but Spark takes them to be as many as the rows they come from."""
    folders = keys.where(F.col("camera_id") >= "").distinct()
    return stored.join(F.broadcast(folders), keys.columns, "left_semi")


def write_by_camera(df: DataFrame, path: str, per_video: bool = False,
                    order_by: list[str] | None = None, gathered: bool = False,
                    whole: bool = False) -> None:
    """Write a table partitioned by camera, replacing only the partitions this output
    touches (dynamic overwrite); other cameras' files stay. With ``per_video`` the table is
    also partitioned by video, so rewriting one video leaves the camera's other videos, and
    rows are first gathered by video so each video is written as one file rather than one
    file per task. Row-level tables pass ``order_by`` (e.g. the frame number): rows are then
    range-partitioned on ``(camera, video, order_by)``, so a video holding a large share of
    the rows is split over several writer tasks on contiguous ranges instead of landing in
    one. ``gathered`` says each video's rows already sit in one or a few tasks (as the tracker's
    output does), so no shuffle is needed to write few files per video; sampling for range
    partitioning would also run the expensive upstream plan twice. Camera-only tables are
    not shuffled at all. ``whole`` replaces the table altogether, other partitions included."""
    parts = ["camera_id"]
    if per_video:
        df = with_video_key(df)
        parts.append(VIDEO_KEY)
        if gathered:
            pass
        elif order_by:
            df = df.repartitionByRange(F.col("camera_id"), F.col(VIDEO_KEY),
                                       *[F.col(c) for c in order_by])
        else:
            df = df.repartition(F.col("camera_id"), F.col(VIDEO_KEY))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_by_camera(spark: SparkSession, path: str, schema: T.StructType,
                   per_video: bool = False) -> DataFrame:
    """Read back a table written by ``write_by_camera`` with its explicit schema, so
    partition values keep their declared types instead of being inferred from folder
    names."""
    fields = list(schema.fields)
    if per_video:
        fields.append(T.StructField(VIDEO_KEY, T.LongType()))
    return spark.read.schema(T.StructType(fields)).parquet(path).select(
        *[f.name for f in schema.fields])


KEPT_RUNS = 2
"""Stored versions of a table that stay: the current one, and the one that running readers may use."""

_WRITTEN: dict[str, list[str]] = {}
"""Versions that this process wrote and still keeps, by table."""


def replace_table(df: DataFrame, path: str, **layout) -> None:
    """Store ``df`` as the whole content of the table at ``path``, laid out like
    ``write_by_camera``. The rows go to a folder of their own, and a small record then makes
    that folder the current one: readers see the old table or the new one, never a mixture,
    and nothing of an earlier run stays visible. The version before stays for those who still
    read it. Older ones that this process wrote are deleted, so reruns don't fill the disk; those
    of other processes can be removed by hand."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    write_by_camera(df, f"{path}/runs/{run}", **layout)
    spark.createDataFrame([(run, time.time_ns())], "run string, at long").coalesce(
        1).write.mode("append").parquet(f"{path}/current")
    written = _WRITTEN.setdefault(path, [])
    written.append(run)
    while len(written) > KEPT_RUNS:
        delete_folder(spark, f"{path}/runs/{written.pop(0)}")


def current_table(spark: SparkSession, path: str, schema: T.StructType,
                  per_video: bool = False) -> DataFrame:
    """Read the rows that the last ``replace_table`` stored at ``path``."""
    run = spark.read.parquet(f"{path}/current").agg(F.max_by("run", "at")).head()[0]
    return read_by_camera(spark, f"{path}/runs/{run}", schema, per_video)


def store_tracks(tracks: DataFrame, data_dir: str) -> None:
    """Store the tracks of whole videos in the tracks table of ``data_dir``, replacing what it holds of
    them. The table is laid out by camera and video, and a list beside it tells how many rows each video
    has, so jobs find new and changed videos without reading tracks."""
    write_by_camera(tracks, table_path(data_dir, "tracks"), per_video=True, order_by=["frame_idx"])
    tracks.groupBy(*SERIES).agg(F.count("*").alias("track_rows")).withColumn(
        "at", F.lit(time.time_ns())).write.mode("append").parquet(table_path(data_dir, "track_rows"))


def track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``track_rows``, the number of stored track rows, per series: from the list that ``store_tracks``
    keeps, else counted."""
    listed = table_path(data_dir, "track_rows")
    if path_exists(spark, listed):
        return spark.read.parquet(listed).groupBy(*SERIES).agg(F.max_by("track_rows", "at").alias("track_rows"))
    return read_table(spark, data_dir, "tracks").dropna(subset=list(SERIES)).groupBy(*SERIES).agg(
        F.count("*").alias("track_rows"))


def tracks_of(spark: SparkSession, data_dir: str, series: DataFrame) -> DataFrame:
    """Track rows of the given series. Of a table that ``store_tracks`` wrote, only their folders are read."""
    if not path_exists(spark, table_path(data_dir, "track_rows")):
        return read_table(spark, data_dir, "tracks").join(series.select(*SERIES), list(SERIES), "left_semi")
    schema = T.StructType([*TABLES["tracks"].fields, T.StructField(VIDEO_KEY, T.LongType())])
    folders = with_video_key(series).select("camera_id", VIDEO_KEY)
    return in_folders(spark.read.schema(schema).parquet(table_path(data_dir, "tracks")), folders).drop(VIDEO_KEY)

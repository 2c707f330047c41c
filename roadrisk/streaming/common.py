"""Shared pieces of the streaming jobs: the track stream, its state and window closing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.operators.calibration import usable_calibration
from roadrisk.operators.partial import PARTS, chunk_parts, merge_parts, with_chunk
from roadrisk.plans.indicators import TIMESERIES_COLUMNS
from roadrisk.session import is_folder, path_exists
from roadrisk.sources.schemas import TRACKS
from roadrisk.sources.tables import (VIDEO_KEY, in_folders, read_table, table_path, with_video_key,
                                     write_by_camera)

LATENESS_SEC = 120.0
"""How far behind a video's latest observed time a window must end to count as closed."""

FILES_PER_BATCH = 16
"""Most new files that one micro-batch takes."""


def track_stream(spark: SparkSession, data_dir: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The stored tracks table read as a stream of files, with the tracks schema. The table may
    be one file or a folder, with partition folders or without. A pattern that only fits its
    own name stands for the path of a file, since a plain path must be a folder."""
    path = table_path(data_dir, "tracks")
    stream = spark.readStream.schema(TRACKS).option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]")


STAGED = T.StructType([*TRACKS.fields, T.StructField("batch", T.LongType()), T.StructField(VIDEO_KEY, T.LongType()),
                       T.StructField("chunk", T.LongType())])
CHUNK_KEY = ["camera_id", VIDEO_KEY, "chunk"]


def _write_chunks(df: DataFrame, path: str) -> None:
    """Write rows by camera, video and chunk, replacing the chunks that ``df`` holds and no others."""
    (with_video_key(df).repartition(*CHUNK_KEY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*CHUNK_KEY).parquet(path))


def take_batch(spark: SparkSession, data_dir: str, batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Store the rows of a micro-batch and sum up the chunks that they touch anew. Chunks are
    computed from stored rows, so a batch that is replayed changes nothing. Returns the series touched."""
    tracks = with_chunk(batch)
    _write_chunks(tracks, f"{state}/rows/batch={batch_id}")
    touched = with_video_key(tracks).select(*CHUNK_KEY).distinct()
    rows = in_folders(spark.read.schema(STAGED).parquet(f"{state}/rows"), touched)
    calibration = usable_calibration(read_table(spark, data_dir, "cameras"))
    _write_chunks(chunk_parts(rows.drop(VIDEO_KEY, "batch"), calibration), f"{state}/parts")
    return batch.select(*SERIES).distinct()


def series_windows(spark: SparkSession, data_dir: str, state: str, series: DataFrame,
                   lateness_sec: float = LATENESS_SEC) -> DataFrame:
    """Window indicators of the given series over everything taken so far, with ``closed``. Only the
    sums of their chunks are read, which are stored by camera and video."""
    keys = with_video_key(series).select("camera_id", VIDEO_KEY)
    schema = T.StructType([*PARTS.fields, T.StructField(VIDEO_KEY, T.LongType())])
    parts = in_folders(spark.read.schema(schema).parquet(f"{state}/parts"), keys)
    calibration = usable_calibration(read_table(spark, data_dir, "cameras"))
    windows = merge_parts(parts, calibration).select(*TIMESERIES_COLUMNS)
    reach = parts.groupBy(*SERIES).agg(F.max("latest_sec").alias("_latest"))
    width = calibration.select("camera_id", "time_window_sec")
    return (windows.join(reach, list(SERIES)).join(width, "camera_id")
            .withColumn("closed", (F.col("window_start_sec") + F.col("time_window_sec"))
                        <= F.col("_latest") - F.lit(lateness_sec))
            .drop("_latest", "time_window_sec"))


def replace_series(df: DataFrame, path: str) -> None:
    """Replace the touched series' partitions of a stored table. The rows are computed from
    stored sums, never from the table being replaced, so they are written directly."""
    write_by_camera(df, path, per_video=True)


def emit_closed(spark: SparkSession, table: str, log: str, schema: T.StructType,
                keys: list[str], touched: DataFrame | None, condition: str = "closed") -> None:
    """Append to the emission log the rows of ``table`` that satisfy ``condition`` and were
    not emitted before, for the touched series (all series when ``touched`` is None). The
    log is append-only and de-duplicated against itself, so a replayed batch or a restart
    never emits a row twice."""
    current = spark.read.schema(schema).parquet(table)
    if touched is not None:
        current = in_folders(current, with_video_key(touched).select("camera_id", VIDEO_KEY))
    fresh = current.where(condition).drop(VIDEO_KEY)
    if path_exists(spark, log):
        fresh = fresh.join(spark.read.parquet(log).select(*keys), keys, "left_anti")
    fresh.write.mode("append").parquet(log)

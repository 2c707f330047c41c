"""Window indicators of videos that arrive piece by piece.

A video is cut into chunks of frames. Each chunk is summed up alone: per track its first and last
point and when it crossed the counting line, per window the sums of speeds and occupancies. The
indicators of the whole video follow from these sums. The pair of points across a chunk boundary
is made from the last point of one chunk and the first point of the track's next. So new rows only
cost the work of their own chunks, in whatever order they arrive, and the result equals that of
all rows at once. Times must not fall from one frame to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.functions import mps_to_kmh, window_start
from roadrisk.operators.trajectories import (forward_cross, pair_events, pair_speed, rows_in_roi,
                                             valid_speed)
from roadrisk.operators.windows import frame_occupancy

CHUNK_FRAMES = 9000
"""Frames of a chunk: five minutes at 30 frames a second."""

_POINT = T.StructType([T.StructField("time_sec", T.DoubleType()), T.StructField("frame_idx", T.LongType()),
                       T.StructField("y_center", T.DoubleType())])

PARTS = T.StructType([
    T.StructField("camera_id", T.StringType()), T.StructField("video_path", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("latest_sec", T.DoubleType()),
    T.StructField("track_id", T.LongType()), T.StructField("first", _POINT), T.StructField("last", _POINT),
    T.StructField("cross_sec", T.DoubleType()), T.StructField("window_start_sec", T.LongType()),
    T.StructField("speed_sum", T.DoubleType()), T.StructField("speeds", T.LongType()),
    T.StructField("ratio_sum", T.DoubleType()), T.StructField("frames", T.LongType())])
"""Sums of a chunk: a row with the latest time seen, one per track and one per window."""


def with_chunk(tracks: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    return tracks.withColumn("chunk", F.floor(F.col("frame_idx") / F.lit(chunk_frames)).cast("long"))


def chunk_parts(tracks: DataFrame, calibration: DataFrame) -> DataFrame:
    """Sum up whole chunks. ``tracks`` has the column ``chunk`` and all rows of each chunk in it."""
    kept = rows_in_roi(tracks, calibration)
    # A track of several chunks counts as several tracks here, so no pair spans two chunks.
    events = pair_events(kept.withColumn("track_id", F.struct("track_id", "chunk")))
    point = F.struct(*_POINT.fieldNames())
    per_track = events.groupBy(*SERIES, "track_id").agg(
        F.min(point).alias("first"), F.max(point).alias("last"),
        F.min(F.when(F.col("first_cross"), F.col("time_sec"))).alias("cross_sec"),
    ).select(*SERIES, "track_id.*", "first", "last", "cross_sec")
    window = window_start("time_sec", "time_window_sec").alias("window_start_sec")
    speeds = events.where("speed_mps is not null").groupBy(*SERIES, "track_id.chunk", window).agg(
        F.sum("speed_mps").alias("speed_sum"), F.count("*").alias("speeds"))
    # A frame lies in one chunk.
    chunks = kept.select(*SERIES, "frame_idx", "chunk").distinct()
    ratios = frame_occupancy(kept).join(chunks, [*SERIES, "frame_idx"]).groupBy(*SERIES, "chunk", window).agg(
        F.sum("occupancy_ratio").alias("ratio_sum"), F.count("*").alias("frames"))
    latest = tracks.groupBy(*SERIES, "chunk").agg(F.max("time_sec").alias("latest_sec"))
    parts = latest
    for some in (per_track, speeds, ratios):
        parts = parts.unionByName(some, allowMissingColumns=True)
    return parts.select(*PARTS.fieldNames())


def merge_parts(parts: DataFrame, calibration: DataFrame) -> DataFrame:
    """Window indicators of whole videos from the sums of all their chunks."""
    settings = calibration.select("camera_id", "counting_line_y", "meters_per_pixel_y", "time_window_sec")
    before = F.lag("last").over(Window.partitionBy(*SERIES, "track_id").orderBy("chunk"))
    seams = parts.where("track_id is not null").withColumn("_before", before).join(settings, "camera_id").select(
        *SERIES, "track_id", "cross_sec", "counting_line_y", "meters_per_pixel_y", "time_window_sec", "first.*",
        F.col("_before.y_center").alias("prev_y"), F.col("_before.time_sec").alias("prev_t"))
    crossed = F.least("cross_sec", F.when(forward_cross(), F.col("time_sec")))
    crossings = seams.groupBy(*SERIES, "track_id", "time_window_sec").agg(F.min(crossed).alias("_t")).where(
        "_t is not null").select(*SERIES, window_start("_t", "time_window_sec").alias("window_start_sec"),
                                 F.lit(1).cast("long").alias("crossings"))
    speed = pair_speed()
    speeds = seams.where(valid_speed(speed)).select(
        *SERIES, window_start("time_sec", "time_window_sec").alias("window_start_sec"),
        speed.alias("speed_sum"), F.lit(1).cast("long").alias("speeds"))
    sums = ["speed_sum", "speeds", "ratio_sum", "frames"]
    line = parts.where("window_start_sec is not null").select(*SERIES, "window_start_sec", *sums)
    for some in (crossings, speeds):
        line = line.unionByName(some, allowMissingColumns=True)
    mean_speed = F.try_divide(F.sum("speed_sum"), F.sum("speeds"))
    return line.groupBy(*SERIES, "window_start_sec").agg(
        F.sum("crossings").alias("flow_count"), mean_speed.alias("speed_mean_mps"),
        F.try_divide(F.sum("ratio_sum"), F.sum("frames")).alias("occupancy_mean"),
        mps_to_kmh(mean_speed).alias("speed_mean_kmh"))

"""Track table hygiene and per-track summaries.

Nearly every row has a frame of its own, so summing up frames where the rows are read would hold
a whole piece of a file in memory and combine next to nothing. Rows are first dealt to tasks of
bounded size, by track or frame; no camera or video is kept together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import in_roi
from roadrisk.operators.trajectories import TRACK_COLUMNS, pair_events

FRAME_KEY = [*SERIES, "frame_idx", "track_id"]
TRACK_KEY = [*SERIES, "track_id"]

TASK_ROWS = 500_000
"""About how many track rows one task holds in memory."""


def deal_rows(tracks: DataFrame, keys: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """Bring rows equal in ``keys`` together, in as many tasks as the number of rows asks for. Counting the
    rows of a stored table reads none of them."""
    tasks = max(tracks.sparkSession.sparkContext.defaultParallelism, math.ceil(tracks.count() / task_rows))
    return tracks.repartition(tasks, *keys)


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """One row per ``(camera_id, video_path, frame_idx, track_id)``; ``copies`` is how many
    input rows it stands for. Rows equal in those columns are copies of each other."""
    others = [c for c in TRACK_COLUMNS if c not in FRAME_KEY]
    return deal_rows(tracks, FRAME_KEY).groupBy(*FRAME_KEY).agg(
        *[F.any_value(c).alias(c) for c in others], F.count("*").alias("copies")
    ).select(*TRACK_COLUMNS, "copies")


def track_summary(tracks: DataFrame, calibration: DataFrame, kept: DataFrame) -> DataFrame:
    """Per track of a usable camera, over all its rows: row count, first and last time and
    frame, vertical displacement between the first and last observation, whether it
    crossed the counting line and its mean valid speed (the last two from rows in ROI)."""
    usable = tracks.join(calibration.select("camera_id"), "camera_id",
                         "left_semi")
    order_key = F.struct(F.col("time_sec"), F.col("frame_idx"))
    base = usable.groupBy(*SERIES, "track_id").agg(
        F.count("*").alias("n_rows"),
        F.min("time_sec").alias("first_sec"),
        F.max("time_sec").alias("last_sec"),
        F.min("frame_idx").alias("first_frame"),
        F.max("frame_idx").alias("last_frame"),
        (F.max_by("y_center", order_key) - F.min_by("y_center", order_key)).alias("dy"),
    )
    ev = pair_events(kept).groupBy(*SERIES, "track_id").agg(
        F.max("first_cross").alias("crossed"),
        F.avg("speed_mps").alias("mean_speed_mps"),
    )
    return base.join(ev, [*SERIES, "track_id"], "left").select(
        *SERIES, "track_id", "n_rows", "first_sec", "last_sec", "first_frame", "last_frame",
        "dy", F.coalesce("crossed", F.lit(False)).alias("crossed"), "mean_speed_mps")


def track_quality_report(tracks: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per series in the tracks table: rows, repeated rows, tracks, short tracks (< 3
    distinct frames), rows with a NULL size, rows outside the ROI (all rows when the camera
    has no ROI), frames whose time repeats an earlier frame of the track, and frame gaps.
    A track's frames that share one time contribute all but one to the repeats, so the
    repeats of a track are its distinct frames minus its distinct times."""
    roi = cameras.select("camera_id", "roi")
    raw = tracks.join(roi, "camera_id", "left")
    inside = in_roi("x_center", "y_center", F.col("roi.x_min"), F.col("roi.x_max"),
                    F.col("roi.y_min"), F.col("roi.y_max"))
    per_row = raw.groupBy(*SERIES).agg(
        F.count("*").alias("rows"),
        F.sum((F.col("width").isNull() | F.col("height").isNull()).cast("long"))
        .alias("null_size_rows"),
        F.sum((~inside).cast("long")).alias("outside_roi_rows"),
    )
    frames = deal_rows(tracks.select(*FRAME_KEY, "time_sec"), TRACK_KEY).groupBy(*FRAME_KEY).agg(
        F.any_value("time_sec").alias("time_sec"))
    per_track = frames.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("n_frames"),
        (F.max("frame_idx") - F.min("frame_idx") + 1 - F.count("*")).alias("gaps"),
        F.count_distinct("time_sec").alias("n_times"))
    per_series = per_track.groupBy(*SERIES).agg(
        F.sum("n_frames").alias("distinct_rows"),
        F.count("*").alias("tracks"),
        F.sum((F.col("n_frames") < 3).cast("long")).alias("short_tracks"),
        F.sum("gaps").alias("frame_gaps"),
        F.sum(F.col("n_frames") - F.col("n_times")).alias("same_time_pairs"))
    return per_row.join(per_series, list(SERIES)).select(
        *SERIES, "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "tracks", "short_tracks", "null_size_rows", "outside_roi_rows", "same_time_pairs",
        "frame_gaps")

"""Trajectory operators: the ROI filter and everything built on consecutive observations
of a track.

A pair is two consecutive kept rows ``(p, c)`` of one track, ordered by ``time_sec`` and
then ``frame_idx``. The ROI filter runs before pairing, so a track that leaves the region
and returns is paired across the gap. Each pair is stamped with the later row ``c``.

All pair work is one shuffle by ``(camera_id, video_path, track_id)`` and one sort; lag and
running counts are window functions over that single partitioning. A track is bounded by
the video, and the hash on the track id spreads even a camera that holds a large share of
all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import in_roi
from roadrisk.operators.calibration import attach_calibration

SPEED_MAX_MPS = 60.0
"""Speeds at or above this many metres per second are measurement errors and are dropped."""



def track_order():
    """Rows of one track in time order; ties on time go by frame number."""
    return Window.partitionBy(*SERIES, "track_id").orderBy("time_sec", "frame_idx")

TRACK_COLUMNS = ["camera_id", "video_path", "frame_idx", "time_sec", "track_id",
                 "x_center", "y_center", "width", "height"]


def rows_in_roi(tracks: DataFrame, calibration: DataFrame) -> DataFrame:
    """Track rows of usable cameras whose box centre lies in the ROI, bounds inclusive,
    with the camera's calibration columns attached. Box size is not checked and repeated
    rows stay repeated."""
    joined = attach_calibration(tracks, calibration)
    inside = in_roi("x_center", "y_center", F.col("x_min"), F.col("x_max"),
                    F.col("y_min"), F.col("y_max"))
    return joined.where(inside)


def collapse_copies(kept: DataFrame) -> DataFrame:
    """One row per track and frame with ``copies``, the number of identical rows it stands
    for. Rows equal in series, frame and track are copies, so nothing else changes. The
    aggregate combines copies on the map side, before any shuffle, so even a copy group
    holding a large share of all rows never reaches a single task whole. Copies only ever
    form zero-gap pairs, which no pair rule keeps, so pairing the collapsed rows gives the
    same crossings, speeds and stops."""
    if "copies" in kept.columns:
        return kept
    keys = [*SERIES, "track_id", "frame_idx"]
    others = [c for c in kept.columns if c not in keys]
    return kept.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others],
                                   F.count("*").alias("copies"))


def with_previous(kept: DataFrame) -> DataFrame:
    """Add the previous kept row's ``prev_y`` and ``prev_t`` within the track (NULL on the
    first row). Copies are collapsed first."""
    kept = collapse_copies(kept)
    return kept.select(
        "*",
        F.lag("y_center").over(track_order()).alias("prev_y"),
        F.lag("time_sec").over(track_order()).alias("prev_t"),
    )


def forward_cross(prev_y: str = "prev_y", y: str = "y_center",
                  line: str = "counting_line_y"):
    """The pair moves towards smaller y across the line: ``p.y > line >= c.y``. Landing on
    the line counts; starting on it does not."""
    return (F.col(prev_y) > F.col(line)) & (F.col(line) >= F.col(y))


def reverse_cross(prev_y: str = "prev_y", y: str = "y_center",
                  line: str = "counting_line_y"):
    """The pair moves towards larger y across the line: ``p.y < line <= c.y``."""
    return (F.col(prev_y) < F.col(line)) & (F.col(line) <= F.col(y))


def pair_speed():
    """``|dy| * meters_per_pixel_y / dt`` for a positive time gap, else NULL."""
    dt = F.col("time_sec") - F.col("prev_t")
    raw = F.abs(F.col("y_center") - F.col("prev_y")) * F.col("meters_per_pixel_y")
    return F.when(dt > 0, F.try_divide(raw, dt))


def valid_speed(speed):
    """Keep moving vehicles below the plausibility cap: ``0 < v < 60`` m/s."""
    return (speed > 0) & (speed < SPEED_MAX_MPS)


def pair_events(kept: DataFrame) -> DataFrame:
    """Per kept row: ``first_cross`` (this pair is the track's earliest forward crossing)
    and ``speed_mps`` (the pair's valid speed, else NULL). A crossing is counted once per
    track for the whole video. A rejected speed still lets its row serve as ``p`` for the
    next pair, because pairing happens before any filter."""
    prev = with_previous(kept)
    crossing = forward_cross().cast("int")
    speed = pair_speed()
    flagged = prev.select(
        "*",
        F.coalesce(crossing, F.lit(0)).alias("_cross"),
        F.when(valid_speed(speed), speed).alias("speed_mps"),
    )
    running = F.sum("_cross").over(track_order().rowsBetween(Window.unboundedPreceding, 0))
    return flagged.select(
        "*", ((F.col("_cross") == 1) & (running == 1)).alias("first_cross")
    ).drop("_cross")


def line_crossings(kept: DataFrame) -> DataFrame:
    """One row per track that crosses its camera's counting line towards smaller y:
    ``camera_id, video_path, track_id, cross_time_sec`` (the later row's time of the
    earliest crossing pair). Time gaps and speeds are not checked."""
    return (
        pair_events(kept)
        .where("first_cross")
        .select(*SERIES, "track_id", F.col("time_sec").alias("cross_time_sec"))
    )


def instant_speeds(kept: DataFrame) -> DataFrame:
    """One row per pair with a valid speed: ``camera_id, video_path, track_id, frame_idx,
    time_sec, speed_mps``, stamped with the later row. Stopped vehicles (speed 0), zero
    or negative time gaps and speeds of 60 m/s or more are dropped."""
    return (
        pair_events(kept)
        .where(F.col("speed_mps").isNotNull())
        .select(*SERIES, "track_id", "frame_idx", "time_sec", "speed_mps")
    )


def stopped_pairs(kept: DataFrame) -> DataFrame:
    """Pairs of a vehicle standing still: a positive time gap and the same ``y_center``.
    These are the samples the speed indicator leaves out."""
    prev = with_previous(kept)
    stopped = (F.col("time_sec") > F.col("prev_t")) & (F.col("y_center") == F.col("prev_y"))
    return prev.where(stopped).select(*SERIES, "track_id", "frame_idx", "time_sec",
                                      "time_window_sec")


def wrong_way_tracks(kept: DataFrame) -> DataFrame:
    """Tracks with a pair crossing the line towards larger y, against the counted
    direction: ``camera_id, video_path, track_id, reverse_time_sec`` (earliest such pair)
    and ``also_forward`` (the track also crosses the counted way)."""
    prev = with_previous(kept)
    rev = F.coalesce(reverse_cross(), F.lit(False))
    fwd = F.coalesce(forward_cross(), F.lit(False))
    return (
        prev.groupBy(*SERIES, "track_id")
        .agg(
            F.min(F.when(rev, F.col("time_sec"))).alias("reverse_time_sec"),
            F.max(fwd).alias("also_forward"),
        )
        .where(F.col("reverse_time_sec").isNotNull())
    )

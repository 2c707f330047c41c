"""Frame occupancy and per-window indicators.

The three indicators come from different groupings: crossings and speeds from pairs of a
track, occupancy from the boxes of a frame. Instead of aggregating each and joining the
three results with full outer joins, every contribution is projected to one common shape
``(series, window_start_sec, crossing, speed, ratio)`` and the union is aggregated once. That
is one shuffle, with partial (map-side) aggregation, instead of three aggregates plus two
outer-join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import mps_to_kmh, window_start
from roadrisk.operators.trajectories import pair_events


def frame_occupancy(kept: DataFrame) -> DataFrame:
    """One row per frame with at least one kept row: ``camera_id, video_path, frame_idx,
    time_sec, occupancy_ratio, time_window_sec``. The ratio is the summed box area over
    the ROI area; NULL sizes are skipped (0 if all are NULL). Boxes are not clipped and
    overlaps add, so ratios above 1 are valid. The frame's time is the mean ``time_sec``
    of its rows. Repeated rows count each time (``copies`` weights collapsed rows)."""
    n = F.col("copies") if "copies" in kept.columns else F.lit(1)
    return kept.groupBy(*SERIES, "frame_idx", "time_window_sec", "roi_area").agg(
        (F.sum(F.col("time_sec") * n) / F.sum(n)).alias("time_sec"),
        F.coalesce(F.sum(F.col("width") * F.col("height") * n), F.lit(0.0)).alias("_area"),
    ).select(
        *SERIES, "frame_idx", "time_sec",
        (F.col("_area") / F.col("roi_area")).alias("occupancy_ratio"),
        "time_window_sec",
    )


def window_parts(kept: DataFrame) -> DataFrame:
    """Per series and window with any crossing, speed sample or frame: ``crossings``
    (distinct tracks whose first crossing falls in the window), ``speed_samples``,
    ``frames`` (each 0 when absent), ``speed_mean_mps`` and ``occupancy_mean`` (NULL when
    absent). A pair spanning two windows belongs to the later one. The pair branch collapses
    copies before its track shuffle; the frame branch's own partial aggregate combines them
    on the map side, so neither lets a copy group reach one task whole."""
    pairs = pair_events(kept).where(F.col("first_cross") | F.col("speed_mps").isNotNull())
    from_pairs = pairs.select(
        *SERIES,
        window_start("time_sec", "time_window_sec").alias("window_start_sec"),
        F.col("first_cross").cast("long").alias("crossing"),
        "speed_mps",
        F.lit(None).cast("double").alias("ratio"),
        F.lit(0).cast("long").alias("frame"),
    )
    from_frames = frame_occupancy(kept).select(
        *SERIES,
        window_start("time_sec", "time_window_sec").alias("window_start_sec"),
        F.lit(0).cast("long").alias("crossing"),
        F.lit(None).cast("double").alias("speed_mps"),
        F.col("occupancy_ratio").alias("ratio"),
        F.lit(1).cast("long").alias("frame"),
    )
    return from_pairs.unionByName(from_frames).groupBy(*SERIES, "window_start_sec").agg(
        F.sum("crossing").alias("crossings"),
        F.count("speed_mps").alias("speed_samples"),
        F.sum("frame").alias("frames"),
        F.avg("speed_mps").alias("speed_mean_mps"),
        F.avg("ratio").alias("occupancy_mean"),
    )


def timeseries_from_parts(parts: DataFrame) -> DataFrame:
    """Merge the parts into the indicator table: ``flow_count`` is NULL when nothing
    crossed (not 0), and ``speed_mean_kmh = 3.6 * speed_mean_mps``."""
    return parts.select(
        *SERIES,
        "window_start_sec",
        F.when(F.col("crossings") > 0, F.col("crossings")).cast("long").alias("flow_count"),
        "speed_mean_mps",
        "occupancy_mean",
        mps_to_kmh("speed_mean_mps").alias("speed_mean_kmh"),
    )


def timeseries(kept: DataFrame) -> DataFrame:
    """Window indicators of kept track rows (see ``rows_in_roi``)."""
    return timeseries_from_parts(window_parts(kept))


def stopped_vehicle_windows(stopped: DataFrame) -> DataFrame:
    """Per window with a stopped pair: ``stopped_pairs`` and distinct ``stopped_tracks``."""
    return (
        stopped.select(*SERIES, "track_id",
                       window_start("time_sec", "time_window_sec").alias("window_start_sec"))
        .groupBy(*SERIES, "window_start_sec")
        .agg(F.count("*").alias("stopped_pairs"),
             F.count_distinct("track_id").alias("stopped_tracks"))
    )

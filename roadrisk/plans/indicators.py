"""Jobs from tracks to per-window traffic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk import SERIES
from roadrisk.operators import calibration as cal
from roadrisk.operators import conflicts
from roadrisk.operators import trajectories as traj
from roadrisk.operators import windows as win
from roadrisk.session import job_dir
from roadrisk.sources.schemas import TIMESERIES
from roadrisk.sources.tables import current_table, read_table, replace_table

TIMESERIES_COLUMNS = [f.name for f in TIMESERIES.fields]


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rows of usable cameras inside their ROI, with calibration attached."""
    tracks = read_table(spark, data_dir, "tracks")
    calibration = cal.usable_calibration(read_table(spark, data_dir, "cameras"))
    return traj.rows_in_roi(tracks, calibration)


def validate_camera_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every camera with ``valid``, the first ``reason`` it is rejected, and its ROI area."""
    return cal.validate_cameras(read_table(spark, data_dir, "cameras"))


def tracks_in_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rows whose centre lies in their camera's ROI, all columns unchanged."""
    return kept_rows(spark, data_dir).select(*traj.TRACK_COLUMNS)


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forward crossing of the counting line per track."""
    return traj.line_crossings(kept_rows(spark, data_dir))


def instant_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid instantaneous speeds of consecutive kept observations."""
    return traj.instant_speeds(kept_rows(spark, data_dir))


def frame_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the ROI covered by vehicle boxes, per frame."""
    return win.frame_occupancy(kept_rows(spark, data_dir)).drop("time_window_sec")


def frame_road_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the road that vehicles really cover, per frame: overlaps once, nothing outside the ROI."""
    return conflicts.road_coverage(kept_rows(spark, data_dir))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vehicles that came within 1.5 seconds of colliding."""
    return conflicts.near_misses(kept_rows(spark, data_dir))


def wrong_way_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks crossing the counting line against the counted direction."""
    return traj.wrong_way_tracks(kept_rows(spark, data_dir))


def window_flow_speed_occupancy_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's three indicators with their sample counts, before merging."""
    return win.window_parts(kept_rows(spark, data_dir)).select(
        *SERIES, "window_start_sec", "crossings", "speed_samples", "frames",
        "speed_mean_mps", "occupancy_mean")


def stopped_vehicle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, pairs and distinct tracks of vehicles standing still."""
    return win.stopped_vehicle_windows(traj.stopped_pairs(kept_rows(spark, data_dir)))


def window_indicators(tracks: DataFrame, cameras: DataFrame) -> DataFrame:
    """Flow, speed and occupancy per window of the given track rows."""
    kept = traj.rows_in_roi(tracks, cal.usable_calibration(cameras))
    return win.timeseries(kept).select(*TIMESERIES_COLUMNS)


def compute_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window indicators of every video, not yet stored."""
    return window_indicators(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "cameras"))


def tracks_to_timeseries(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Read tracks and calibration with explicit schemas, report rejected cameras, compute
    flow, speed and occupancy per window and store the window table partitioned by camera
    and video, replacing earlier output of the same videos. Returns the stored table."""
    out = out_dir or job_dir(spark, data_dir, "timeseries")
    rejected = cal.rejected_cameras(read_table(spark, data_dir, "cameras"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_cameras")
    replace_table(compute_timeseries(spark, data_dir), f"{out}/windows", per_video=True)
    return current_table(spark, f"{out}/windows", TIMESERIES, per_video=True)

"""Per-camera distribution statistics with bounded error.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``), which is
partially aggregated on every task, so a camera holding a large share of all rows costs no
more than any other; its rank error is at most ``1 / accuracy`` of the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import mps_to_kmh

ACCURACY = 10_000
"""Quantile sketch accuracy: rank error at most 0.01% of the sample count."""


def speed_percentiles(speeds: DataFrame) -> DataFrame:
    """Per camera: speed samples, median and 85th percentile in km/h."""
    kmh = mps_to_kmh("speed_mps")
    return speeds.groupBy("camera_id").agg(
        F.count("*").alias("samples"),
        F.percentile_approx(kmh, [0.5, 0.85], ACCURACY).alias("_p"),
    ).select("camera_id", "samples", F.col("_p")[0].alias("p50_kmh"),
             F.col("_p")[1].alias("p85_kmh"))


def occupancy_quantiles(frames: DataFrame) -> DataFrame:
    """Per camera: frames, median, 95th percentile and maximum frame occupancy."""
    return frames.groupBy("camera_id").agg(
        F.count("*").alias("frames"),
        F.percentile_approx("occupancy_ratio", [0.5, 0.95], ACCURACY).alias("_p"),
        F.max("occupancy_ratio").alias("max_ratio"),
    ).select("camera_id", "frames", F.col("_p")[0].alias("p50_ratio"),
             F.col("_p")[1].alias("p95_ratio"), "max_ratio")


def vehicles_per_camera_day(tracks: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct vehicles (video, track) per camera and calendar day; a vehicle's day is its
    video's wall-clock start plus the track's first time. Tracks of unregistered videos
    are dropped. Each track is first reduced to one row (its first time), so the daily
    count is exact, which is within any error bound an estimate would have."""
    firsts = tracks.groupBy(*SERIES, "track_id").agg(F.min("time_sec").alias("t0"))
    starts = videos.select("video_path", "started_at")
    day = F.to_date(F.col("started_at") + F.make_dt_interval(secs=F.col("t0")))
    return (firsts.join(starts, "video_path").withColumn("day", day)
            .groupBy("camera_id", "day").agg(F.count("*").alias("vehicles_approx")))

"""Backtest of accident warnings: would a forest trained on earlier videos have warned in time?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators.labels import LEAD_TIME_SEC, accident_points
from roadrisk.operators.model import LABEL, TEST_SHARE, ranked_within

LEVELS = {"Medium": 0.4, "High": 0.8}
"""Warning levels and the risk probability from which each one warns."""


def videos_by_start(table: DataFrame, videos: DataFrame) -> DataFrame:
    """The videos of ``table`` that ``videos`` lists, with ``_rank``, their place by start and then path, and
    ``_total``, their number."""
    known = videos.select("video_path", "started_at").distinct().join(
        table.select("video_path").distinct(), "video_path", "left_semi")
    return ranked_within(known.withColumn("_all", F.lit(0)), "_all", ["started_at", "video_path"])


def split_by_start(table: DataFrame, videos: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``, true for the windows of the ``ceil(test_share * n)`` videos that began last.

    Videos that began together go by path. Windows of videos missing from ``videos`` are left out."""
    n_test = F.ceil(F.col("_total") * F.lit(test_share))
    return table.join(videos_by_start(table, videos).select(
        "video_path", (F.col("_rank") >= F.col("_total") - n_test).alias("is_test")), "video_path")


def _by_level(probability: str = "risk_prob"):
    """A row per warning level, with ``warned``."""
    return F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), (F.col(probability) >= least).alias("warned"))
        for level, least in LEVELS.items()]))


def warning_report(scored: DataFrame, accidents: DataFrame, cameras: DataFrame,
                   lead_time_sec: int = LEAD_TIME_SEC) -> DataFrame:
    """Warnings and accidents per level, from scored windows (``risk_prob``, ``risk_label``).

    A warning is true if its window is labelled. An accident is warned of if a warned window that it
    labels had ended by then. ``precision`` and ``recall`` are null where nothing can be divided.
    Windows meet accidents by series and span of ``lead_time_sec``, so each accident only sees
    the windows of two spans."""
    by_level = scored.select(LABEL, _by_level()).groupBy("level").agg(
        F.count("*").alias("test_windows"), F.count_if("warned").alias("warnings"),
        F.count_if(F.col("warned") & (F.col(LABEL) == 1)).alias("true_warnings"))

    start, time = F.col("window_start_sec"), F.col("accident_time_sec")
    span = F.floor(start / lead_time_sec)
    windows = scored.join(cameras.select("camera_id", "time_window_sec"), "camera_id", "left").select(
        *SERIES, "window_start_sec", "time_window_sec", "risk_prob",
        F.explode(F.array(span, span + 1)).alias("_span"))
    events = accident_points(accidents).withColumn("_span", F.floor(time / lead_time_sec))
    reached = windows.join(events, [*SERIES, "_span"]).where(time.between(start, start + lead_time_sec))
    in_time = F.coalesce(start + F.col("time_window_sec") <= time, F.lit(False))
    seen = (reached.select("accident_id", in_time.alias("in_time"), _by_level())
            .groupBy("level", "accident_id").agg(F.max(F.col("warned") & F.col("in_time")).alias("warned"))
            .groupBy("level").agg(F.count("*").alias("accidents"), F.count_if("warned").alias("warned_accidents")))

    levels = scored.sparkSession.createDataFrame([(level,) for level in LEVELS], "level string")
    counts = levels.join(by_level, "level", "left").join(seen, "level", "left").na.fill(0)
    return counts.select(
        "level", "test_windows", "warnings", "true_warnings", "accidents", "warned_accidents",
        F.try_divide(F.col("true_warnings").cast("double"), F.col("warnings")).alias("precision"),
        F.try_divide(F.col("warned_accidents").cast("double"), F.col("accidents")).alias("recall"))

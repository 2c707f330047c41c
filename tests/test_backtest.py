"""Backtest of warnings, on rows made up for the tests and on the stored tables."""

from datetime import datetime

from roadrisk.operators import backtest
from roadrisk.plans import modeling

SCORED = "camera_id string, video_path string, window_start_sec long, risk_label int, risk_prob double"


def test_later_videos_are_for_testing(spark):
    days = {"a": 3, "b": 1, "c": 3, "d": 2, "absent": 9}
    videos = spark.createDataFrame([(v, datetime(2024, 1, d)) for v, d in days.items()],
                                   "video_path string, started_at timestamp")
    windows = spark.createDataFrame([("cam", v, w, 0, 0.0) for v in "abcdx" for w in (0, 60)], SCORED)
    rows = backtest.split_by_start(windows, videos).collect()
    assert len(rows) == 8
    assert {r.video_path for r in rows if r.is_test} == {"a", "c"}


def test_accidents_count_as_warned_only_after_the_window(spark):
    scored = spark.createDataFrame([
        ("cam", "v", 0, 1, 0.9), ("cam", "v", 60, 1, 0.5), ("cam", "v", 120, 1, 0.1),
        ("cam", "v", 900, 0, 0.85), ("cam", "w", 0, 1, 0.95), ("new", "x", 0, 1, 0.9)], SCORED)
    accidents = spark.createDataFrame([
        ("early", "cam", "v", 300.0), ("early", "cam", "v", 300.0), ("late", "cam", "v", 360.0),
        ("inside", "cam", "w", 59.0), ("no window", "cam", "v", 850.0), ("untimed", "cam", "v", None),
        ("no length", "new", "x", 100.0)],
        "accident_id string, camera_id string, video_path string, accident_time_sec double")
    cameras = spark.createDataFrame([("cam", 60)], "camera_id string, time_window_sec long")
    got = {r.level: tuple(r)[1:] for r in backtest.warning_report(scored, accidents, cameras).collect()}
    assert got == {"Medium": (6, 5, 4, 4, 2, 0.8, 0.5), "High": (6, 4, 3, 4, 1, 0.75, 0.25)}
    empty = {r.level: tuple(r)[1:] for r in backtest.warning_report(
        scored.limit(0), accidents, cameras).collect()}
    assert empty == dict.fromkeys(["Medium", "High"], (0, 0, 0, 0, 0, None, None))


def test_backtest_warns_of_accidents(spark, data_root):
    rows = {r.level: r for r in modeling.backtest_warnings(spark, f"{data_root}/sf0.1").collect()}
    medium, high = rows["Medium"], rows["High"]
    assert medium.recall > 0.5 and medium.test_windows == high.test_windows
    assert all(high[c] <= medium[c] for c in ("warnings", "true_warnings", "warned_accidents"))


def test_detections_to_latest_risk(spark, sf01):
    rows = modeling.detections_to_latest_risk(spark, sf01).collect()
    assert rows and len({r.video_path for r in rows}) == len(rows)
    assert all(0 <= r.risk_prob <= 1 for r in rows)

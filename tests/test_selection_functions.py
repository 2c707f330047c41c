"""Window selection rules and column functions, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from roadrisk.functions import clock_text, frame_time, risk_class, window_start
from roadrisk.operators import labels as lab
from roadrisk.operators import selection as sel
from roadrisk.operators.detection import VEHICLE_CLASSES


def test_nearest_window_ties_go_earlier(spark):
    windows = spark.createDataFrame([("c", "v", w) for w in [0, 60, 180, 300]],
                                    "camera_id string, video_path string, window_start_sec long")
    req = spark.createDataFrame(
        [("c", "v", 1, 120.0), ("c", "v", 2, 180.0), ("c", "v", 3, 9999.0), ("c", "v", 4, None),
         ("c", "v", 5, -50.0), ("c", "v", 6, 120.0), ("c", "other", 7, 10.0)],
        "camera_id string, video_path string, request_id long, target_sec double")
    got = {r.request_id: (r.window_start_sec, r.distance_sec)
           for r in sel.nearest_window(req, windows).collect()}
    assert got == {1: (60, 60.0), 2: (180, 0.0), 3: (300, 9699.0), 4: (300, None),
                   5: (0, 50.0), 6: (60, 60.0)}


def test_latest_window(spark):
    w = spark.createDataFrame([("c", "v", 0, 1.0), ("c", "v", 120, 2.0), ("c", "u", 60, 3.0)],
                              "camera_id string, video_path string, window_start_sec long, x double")
    got = {(r.video_path, r.window_start_sec, r.x) for r in sel.latest_window(w).collect()}
    assert got == {("v", 120, 2.0), ("u", 60, 3.0)}


def test_labels_readme_accidents(spark):
    """Accidents at 1800 and 2700 s over unbroken 60 s windows label 12 windows; the
    boundary accident also labels its own window."""
    windows = spark.createDataFrame([("c", "v", w) for w in range(0, 3600, 60)],
                                    "camera_id string, video_path string, window_start_sec long")
    acc = spark.createDataFrame([(1, "c", "v", 1800.0), (2, "c", "v", 2700.0), (3, "c", "v", None)],
                                "accident_id long, camera_id string, video_path string, "
                                "accident_time_sec double")
    rows = lab.label_windows(windows, acc).collect()
    risky = sorted(r.window_start_sec for r in rows if r.label_300 == 1)
    assert risky == list(range(1500, 1801, 60)) + list(range(2400, 2701, 60))
    none = lab.label_windows(windows, acc.limit(0)).collect()
    assert all(r.label_300 == 0 for r in none) and len(none) == 60


def test_column_functions(spark):
    df = spark.createDataFrame([(180, 0.399), (3660, 0.4), (59, 0.799), (0, 0.8), (61, None)],
                               "s long, p double")
    got = df.select(clock_text("s").alias("c"), risk_class("p").alias("r")).collect()
    assert [(r.c, r.r) for r in got] == [("03:00", "Low"), ("61:00", "Medium"), ("00:59", "Medium"),
                                         ("00:00", "High"), ("01:01", "Low")]
    t = spark.createDataFrame([(1, 10.0), (5, 0.0), (5, None)], "f long, fps double")
    assert [r[0] for r in t.select(frame_time("f", "fps")).collect()] == [0.1, None, None]
    w = spark.createDataFrame([(59.9, 60), (60.0, 60), (119.5, 30)], "t double, w long")
    assert [r[0] for r in w.select(window_start("t", "w")).collect()] == [0, 60, 90]


def test_vehicle_classes():
    assert VEHICLE_CLASSES == (2, 3, 5, 7)


def test_assessment_fallbacks_and_required_columns(spark):
    """A scored row without canonical signals falls back to the raw measures, or NULL."""
    df = spark.createDataFrame([(3.0, 0.2)], "flow_count double, occupancy_mean double")
    row = sel.assessment_signals(df).collect()[0]
    assert (row.flow_t, row.speed_t, row.occ_t) == (3.0, None, 0.2)
    with pytest.raises(ValueError, match="window_start_sec"):
        sel.require_columns(df, "window_start_sec")

"""A hand-worked example: five tracks of one video at one frame per second, expected
indicators, labels and features computed by hand.

The tracks, calibration and accident below are made up for the test. ROI 0..100 on both
axes, counting line at y = 50, 0.5 m per pixel, 60 s windows, one accident at 480 s.
"""

import math

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import calibration as cal
from roadrisk.operators import features as feat
from roadrisk.operators import trajectories as traj
from roadrisk.operators import windows as win
from roadrisk.sources.schemas import ACCIDENTS, CAMERAS, TRACKS

ROWS = [  # track_id, time_sec, x_center, y_center, width, height
    (1, 1, 50, 60, 10, 10), (1, 2, 50, 50, 10, 10), (1, 3, 50, 55, 10, 10), (1, 4, 50, 45, 10, 10),
    (2, 1, 100, 40, 10, 10), (2, 2, 100, 60, 10, 10), (2, 3, 100, 60, 10, 10),
    (3, 58, 50, 70, 10, 10), (3, 59, 101, 45, 10, 10), (3, 60, 50, 30, 10, 10),
    (4, 181, 50, 50, 10, 10), (4, 182, 50, 40, 10, 10),
    (5, 300, 50, 20, 200, 100),
]


@pytest.fixture(scope="module")
def example(spark):
    tracks = spark.createDataFrame(
        [("cam", "clip", t, float(t), tid, float(x), float(y), float(w), float(h))
         for tid, t, x, y, w, h in ROWS], TRACKS)
    cameras = spark.createDataFrame(
        [("cam", (0.0, 100.0, 0.0, 100.0), 0.5, 50.0, 60, None)], CAMERAS)
    accidents = spark.createDataFrame([(1, "cam", "clip", 480.0, "made up", "high", None)],
                                      ACCIDENTS)
    kept = traj.rows_in_roi(tracks, cal.usable_calibration(cameras))
    return tracks, cameras, accidents, kept


def by_window(df):
    return {r["window_start_sec"]: r for r in df.collect()}


def test_crossings(example):
    *_, kept = example
    got = {r.track_id: r.cross_time_sec for r in traj.line_crossings(kept).collect()}
    assert got == {1: 2.0, 3: 60.0}


def test_speeds(example):
    *_, kept = example
    got = sorted((r.track_id, r.time_sec, r.speed_mps) for r in traj.instant_speeds(kept).collect())
    assert got == [(1, 2.0, 5.0), (1, 3.0, 2.5), (1, 4.0, 5.0), (2, 2.0, 10.0), (3, 60.0, 10.0),
                   (4, 182.0, 5.0)]


def test_timeseries(example):
    *_, kept = example
    ts = by_window(win.timeseries(kept))
    assert sorted(ts) == [0, 60, 180, 300]
    expect = {0: (1, 5.625, 0.016, 20.25), 60: (1, 10.0, 0.01, 36.0),
              180: (None, 5.0, 0.01, 18.0), 300: (None, None, 2.0, None)}
    for w, (flow, mps, occ, kmh) in expect.items():
        r = ts[w]
        assert r.flow_count == flow
        for got, exp in [(r.speed_mean_mps, mps), (r.occupancy_mean, occ), (r.speed_mean_kmh, kmh)]:
            assert (got is None and exp is None) or math.isclose(got, exp, rel_tol=1e-12)


def test_labels_and_features(example):
    _, _, accidents, kept = example
    table = by_window(feat.risk_windows(win.timeseries(kept), accidents))
    assert {w: r.risk_label for w, r in table.items()} == {0: 0, 60: 0, 180: 1, 300: 1}
    expect = {
        0: (1, 1, 20.25, 0, 0, 0),
        60: (1, 1, 28.125, 11.136932, 0.395980, 15.75),
        180: (0, 1, 24.75, 9.807523, 0.396264, -18),
        300: (0, 1, 27, 12.727922, 0.471405, 0),
    }
    for w, values in expect.items():
        r = table[w]
        got = (r.flow_t, r.flow_mean_3, r.speed_mean_3, r.speed_std_3, r.speed_cv_3,
               r.speed_delta_1)
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got, values)), (w, got)
    assert table[180].flow_count == 0 and table[300].speed_t == 0.0


def test_zero_area_roi_is_rejected(spark):
    cams = spark.createDataFrame(
        [("flat", (5.0, 5.0, 0.0, 10.0), 0.5, 5.0, 60, None),
         ("none", None, None, None, 60, None),
         ("ok", (0.0, 1.0, 0.0, 1.0), 0.5, 0.5, 60, None),
         ("zero_w", (0.0, 1.0, 0.0, 1.0), 0.5, 0.5, 0, None)], CAMERAS)
    got = {r.camera_id: r.reason for r in cal.validate_cameras(cams).collect()}
    assert got == {"flat": "roi_area", "none": "missing", "ok": None, "zero_w": "window"}
    assert [r.camera_id for r in cal.usable_calibration(cams).collect()] == ["ok"]


def test_speed_requires_a_speed_column(spark):
    df = spark.createDataFrame([(1.0, 0.1)], "flow_count double, occupancy_mean double")
    with pytest.raises(ValueError):
        feat.canonical_signals(df)


def test_speed_cap_and_equal_times(spark):
    """Exactly 60 m/s is dropped, and two rows at the same time give no speed."""
    tracks = spark.createDataFrame(
        [("cam", "clip", 1, 1.0, 1, 5.0, 10.0, 1.0, 1.0),
         ("cam", "clip", 2, 2.0, 1, 5.0, 130.0, 1.0, 1.0),
         ("cam", "clip", 3, 2.0, 1, 5.0, 140.0, 1.0, 1.0)], TRACKS)
    cams = spark.createDataFrame([("cam", (0.0, 500.0, 0.0, 500.0), 0.5, 50.0, 60, None)], CAMERAS)
    kept = traj.rows_in_roi(tracks, cal.usable_calibration(cams))
    assert traj.instant_speeds(kept).count() == 0


def test_rows_out_of_order_give_the_same_answer(example, spark):
    tracks, cameras, accidents, kept = example
    shuffled = tracks.orderBy(F.rand(7)).repartition(5)
    again = traj.rows_in_roi(shuffled, cal.usable_calibration(cameras))
    a = sorted(map(tuple, win.timeseries(kept).collect()), key=lambda r: r[2])
    b = sorted(map(tuple, win.timeseries(again).collect()), key=lambda r: r[2])
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == y or math.isclose(x, y, rel_tol=1e-12)


def test_calibration_json_and_csv_roundtrip(spark, tmp_path):
    """Calibration written as a JSON object (made up for the test) reads back with the nested
    ROI; a table written as CSV reads back identically with its explicit schema."""
    from roadrisk.sources import tables
    from roadrisk.sources.schemas import TRACKS

    (tmp_path / "cal.json").write_text(
        '{"camera_id": "cam", "roi": {"x_min": 0, "x_max": 100, "y_min": 0, "y_max": 100}, '
        '"meters_per_pixel_y": 0.5, "counting_line_y": 50, "time_window_sec": 60}')
    cal_df = tables.read_calibration_json(spark, str(tmp_path / "cal.json"))
    row = cal_df.collect()[0]
    assert row.roi.x_max == 100.0 and row.time_window_sec == 60
    tracks = spark.createDataFrame(
        [("cam", "clip", t, float(t), tid, float(x), float(y), float(w), float(h))
         for tid, t, x, y, w, h in ROWS], TRACKS)
    tables.write_csv(tracks, str(tmp_path / "tracks_csv"))
    back = tables.read_csv(spark, str(tmp_path / "tracks_csv"), TRACKS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tracks.collect()))


def test_stopped_vehicle_windows(spark):
    """Made-up tracks: a vehicle standing for two pairs, a repeated row (zero gap, not a
    stop), the same y at the same time on a new frame (not a stop) and a stop in the next
    window."""
    from roadrisk.sources.schemas import CAMERAS

    rows = [
        ("cam", "clip", 1, 1.0, 1, 50.0, 40.0, 5.0, 5.0),
        ("cam", "clip", 2, 2.0, 1, 50.0, 40.0, 5.0, 5.0),
        ("cam", "clip", 3, 3.0, 1, 50.0, 40.0, 5.0, 5.0),
        ("cam", "clip", 3, 3.0, 1, 50.0, 40.0, 5.0, 5.0),
        ("cam", "clip", 4, 3.0, 1, 50.0, 40.0, 5.0, 5.0),
        ("cam", "clip", 70, 70.0, 2, 20.0, 30.0, 5.0, 5.0),
        ("cam", "clip", 71, 71.0, 2, 20.0, 30.0, 5.0, 5.0),
    ]
    tracks = spark.createDataFrame(rows, TRACKS)
    cams = spark.createDataFrame([("cam", (0.0, 100.0, 0.0, 100.0), 0.5, 50.0, 60, None)], CAMERAS)
    kept = traj.rows_in_roi(tracks, cal.usable_calibration(cams))
    got = {r.window_start_sec: (r.stopped_pairs, r.stopped_tracks)
           for r in win.stopped_vehicle_windows(traj.stopped_pairs(kept)).collect()}
    assert got == {0: (2, 1), 60: (1, 1)}


def test_unmatched_accident_reasons(spark):
    """Made-up windows and accident reports covering every reason, with a repeated row."""
    from roadrisk.operators import reports as rep

    windows = spark.createDataFrame([("cam", "a", 0), ("cam", "a", 60)],
                                    "camera_id string, video_path string, window_start_sec long")
    acc = spark.createDataFrame(
        [(1, "cam", "a", None, "made up", "low", None), (1, "cam", "a", None, "made up", "low", None),
         (2, "cam", "a", -5.0, "made up", "low", None), (3, "cam", "b", 10.0, "made up", "low", None),
         (4, "cam", "a", 5000.0, "made up", "low", None), (5, "cam", "a", 100.0, "made up", "low", None)],
        ACCIDENTS)
    got = {r.accident_id: r.reason for r in rep.unmatched_accidents(windows, acc).collect()}
    assert got == {1: "no_time", 2: "negative", 3: "no_windows", 4: "out_of_range"}

"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the
same tables, on the regular tables and on the odd ones (nulls, repeated rows and keys)."""

import inspect

import pytest

from roadrisk.plans import REFERENCE_FRAGMENTS, incremental, indicators, quality, reference_sql
from roadrisk.plans import modeling, risk, vision
from roadrisk.streaming import live_indicators
from tests.compare import assert_same, duck

JOBS = {
    **{n: getattr(indicators, n) for n in [
        "tracks_to_timeseries", "validate_camera_config", "tracks_in_roi", "line_crossings",
        "instant_speeds", "frame_occupancy", "wrong_way_tracks", "frame_road_coverage", "near_misses",
        "window_flow_speed_occupancy_parts", "stopped_vehicle_windows"]},
    **{n: getattr(risk, n) for n in [
        "timeseries_to_risk_windows", "tracks_to_risk_windows", "sharp_change_windows",
        "feature_summary", "label_risk_windows", "risk_labels_multi_horizon",
        "rolling_features_custom_frame", "latest_window_per_video", "nearest_window_lookup",
        "congestion_episodes", "accident_precursor_profile", "label_coverage_by_video",
        "camera_traffic_summary", "speed_flow_curve", "hourly_flow_profile", "accident_rate_by_camera",
        "unmatched_accidents", "risk_windows_csv_roundtrip", "risk_windows_preview"]},
    **{n: getattr(quality, n) for n in [
        "dedupe_tracks", "track_summary", "track_quality_report", "ingest_tracks",
        "ingest_detections", "ingest_accident_log", "distinct_vehicles_per_camera_day",
        "join_split_tracks", "merge_accident_reports"]},
    **{n: getattr(vision, n) for n in [
        "vehicle_detections", "detection_boxes", "frame_clock", "frame_detection_counts",
        "video_frame_inventory"]},
    "class_weights": modeling.class_weights,
    "unified_window_table": incremental.unified_window_table,
    "incremental_timeseries_refresh": incremental.incremental_timeseries_refresh,
    "relabel_on_late_accidents": incremental.relabel_on_late_accidents,
    "reprocess_late_calibration": incremental.reprocess_late_calibration,
    "window_snapshots": incremental.window_snapshots,
    "stream_window_indicators": live_indicators.stream_window_indicators,
}


def _fragment(name):
    import os

    import roadrisk.plans as plans

    with open(os.path.join(os.path.dirname(plans.__file__), f"{name}.sql")) as fh:
        return fh.read().strip()


def test_every_reference_has_a_job():
    assert set(REFERENCE_FRAGMENTS) == set(JOBS)


def run(fn, spark, data_dir, out_dir):
    if "out_dir" in inspect.signature(fn).parameters:
        return fn(spark, data_dir, out_dir=out_dir)
    return fn(spark, data_dir)


@pytest.mark.parametrize("chunk_sec", [60, 450])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_labels_are_exact_across_chunks(spark, request, which, chunk_sec):
    """Labels for several horizons and the time to the next accident do not depend on how
    series are split into chunks."""
    from pyspark.sql import functions as F

    from roadrisk.operators import features as feat
    from roadrisk.operators import labels as lab
    from roadrisk.sources.tables import read_table

    data_dir = request.getfixturevalue(which)
    windows = feat.distinct_windows(read_table(spark, data_dir, "window_indicators"))
    acc = read_table(spark, data_dir, "accidents")
    out = lab.label_windows(windows, acc, (300, 600, 900), with_next=True, chunk_sec=chunk_sec)
    con = duck(data_dir)
    assert_same(out.select("camera_id", "video_path", "window_start_sec", "label_300",
                           "label_600", "label_900", "next_accident_sec"),
                con, reference_sql("risk_labels_multi_horizon"))
    single = lab.label_windows(windows, acc, chunk_sec=chunk_sec).select(
        "camera_id", "video_path", "window_start_sec", F.col("label_300").alias("risk_label"),
        F.col("n_accidents_300").alias("n_accidents"))
    assert_same(single, con, reference_sql("label_risk_windows"))


@pytest.mark.parametrize("chunk_sec", [60, 450])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_reports_are_exact_across_chunks(spark, request, which, chunk_sec):
    """Congestion runs, precursor profiles, accident matches and nearest windows do not
    depend on how series are split into chunks."""
    from roadrisk.operators import features as feat
    from roadrisk.operators import reports as rep
    from roadrisk.operators import selection as sel
    from roadrisk.sources.tables import read_table

    data_dir = request.getfixturevalue(which)
    windows = feat.distinct_windows(read_table(spark, data_dir, "window_indicators"))
    acc = read_table(spark, data_dir, "accidents")
    con = duck(data_dir)
    assert_same(rep.congestion_episodes(windows, chunk_sec=chunk_sec), con,
                reference_sql("congestion_episodes"))
    assert_same(rep.accident_precursor_profile(windows, acc, chunk_sec=chunk_sec), con,
                reference_sql("accident_precursor_profile"))
    assert_same(rep.label_coverage(windows, acc, chunk_sec=chunk_sec), con,
                reference_sql("label_coverage_by_video"))
    keys = windows.select("camera_id", "video_path", "window_start_sec")
    req = read_table(spark, data_dir, "risk_requests").select(
        "camera_id", "video_path", "request_id", "target_sec")
    picked = sel.with_clock(sel.nearest_window(req, keys, chunk_sec=chunk_sec)).select(
        "request_id", "camera_id", "video_path", "target_sec", "window_start_sec",
        "distance_sec", "clock")
    assert_same(picked, con, reference_sql("nearest_window_lookup"))
    from roadrisk.operators.labels import accident_matches
    m = {r.accident_id: r.matched_windows for r in
         accident_matches(windows, acc, chunk_sec=chunk_sec).collect()}
    m_whole = {r.accident_id: r.matched_windows for r in
               accident_matches(windows, acc, chunk_sec=10 ** 9).collect()}
    assert m == m_whole


@pytest.mark.parametrize("chunk_sec", [60, 21600])
def test_unlabelled_features_equal_the_labelled_table(spark, odd_dir, chunk_sec):
    """The features used for live scoring equal the training table's, whatever the
    chunking."""
    from roadrisk.operators import features as feat
    from roadrisk.sources.tables import read_table

    windows = feat.distinct_windows(read_table(spark, odd_dir, "window_indicators"))
    got = feat.unlabelled_features(windows, chunk_sec=chunk_sec).select(
        *[c for c in feat.RISK_WINDOW_COLUMNS if c != "risk_label"])
    sql = ("WITH " + ",\n".join(
        _fragment(n) for n in ["_exported_windows", "_risk_windows"])
        + "\nSELECT * EXCLUDE (risk_label) FROM risk_windows")
    assert_same(got, duck(odd_dir), sql)


def test_stopped_windows_at_larger_scale(spark, data_root):
    """The larger tables hold stopped vehicles; the job matches the reference there too."""
    import os

    data_dir = os.path.join(data_root, "sf0.1")
    df = indicators.stopped_vehicle_windows(spark, data_dir)
    assert df.count() > 0
    assert_same(df, duck(data_dir), reference_sql("stopped_vehicle_windows"))

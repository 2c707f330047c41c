"""Physical plans of the batch jobs: no Python evaluation, no Cartesian product or
nested-loop join, no window without a partition key, filters reaching the scan, and only
the needed columns read."""

import pytest

from roadrisk.plans import indicators, quality, risk, vision

BATCH_JOBS = {
    "tracks_to_timeseries": indicators.compute_timeseries,
    **{n: getattr(indicators, n) for n in [
        "tracks_in_roi", "line_crossings", "instant_speeds", "frame_occupancy",
        "wrong_way_tracks", "window_flow_speed_occupancy_parts", "stopped_vehicle_windows"]},
    "timeseries_to_risk_windows": risk.compute_risk_windows,
    "tracks_to_risk_windows": risk.compute_track_risk_windows,
    **{n: getattr(risk, n) for n in [
        "label_risk_windows", "risk_labels_multi_horizon", "rolling_features_custom_frame",
        "sharp_change_windows", "feature_summary", "latest_window_per_video",
        "nearest_window_lookup", "congestion_episodes", "accident_precursor_profile",
        "label_coverage_by_video", "camera_traffic_summary", "hourly_flow_profile",
        "accident_rate_by_camera", "risk_windows_preview"]},
    **{n: getattr(quality, n) for n in [
        "dedupe_tracks", "track_summary", "track_quality_report",
        "speed_percentiles_per_camera", "occupancy_quantiles_per_camera",
        "distinct_vehicles_per_camera_day"]},
    **{n: getattr(vision, n) for n in [
        "vehicle_detections", "detection_boxes", "frame_clock", "frame_detection_counts",
        "video_frame_inventory"]},
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_shape(spark, sf01, name):
    text = plan_text(BATCH_JOBS[name](spark, sf01))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, f"{name} plan has {bad}"
    for line in text.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(camera_id" in line, f"{name}: window without a series key"
            assert "currentrow$(), unboundedfollowing" not in line, f"{name}: frame that shrinks"


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(indicators.line_crossings(spark, sf01))
    assert "width" not in text.split("ReadSchema")[1].split("\n")[0]

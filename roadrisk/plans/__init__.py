"""End-to-end jobs. Each reads the stored tables it needs from a data folder, runs the
operators and returns a DataFrame; jobs that store results write them below the session's
shared folder (``roadrisk.session.job_dir``) or to an explicit path."""

import os

_HERE = os.path.dirname(__file__)

PAIRS_PREFIX = "_calibrated_pairs"
"""SQL fragment (common table expressions) shared by the track-based reference queries."""

REFERENCE_FRAGMENTS = {
    "tracks_to_timeseries": [PAIRS_PREFIX],
    "tracks_in_roi": [PAIRS_PREFIX],
    "line_crossings": [PAIRS_PREFIX],
    "instant_speeds": [PAIRS_PREFIX],
    "frame_occupancy": [PAIRS_PREFIX],
    "wrong_way_tracks": [PAIRS_PREFIX],
    "window_flow_speed_occupancy_parts": [PAIRS_PREFIX],
    "stopped_vehicle_windows": [PAIRS_PREFIX],
    "incremental_timeseries_refresh": [PAIRS_PREFIX],
    "stream_window_indicators": [PAIRS_PREFIX],
    "window_snapshots": [PAIRS_PREFIX],
    "frame_road_coverage": [PAIRS_PREFIX],
    "near_misses": [PAIRS_PREFIX],
    "join_split_tracks": [],
    "merge_accident_reports": [],
    "reprocess_late_calibration": [PAIRS_PREFIX, "_track_windows", "_risk_windows"],
    "track_summary": [PAIRS_PREFIX],
    "validate_camera_config": [],
    "timeseries_to_risk_windows": ["_exported_windows", "_risk_windows"],
    "risk_windows_csv_roundtrip": ["_exported_windows", "_risk_windows"],
    "risk_windows_preview": ["_exported_windows", "_risk_windows"],
    "tracks_to_risk_windows": [PAIRS_PREFIX, "_track_windows", "_risk_windows"],
    "relabel_on_late_accidents": ["_exported_windows", "_risk_windows"],
    "sharp_change_windows": ["_exported_windows", "_risk_windows"],
    "feature_summary": ["_exported_windows", "_risk_windows"],
    "class_weights": ["_exported_windows", "_risk_windows"],
    "label_risk_windows": ["_exported_windows", "_risk_windows"],
    "risk_labels_multi_horizon": ["_exported_windows", "_risk_windows"],
    "rolling_features_custom_frame": ["_exported_windows"],
    "latest_window_per_video": ["_exported_windows"],
    "nearest_window_lookup": [],
    "congestion_episodes": ["_exported_windows"],
    "accident_precursor_profile": ["_exported_windows", "_risk_windows"],
    "label_coverage_by_video": ["_exported_windows", "_risk_windows", "_labelled_keys"],
    "camera_traffic_summary": ["_exported_windows", "_risk_windows", "_labelled_keys"],
    "hourly_flow_profile": ["_exported_windows"],
    "speed_flow_curve": [],
    "accident_rate_by_camera": [],
    "unmatched_accidents": [PAIRS_PREFIX, "_all_windows"],
    "unified_window_table": [PAIRS_PREFIX, "_exported_windows"],
    "dedupe_tracks": [],
    "track_quality_report": [],
    "vehicle_detections": [],
    "detection_boxes": [],
    "frame_clock": [],
    "frame_detection_counts": [],
    "video_frame_inventory": [],
    "ingest_tracks": [],
    "ingest_detections": [],
    "ingest_accident_log": [],
    "distinct_vehicles_per_camera_day": [],
}
"""Jobs with reference SQL, and the shared fragments each one builds on."""


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what a job returns, over the stored tables
    registered as views under their names; the tests check the Spark plans against it.
    Shared fragments become the query's common table expressions."""
    fragments = [_read(f) for f in REFERENCE_FRAGMENTS[name]]
    body = _read(name)
    if not fragments:
        return body
    return "WITH " + ",\n".join(fragments) + "\n" + body

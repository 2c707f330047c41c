"""Explicit schemas of every stored table.

Readers always pass these, so no job infers types from the data. Column order follows the
stored files; CSV binds columns by position, so the same order is used there.
"""

from pyspark.sql import types as T

ROI = T.StructType(
    [
        T.StructField("x_min", T.DoubleType()),
        T.StructField("x_max", T.DoubleType()),
        T.StructField("y_min", T.DoubleType()),
        T.StructField("y_max", T.DoubleType()),
    ]
)

CAMERAS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("roi", ROI),
        T.StructField("meters_per_pixel_y", T.DoubleType()),
        T.StructField("counting_line_y", T.DoubleType()),
        T.StructField("time_window_sec", T.LongType()),
        T.StructField("calibrated_at", T.TimestampNTZType()),
    ]
)

CALIBRATION_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SITE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

VIDEOS = T.StructType(
    [
        T.StructField("video_path", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("frame_count", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TRACKS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("time_sec", T.DoubleType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("x_center", T.DoubleType()),
        T.StructField("y_center", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("image", T.BinaryType()),
    ]
)

DETECTIONS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("time_sec", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("appearance", T.ArrayType(T.FloatType())),
    ]
)

WINDOW_INDICATORS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("window_start_sec", T.LongType()),
        T.StructField("flow_count", T.DoubleType()),
        T.StructField("speed_mean_mps", T.DoubleType()),
        T.StructField("occupancy_mean", T.DoubleType()),
        T.StructField("speed_mean_kmh", T.DoubleType()),
    ]
)

ACCIDENTS = T.StructType(
    [
        T.StructField("accident_id", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("accident_time_sec", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

RISK_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("target_sec", T.DoubleType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "cameras": CAMERAS,
    "calibration_files": CALIBRATION_FILES,
    "site_files": SITE_FILES,
    "videos": VIDEOS,
    "tracks": TRACKS,
    "frames": FRAMES,
    "detections": DETECTIONS,
    "window_indicators": WINDOW_INDICATORS,
    "accidents": ACCIDENTS,
    "risk_requests": RISK_REQUESTS,
}
"""Stored tables by name; ``sources.tables.read_table`` looks schemas up here."""

TIMESERIES = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("video_path", T.StringType()),
        T.StructField("window_start_sec", T.LongType()),
        T.StructField("flow_count", T.LongType()),
        T.StructField("speed_mean_mps", T.DoubleType()),
        T.StructField("occupancy_mean", T.DoubleType()),
        T.StructField("speed_mean_kmh", T.DoubleType()),
    ]
)
"""Window indicators computed from tracks (flow is a count of crossing tracks)."""

RISK_WINDOWS_SCHEMA = T.StructType(
    [f for f in TIMESERIES.fields]
    + [T.StructField("risk_label", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in [
        "flow_t", "speed_t", "occ_t",
        "flow_mean_3", "flow_std_3", "flow_cv_3", "flow_delta_1",
        "speed_mean_3", "speed_std_3", "speed_cv_3", "speed_delta_1",
        "occ_mean_3", "occ_std_3", "occ_cv_3", "occ_delta_1"]]
)
"""The labelled feature table: window indicators, the label and the 15 derived columns."""

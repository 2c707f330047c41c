"""Camera calibration: validation with a reason, and the usable calibration columns.

A camera is usable when its ROI, scale, counting line and window length are all present,
the ROI has a positive area and the window is positive. Rejected cameras contribute nothing
to any indicator; ``validate_cameras`` says why each one is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import roi_area

CALIBRATION_COLUMNS = [
    "camera_id", "x_min", "x_max", "y_min", "y_max",
    "meters_per_pixel_y", "counting_line_y", "time_window_sec", "roi_area",
]


def _flat(cameras: DataFrame) -> DataFrame:
    return cameras.select(
        "camera_id",
        F.col("roi.x_min").alias("x_min"),
        F.col("roi.x_max").alias("x_max"),
        F.col("roi.y_min").alias("y_min"),
        F.col("roi.y_max").alias("y_max"),
        "meters_per_pixel_y",
        "counting_line_y",
        "time_window_sec",
    ).withColumn("roi_area", roi_area(F.col("x_min"), F.col("x_max"),
                                      F.col("y_min"), F.col("y_max")))


def validate_cameras(cameras: DataFrame) -> DataFrame:
    """One row per camera: ``camera_id, valid, reason, roi_area``. The reason is the first
    that applies: ``missing`` (a NULL setting or bound), ``roi_area`` (area <= 0), ``window``
    (window length <= 0); NULL for a usable camera."""
    flat = _flat(cameras)
    missing = F.lit(False)
    for c in ["x_min", "x_max", "y_min", "y_max", "meters_per_pixel_y",
              "counting_line_y", "time_window_sec"]:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, F.lit("missing"))
        .when(F.col("roi_area") <= 0, F.lit("roi_area"))
        .when(F.col("time_window_sec") <= 0, F.lit("window"))
    )
    return flat.select(
        "camera_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("roi_area").cast("double").alias("roi_area"),
    )


def usable_calibration(cameras: DataFrame) -> DataFrame:
    """The calibration columns of usable cameras, flattened (see ``CALIBRATION_COLUMNS``)."""
    flat = _flat(cameras)
    ok = F.lit(True)
    for c in CALIBRATION_COLUMNS[1:]:
        ok = ok & F.col(c).isNotNull()
    ok = ok & (F.col("roi_area") > 0) & (F.col("time_window_sec") > 0)
    return flat.where(ok).select(*CALIBRATION_COLUMNS)


def latest_cameras(cameras: DataFrame) -> DataFrame:
    """The last calibrated row of each camera; a row without a date counts as the earliest."""
    date = F.struct(F.col("calibrated_at").isNotNull(), "calibrated_at")
    return cameras.groupBy("camera_id").agg(F.max_by(F.struct(*cameras.columns), date).alias("_c")).select("_c.*")


def rejected_cameras(cameras: DataFrame) -> DataFrame:
    """Cameras that cannot be used, with the reason."""
    return validate_cameras(cameras).where(~F.col("valid")).select("camera_id", "reason")


def attach_calibration(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Inner-join rows to their camera's usable calibration. The calibration has one row per
    camera and does not grow with footage, so Spark sends it to every task."""
    return df.join(calibration, "camera_id")

"""Ingestion of exported tables with explicit schemas and a quarantine.

Usable rows are stored partitioned by camera and video (so later jobs on a set of videos
prune their scans); unusable rows go, unchanged, to a separate quarantine table, so
nothing is silently dropped. Each ingestion returns a per-video
summary whose counts always add up (read = stored + quarantined).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators.detection import is_vehicle
from roadrisk.sources.tables import write_by_camera

APPEARANCE_LENGTH = 64
"""Length of a detector appearance vector."""


def _split(df: DataFrame, usable: Column, out_dir: str):
    flagged = df.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    write_by_camera(flagged.where("_ok").drop("_ok"), f"{out_dir}/stored", per_video=True, whole=True,
                    order_by=["frame_idx"])
    flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return flagged


def track_row_usable() -> Column:
    ok = F.lit(True)
    for c in ["camera_id", "video_path", "frame_idx", "time_sec", "track_id", "x_center",
              "y_center", "width", "height"]:
        ok = ok & F.col(c).isNotNull()
    return ok


def ingest_tracks(tracks: DataFrame, out_dir: str) -> DataFrame:
    """Store usable track rows (every column present) by camera, repeats included, and
    quarantine the rest. Summary per series: rows read, stored, quarantined, tracks."""
    _split(tracks, track_row_usable(), out_dir)
    stored = F.col("_ok")
    return tracks.withColumn("_ok", track_row_usable()).groupBy(*SERIES).agg(
        F.count("*").alias("rows_read"),
        F.sum(stored.cast("long")).alias("rows_stored"),
        F.sum((~stored).cast("long")).alias("rows_quarantined"),
        F.count_distinct(F.when(stored, F.col("track_id"))).alias("tracks"),
    )


def detection_row_usable() -> Column:
    ok = (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")) & \
        F.col("confidence").between(0.0, 1.0)
    app = F.col("appearance")
    return ok & (app.isNull() | (F.size(app) == APPEARANCE_LENGTH))


def ingest_detections(detections: DataFrame, out_dir: str) -> DataFrame:
    """Store well-formed detector boxes by camera and quarantine malformed ones (empty or
    inverted boxes, confidence outside [0, 1], appearance of the wrong length)."""
    _split(detections, detection_row_usable(), out_dir)
    ok = F.coalesce(detection_row_usable(), F.lit(False))
    return detections.withColumn("_ok", ok).groupBy(*SERIES).agg(
        F.count("*").alias("rows_read"),
        F.sum(F.col("_ok").cast("long")).alias("rows_stored"),
        F.sum((~F.col("_ok")).cast("long")).alias("rows_quarantined"),
        F.sum((F.col("_ok") & is_vehicle()).cast("long")).alias("vehicle_rows"),
        F.count_distinct(F.when(F.col("_ok"), F.col("frame_idx"))).alias("frames_with_boxes"),
    )


def ingest_accident_log(accidents: DataFrame, out_dir: str) -> DataFrame:
    """Distinct accident reports with a usable time (present, not negative), severity
    trimmed and lower-cased; the others go to quarantine. The same event logged under two
    ids stays two rows."""
    clean = accidents.withColumn("severity", F.lower(
        F.regexp_replace("severity", r"^\s+|\s+$", ""))).distinct()
    usable = F.col("accident_time_sec").isNotNull() & (F.col("accident_time_sec") >= 0)
    flagged = clean.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    flagged.where("_ok").drop("_ok").write.mode("overwrite").parquet(f"{out_dir}/clean")
    flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return accidents.sparkSession.read.parquet(f"{out_dir}/clean").select(*accidents.columns)

"""Jobs that ingest exports and describe the quality of the stored tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators import joining, stats
from roadrisk.operators import tracks as trk
from roadrisk.operators import windows as win
from roadrisk.operators import trajectories as traj
from roadrisk.operators.calibration import usable_calibration
from roadrisk.plans.indicators import kept_rows
from roadrisk.session import job_dir
from roadrisk.sources import ingest
from roadrisk.sources.tables import parse_calibration, read_table, replace_table


def ingest_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store usable track rows by camera, quarantine the rest, summarise per video."""
    out = out_dir or job_dir(spark, data_dir, "ingest_tracks")
    return ingest.ingest_tracks(read_table(spark, data_dir, "tracks"), out)


def ingest_calibration_files(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Load the cameras of all calibration texts. Stores them in the layout of the cameras table
    and lists the texts that are not valid JSON; returns one row per camera described."""
    out = out_dir or job_dir(spark, data_dir, "ingest_calibration_files")
    found = parse_calibration(read_table(spark, data_dir, "calibration_files"))
    found.write.mode("overwrite").parquet(f"{out}/parsed")
    found = spark.read.schema(found.schema).parquet(f"{out}/parsed")
    found.where("unreadable").select("file_path").write.mode("overwrite").parquet(f"{out}/unreadable")
    cameras = found.where("not unreadable")
    cameras.select("camera_id", "roi", "meters_per_pixel_y", "counting_line_y", "time_window_sec",
                   F.lit(None).cast("timestamp_ntz").alias("calibrated_at")).write.mode(
        "overwrite").parquet(f"{out}/cameras")
    return cameras.select("file_path", "camera_id", "roi.*", "meters_per_pixel_y", "counting_line_y",
                          "time_window_sec")


def ingest_detections(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Store well-formed detector boxes by camera, quarantine malformed ones."""
    out = out_dir or job_dir(spark, data_dir, "ingest_detections")
    return ingest.ingest_detections(read_table(spark, data_dir, "detections"), out)


def ingest_accident_log(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The cleaned accident log; unusable reports go to quarantine."""
    out = out_dir or job_dir(spark, data_dir, "accident_log")
    return ingest.ingest_accident_log(read_table(spark, data_dir, "accidents"), out)


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one box per track and frame, with the number of copies."""
    return trk.dedupe_tracks(read_table(spark, data_dir, "tracks"))


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent, duration, crossing and mean speed of every track."""
    tracks = read_table(spark, data_dir, "tracks")
    calibration = usable_calibration(read_table(spark, data_dir, "cameras"))
    return trk.track_summary(tracks, calibration, kept_rows(spark, data_dir))


def track_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty each video's tracker output is."""
    return trk.track_quality_report(read_table(spark, data_dir, "tracks"),
                                    read_table(spark, data_dir, "cameras"))


def speed_percentiles_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 85th-percentile speed per camera."""
    return stats.speed_percentiles(traj.instant_speeds(kept_rows(spark, data_dir)))


def occupancy_quantiles_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and peak frame occupancy per camera."""
    return stats.occupancy_quantiles(win.frame_occupancy(kept_rows(spark, data_dir)))


def distinct_vehicles_per_camera_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles per camera and calendar day."""
    return stats.vehicles_per_camera_day(read_table(spark, data_dir, "tracks"),
                                         read_table(spark, data_dir, "videos"))


def join_split_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the tracks of vehicles whose id changed on the way. Stores the tracks table anew, in its own
    layout, with the vehicle's id as track id. Returns the vehicle and place in its chain of every track."""
    out = out_dir or job_dir(spark, data_dir, "join_split_tracks")
    tracks = read_table(spark, data_dir, "tracks")
    joining.joined_tracks(tracks).write.mode("overwrite").parquet(f"{out}/vehicles")
    vehicles = spark.read.parquet(f"{out}/vehicles")
    keys = trk.TRACK_KEY
    rows = trk.deal_rows(tracks, keys).distinct()
    renamed = rows.join(vehicles.select(*keys, "vehicle_id"), keys).withColumn(
        "track_id", F.col("vehicle_id")).select(*tracks.columns)
    replace_table(renamed, f"{out}/tracks", per_video=True, order_by=["frame_idx"])
    return vehicles


def merge_accident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, each once, from a log that may hold several reports of one."""
    return joining.merged_accidents(read_table(spark, data_dir, "accidents"))

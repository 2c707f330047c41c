"""Jobs from decoded frames and detector boxes to the tracks table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import detection as det
from roadrisk.operators.tracking import link_tracks as link
from roadrisk.session import job_dir
from roadrisk.sources.schemas import TRACKS
from roadrisk.sources.tables import current_table, read_table, replace_table

TRACK_COLUMNS = [f.name for f in TRACKS.fields]


def vehicle_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector boxes of vehicle classes only."""
    return det.vehicle_detections(read_table(spark, data_dir, "detections"))


def detection_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle boxes in tracker form and as centre and size."""
    return det.detection_boxes(read_table(spark, data_dir, "detections"))


def frame_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded frame with its time in seconds."""
    return det.frame_clock(read_table(spark, data_dir, "frames"))


def frame_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle and other boxes per frame, frames without boxes included."""
    return det.frame_detection_counts(read_table(spark, data_dir, "frames"),
                                      read_table(spark, data_dir, "detections"))


def video_frame_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded frames per video against the recorded frame count."""
    return det.video_frame_inventory(read_table(spark, data_dir, "frames"),
                                     read_table(spark, data_dir, "videos"))


def link_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed tracks with lasting ids from each video's vehicle detections."""
    frames = read_table(spark, data_dir, "frames").select("camera_id", "video_path",
                                                          "frame_idx", "fps")
    return link(vehicle_detections(spark, data_dir), frames)


def detections_to_tracks(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Keep vehicle classes of the stored detections, link them per video and store the
    standard tracks table partitioned by camera and video. Returns the stored table."""
    out = out_dir or job_dir(spark, data_dir, "tracks_from_detections")
    replace_table(link_tracks(spark, data_dir), out, per_video=True, gathered=True)
    return current_table(spark, out, TRACKS, per_video=True)


def detect_vehicles(spark: SparkSession, data_dir: str,
                    make_detector: Callable[[], det.Detector]) -> DataFrame:
    """Run a caller-supplied detector over every decoded frame."""
    return det.detect(read_table(spark, data_dir, "frames"), make_detector)


def video_to_tracks(spark: SparkSession, data_dir: str,
                    make_detector: Callable[[], det.Detector],
                    out_dir: str | None = None) -> DataFrame:
    """Detect boxes in every decoded frame, keep vehicle classes, link them into tracks per
    video and store the tracks table. Returns the stored table."""
    out = out_dir or job_dir(spark, data_dir, "tracks_from_video")
    frames = read_table(spark, data_dir, "frames")
    boxes = det.vehicle_detections(det.detect(frames, make_detector))
    tracks = link(boxes, frames.select("camera_id", "video_path", "frame_idx", "fps"))
    replace_table(tracks, out, per_video=True, gathered=True)
    return current_table(spark, out, TRACKS, per_video=True)

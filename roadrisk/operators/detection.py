"""Frames and detector boxes: the frame clock, vehicle classes, box forms, per-frame
counts, frame inventories, and running a caller-supplied detector over frames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import frame_time
from roadrisk.sources.schemas import DETECTIONS

VEHICLE_CLASSES = (2, 3, 5, 7)
"""Detector class ids kept as vehicles: car, motorcycle, bus, truck."""

FRAME_KEY = [*SERIES, "frame_idx"]

Box = tuple[float, float, float, float, int, float]
"""One detected box: ``x1, y1, x2, y2, class_id, confidence``."""

Detector = Callable[[bytes], Iterable[Box]]
"""A detector maps one encoded image to its boxes."""


def is_vehicle(class_col: str = "class_id"):
    return F.col(class_col).isin(*VEHICLE_CLASSES)


def vehicle_detections(detections: DataFrame) -> DataFrame:
    """Detector rows of vehicle classes, unchanged; no confidence threshold applies."""
    return detections.where(is_vehicle())


def detection_boxes(detections: DataFrame) -> DataFrame:
    """Vehicle boxes as the tracker's ``left, top, width, height`` and as centre and size.
    Negative sizes are kept as computed."""
    v = vehicle_detections(detections)
    return v.select(
        *SERIES, "frame_idx", "time_sec",
        F.col("x1").alias("left"), F.col("y1").alias("top"),
        (F.col("x2") - F.col("x1")).alias("width"), (F.col("y2") - F.col("y1")).alias("height"),
        ((F.col("x1") + F.col("x2")) / 2).alias("x_center"),
        ((F.col("y1") + F.col("y2")) / 2).alias("y_center"),
        "class_id", "confidence",
    )


def frame_clock(frames: DataFrame) -> DataFrame:
    """Every frame with its time from the start of the video (frames count from 1) and
    whether its image decoded."""
    return frames.select(*FRAME_KEY, frame_time("frame_idx", "fps").alias("time_sec"),
                         F.col("image").isNotNull().alias("has_image"))


def frame_detection_counts(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Every frame of the frames table or of the detections, with its vehicle and other box
    counts, whether it has a frames row and whether that row's image decoded. One union
    aggregated once, so frames without boxes get zero counts without an outer join."""
    f = frames.select(*FRAME_KEY, F.lit(0).alias("_veh"), F.lit(0).alias("_oth"),
                      F.lit(True).alias("_in"), F.col("image").isNotNull().alias("_dec"))
    d = detections.select(*FRAME_KEY, is_vehicle().cast("int").alias("_veh"),
                          (~is_vehicle()).cast("int").alias("_oth"),
                          F.lit(False).alias("_in"), F.lit(False).alias("_dec"))
    return f.unionByName(d).groupBy(*FRAME_KEY).agg(
        F.sum("_veh").cast("long").alias("vehicle_boxes"),
        F.sum("_oth").cast("long").alias("other_boxes"),
        F.max("_in").alias("in_frames"),
        F.max("_dec").alias("decoded"),
    )


def video_frame_inventory(frames: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video in the frames table: frames, first and last frame, missing frame numbers,
    undecoded frames, the recorded frame count and whether the video is complete."""
    per = frames.groupBy("video_path").agg(
        F.any_value("camera_id").alias("camera_id"),
        F.count("*").alias("frames"),
        F.min("frame_idx").alias("first_frame"),
        F.max("frame_idx").alias("last_frame"),
        F.sum(F.col("image").isNull().cast("long")).alias("undecoded"),
    )
    counts = videos.select("video_path", F.col("frame_count").alias("expected"))
    out = per.join(counts, "video_path", "left")
    complete = (F.col("expected").isNotNull() & (F.col("frames") == F.col("expected"))
                & (F.col("undecoded") == 0))
    return out.select(
        "video_path", "camera_id", "frames", "first_frame", "last_frame",
        (F.col("last_frame") - F.col("first_frame") + 1 - F.col("frames")).alias("missing"),
        "undecoded", "expected", complete.alias("complete"))


def detect(frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
    """Run a detector over every decoded frame: one output row per box, in the detections
    schema. ``make_detector`` is called once per task, so a model is loaded once per
    partition rather than per frame. Frames that fail to decode give no rows."""
    cols = [f.name for f in DETECTIONS.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for pdf in batches:
            out = []
            for cam, vid, idx, fps, img in zip(pdf["camera_id"], pdf["video_path"],
                                               pdf["frame_idx"], pdf["fps"], pdf["image"]):
                if img is None:
                    continue
                t = float(idx) / fps if fps else None
                for x1, y1, x2, y2, cls, conf in detector(bytes(img)):
                    out.append((cam, vid, int(idx), t, float(x1), float(y1), float(x2),
                                float(y2), int(cls), float(conf), None))
            yield pd.DataFrame(out, columns=cols)

    return frames.select(*FRAME_KEY, "fps", "image").mapInPandas(run, DETECTIONS)

"""roadrisk: road-camera traffic analytics and accident-risk scoring on Spark.

The package turns vehicle detections into tracks, tracks into per-window flow, speed and
occupancy indicators, labels the windows that precede accidents, builds rolling features,
and trains and applies a random forest that rates short-term accident risk. Every step is a
DataFrame transform, so one job covers any number of cameras and videos.

Subpackages:

- ``sources``   explicit schemas, table readers and writers, ingestion with quarantine
- ``functions`` column expressions (time buckets, unit conversion, risk classes, clock text)
- ``operators`` DataFrame-to-DataFrame building blocks (ROI filter, trajectories, windows,
                labels, rolling features, tracking, models, reports)
- ``plans``     end-to-end jobs that read tables from a folder and write their outputs
- ``streaming`` Structured Streaming versions of the indicator and alert jobs
"""

SERIES = ("camera_id", "video_path")
"""A series is one video of one camera; every window, pair and join carries this key."""

__all__ = ["SERIES"]

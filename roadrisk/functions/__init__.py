"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from roadrisk.functions.columns import (
    clock_text,
    frame_time,
    in_roi,
    mps_to_kmh,
    risk_class,
    roi_area,
    window_start,
)

__all__ = [
    "clock_text",
    "frame_time",
    "in_roi",
    "mps_to_kmh",
    "risk_class",
    "roi_area",
    "window_start",
]

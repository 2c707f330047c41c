"""Scalar column functions.

Spark 4 runs with ANSI mode on, so every division that can meet a zero uses ``try_divide``
and yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_MPS = 3.6
"""Kilometres per hour in one metre per second."""

HIGH_RISK = 0.8
MEDIUM_RISK = 0.4
"""Probability thresholds of the risk classes: at least 0.8 is High, at least 0.4 Medium."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_time(frame_idx: str | Column, fps: str | Column) -> Column:
    """Seconds from the start of the video. Frames count from 1, so frame 1 of a 10 fps
    video is at 0.1 s. NULL when fps is NULL or 0."""
    return F.try_divide(_col(frame_idx).cast("double"), _col(fps))


def window_start(t: str | Column, width: str | Column) -> Column:
    """Start of the tumbling window holding time ``t``: ``floor(t / width) * width``.
    Windows are half-open ``[start, start + width)`` and start at 0."""
    w = _col(width)
    return (F.floor(F.try_divide(_col(t), w)) * w).cast("long")


def mps_to_kmh(speed: str | Column) -> Column:
    """Metres per second to kilometres per hour."""
    return _col(speed) * F.lit(KMH_PER_MPS)


def risk_class(prob: str | Column) -> Column:
    """High from 0.8, Medium from 0.4, else Low (a NULL probability is Low)."""
    p = _col(prob)
    return (
        F.when(p >= HIGH_RISK, F.lit("High"))
        .when(p >= MEDIUM_RISK, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def clock_text(seconds: str | Column) -> Column:
    """``mm:ss`` text of a time in seconds; minutes do not roll into hours (3660 -> 61:00)."""
    s = F.floor(_col(seconds)).cast("long")
    return F.format_string("%02d:%02d", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60)))


def roi_area(x_min: Column, x_max: Column, y_min: Column, y_max: Column) -> Column:
    """Area of a region of interest in square pixels."""
    return (x_max - x_min) * (y_max - y_min)


def in_roi(x: str | Column, y: str | Column, x_min: Column, x_max: Column,
           y_min: Column, y_max: Column) -> Column:
    """The point lies inside the region, all four bounds inclusive; NULLs fail."""
    xc, yc = _col(x), _col(y)
    return F.coalesce(xc.between(x_min, x_max) & yc.between(y_min, y_max), F.lit(False))

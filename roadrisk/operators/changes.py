"""Lasting changes of speed, found by cumulative sums (Page, "Continuous Inspection Schemes", 1954)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from roadrisk import SERIES

LEVEL_WINDOWS = 5
"""Windows whose mean speed is the level that later ones are compared with."""

SLACK_KMH = 10.0
ALARM_KMH = 30.0
"""Deviations beyond the slack add up; a change is found when they exceed the alarm."""

_RESULT = ("camera_id string, video_path string, detected_sec long, onset_sec long, direction string, "
           "level_kmh double, new_kmh double")


class SpeedLevel:
    """The speed level of one video, and how far later windows have strayed from it."""

    def __init__(self):
        self._first: list[float] = []
        # Per direction: the sum of deviations, and start, speeds and number of the windows that made it up.
        self._strayed = {"down": (0.0, None, 0.0, 0), "up": (0.0, None, 0.0, 0)}

    def add(self, start: int, speed: float) -> tuple | None:
        """Take the next window. Gives ``onset, direction, level, new level`` if it completes a change."""
        if len(self._first) < LEVEL_WINDOWS:
            self._first.append(speed)
            return None
        level = sum(self._first) / LEVEL_WINDOWS
        for direction, sign in (("down", -1), ("up", 1)):
            strayed, onset, total, count = self._strayed[direction]
            strayed = max(0.0, strayed + sign * (speed - level) - SLACK_KMH)
            if not strayed:
                self._strayed[direction] = (0.0, None, 0.0, 0)
                continue
            onset, total, count = start if onset is None else onset, total + speed, count + 1
            self._strayed[direction] = (strayed, onset, total, count)
            if strayed > ALARM_KMH:
                return onset, direction, level, total / count
        return None


def lasting_speed_changes(windows: DataFrame) -> DataFrame:
    """Find when traffic of a video becomes slower or faster for good.

    ``windows`` are distinct windows with ``speed_mean_kmh``; those without a speed are left out. One row per
    change: the window that gave it away (``detected_sec``), the first that strayed (``onset_sec``), the
    direction, the level before and the mean speed since. After a change, a new level is taken.
    Windows are read in time order, and only the sums are carried from batch to batch, so the length of
    a video doesn't matter."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series, level = None, SpeedLevel()
        for batch in batches:
            found = []
            for camera, video, start, speed in batch.itertuples(index=False):
                if (camera, video) != series:
                    series, level = (camera, video), SpeedLevel()
                if change := level.add(start, speed):
                    onset, direction, before, after = change
                    found.append((camera, video, start, onset, direction, before, after))
                    level = SpeedLevel()
            if found:
                yield pd.DataFrame(found)

    rows = windows.where("speed_mean_kmh is not null").select(*SERIES, "window_start_sec", "speed_mean_kmh")
    ordered = rows.repartition(*SERIES).sortWithinPartitions(*SERIES, "window_start_sec")
    return ordered.mapInPandas(run, _RESULT)

"""Accident labels for windows, as an ordered scan instead of a pairwise join.

A window starting at ``s`` is risky for horizon ``h`` when some accident of the same series
happened at ``a`` with ``s <= a <= s + h``; the window's own span counts. Rather than
joining every window with every accident of its video, windows and accidents are put in one
time-ordered stream per series and time chunk (accidents copied into every chunk they can
reach), and range frames count what lies ahead of each window (``[s, s + h]``) or behind
each accident (``[a - h, a]``). The work is linear in the rows, never builds window x
accident pairs however many accidents one video has, and never holds a whole long video in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators.chunks import CHUNK_SEC, chunk_of, spread

LEAD_TIME_SEC = 300
"""Default warning horizon: an accident within five minutes of a window's start."""



def accident_points(accidents: DataFrame) -> DataFrame:
    """Distinct accidents with a time: ``camera_id, video_path, accident_id,
    accident_time_sec``. Rows equal in ``accident_id`` are copies, so repeats count once;
    the same event logged under two ids stays two accidents."""
    return (
        accidents.where(F.col("accident_time_sec").isNotNull())
        .select(*SERIES, "accident_id", "accident_time_sec")
        .distinct()
    )


def label_windows(windows: DataFrame, accidents: DataFrame,
                  horizons: Sequence[int] = (LEAD_TIME_SEC,),
                  with_next: bool = False, chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Add, per horizon ``h``, ``n_accidents_<h>`` (distinct accidents in ``[s, s + h]``)
    and ``label_<h>`` (1 if any, else 0) to distinct windows. With ``with_next``, also
    ``next_accident_sec``: the time from the window's start to the first accident at or
    after it, NULL if none. Windows are never duplicated.

    Series are split into time chunks and every accident is copied into each chunk whose
    windows it can reach within the longest horizon, so the range frames stay exact while a
    long video spreads over many tasks. The first accident after a window is looked up in
    its own chunk, else as the earliest accident of the later chunks, from a table of one
    row per chunk. The output keeps ``t`` (the start as a double)."""
    reach = float(max(horizons))
    pts = accident_points(accidents)
    w = windows.select("*", F.col("window_start_sec").cast("double").alias("t"),
                       chunk_of(F.col("window_start_sec").cast("double"), chunk_sec)
                       .alias("_chunk"), F.lit(True).alias("is_window"))
    a = spread(pts.select(*SERIES, "accident_id", "accident_time_sec",
                          F.col("accident_time_sec").alias("t"), F.lit(False).alias("is_window")),
               "t", reach, 0.0, chunk_sec)
    line = w.unionByName(a, allowMissingColumns=True)
    order = Window.partitionBy(*SERIES, "_chunk").orderBy("t")
    cols = ["*"]
    for h in horizons:
        n = F.count("accident_id").over(order.rangeBetween(0, int(h)))
        cols.append(n.alias(f"n_accidents_{h}"))
        cols.append((n > 0).cast("int").alias(f"label_{h}"))
    if with_next:
        back = Window.partitionBy(*SERIES, "_chunk").orderBy(F.desc("t"))
        cols.append(F.min("accident_time_sec").over(
            back.rangeBetween(Window.unboundedPreceding, 0)).alias("_next_here"))
    out = line.select(*cols).where("is_window")
    if with_next:
        firsts = pts.groupBy(*SERIES, chunk_of(F.col("accident_time_sec"), chunk_sec)
                             .alias("_chunk")).agg(F.min("accident_time_sec").alias("_first"))
        chunks = w.select(*SERIES, "_chunk").distinct().unionByName(
            firsts, allowMissingColumns=True)
        after = Window.partitionBy(*SERIES).orderBy(F.desc("_chunk")).rangeBetween(
            Window.unboundedPreceding, -1)
        later = chunks.select(*SERIES, "_chunk", F.min("_first").over(after)
                              .alias("_next_later")).distinct()
        out = out.join(later, [*SERIES, "_chunk"], "left").withColumn(
            "next_accident_sec", F.coalesce("_next_here", "_next_later") - F.col("t")
        ).drop("_next_here", "_next_later")
    return out.drop("is_window", "accident_id", "accident_time_sec", "_chunk")


def accident_matches(windows: DataFrame, accidents: DataFrame,
                     horizon: int = LEAD_TIME_SEC, chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Per distinct accident with a time: ``matched_windows``, the number of windows of its
    series with ``s <= a <= s + horizon``, and ``series_windows``, all windows of the
    series. Accidents are copied into the chunks overlapping ``[a - horizon, a]`` and the
    counts of the copies are added up."""
    keys = windows.select(*SERIES, "window_start_sec").distinct()
    w = keys.select(*SERIES, F.col("window_start_sec").cast("double").alias("t"),
                    chunk_of(F.col("window_start_sec").cast("double"), chunk_sec)
                    .alias("_chunk"), F.lit(1).alias("_w"))
    a = spread(accident_points(accidents).withColumn("t", F.col("accident_time_sec"))
               .withColumn("_w", F.lit(0)), "t", float(horizon), 0.0, chunk_sec)
    line = w.unionByName(a, allowMissingColumns=True)
    back = Window.partitionBy(*SERIES, "_chunk").orderBy("t").rangeBetween(-int(horizon), 0)
    copies = line.select("*", F.sum("_w").over(back).alias("_m")).where(F.col("_w") == 0)
    matched = copies.groupBy(*SERIES, "accident_id", "accident_time_sec").agg(
        F.sum("_m").alias("matched_windows"))
    totals = keys.groupBy(*SERIES).agg(F.count("*").alias("series_windows"))
    return matched.join(totals, list(SERIES), "left").select(
        *SERIES, "accident_id", "accident_time_sec", "matched_windows",
        F.coalesce("series_windows", F.lit(0)).alias("series_windows"))

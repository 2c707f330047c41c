"""Picking one window per video or per request.

The nearest window to a requested time is found without pairing each request with every
window of its video: requests and windows go into one time-ordered stream per series and
chunk, and the last window at or before the target and the first window at or after it are
carried to each request by window functions. The nearer of the two wins, ties going to the
earlier window; a request without a target takes the latest window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import clock_text
from roadrisk.operators.chunks import CHUNK_SEC, chunk_of


def latest_window(windows: DataFrame) -> DataFrame:
    """The window with the largest ``window_start_sec`` of each series, all columns kept."""
    others = [c for c in windows.columns if c not in SERIES]
    return (
        windows.groupBy(*SERIES)
        .agg(F.max_by(F.struct(*others), F.col("window_start_sec")).alias("_w"))
        .select(*SERIES, "_w.*")
    )


def nearest_window(requests: DataFrame, windows: DataFrame, target: str = "target_sec",
                   chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """For each request whose series has a window, the window whose start is nearest the
    target: request columns, ``distance_sec`` (NULL for a NULL target) and every window
    column. No tolerance applies, so targets before the first or after the last window
    take that window; ties go to the earlier window; a NULL target takes the latest.

    Requests and windows meet in time chunks of their series. Inside its chunk a request
    takes the last window at or before its target and the first one at or after it; when
    either is missing there, it comes from the nearest chunk before or after, from a table
    of one row per chunk holding that chunk's first and last window."""
    wcols = [c for c in windows.columns if c not in SERIES]
    rcols = [c for c in requests.columns if c not in SERIES]
    start = F.col("window_start_sec").cast("double")
    w = windows.select(*SERIES, start.alias("_t"), chunk_of(start, chunk_sec).alias("_chunk"),
                       F.lit(0).alias("_kind"), F.struct(*wcols).alias("_w"))
    timed = requests.where(F.col(target).isNotNull())
    r = timed.select(*SERIES, F.col(target).alias("_t"),
                     chunk_of(F.col(target), chunk_sec).alias("_chunk"),
                     F.lit(1).alias("_kind"), F.struct(*rcols).alias("_r"))
    line = w.unionByName(r, allowMissingColumns=True)
    order = Window.partitionBy(*SERIES, "_chunk").orderBy("_t", "_kind")
    before = F.last("_w", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Frames only grow from their start, read backwards for what follows: Spark then keeps one
    # running value, where a frame that shrinks is gone through anew for every row.
    back = Window.partitionBy(*SERIES, "_chunk").orderBy(F.desc("_t"), F.desc("_kind"))
    after = F.last("_w", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    local = line.select(*SERIES, "_chunk", "_kind", "_r", before.alias("_b"),
                        after.alias("_a")).where(F.col("_kind") == 1)
    ends = w.groupBy(*SERIES, "_chunk").agg(F.min_by("_w", "_t").alias("_first"),
                                           F.max_by("_w", "_t").alias("_last"))
    chunks = ends.unionByName(local.select(*SERIES, "_chunk").distinct(),
                              allowMissingColumns=True)
    by_chunk = Window.partitionBy(*SERIES).orderBy("_chunk")
    near = chunks.select(
        *SERIES, "_chunk",
        F.last("_last", ignorenulls=True).over(
            by_chunk.rangeBetween(Window.unboundedPreceding, -1)).alias("_pb"),
        F.last("_first", ignorenulls=True).over(
            Window.partitionBy(*SERIES).orderBy(F.desc("_chunk"))
            .rangeBetween(Window.unboundedPreceding, -1)).alias("_na"),
    ).groupBy(*SERIES, "_chunk").agg(F.first("_pb", ignorenulls=True).alias("_pb"),
                                     F.first("_na", ignorenulls=True).alias("_na"))
    joined = local.join(near, [*SERIES, "_chunk"], "left").select(
        *SERIES, "_r", F.coalesce("_b", "_pb").alias("_b"), F.coalesce("_a", "_na").alias("_a"))
    tgt = F.col(f"_r.{target}")
    d_before = tgt - F.col("_b.window_start_sec")
    d_after = F.col("_a.window_start_sec") - tgt
    take_before = F.col("_a").isNull() | (F.col("_b").isNotNull() & (d_before <= d_after))
    chosen = joined.select(*SERIES, "_r",
                           F.when(take_before, F.col("_b")).otherwise(F.col("_a")).alias("_c"))
    latest = latest_window(windows).select(*SERIES, F.struct(*wcols).alias("_c"))
    untimed = requests.where(F.col(target).isNull()).select(
        *SERIES, F.struct(*rcols).alias("_r")).join(latest, list(SERIES))
    both = chosen.where(F.col("_c").isNotNull()).unionByName(untimed)
    return both.select(
        "_r.*", *SERIES,
        F.abs(F.col("_c.window_start_sec") - tgt).alias("distance_sec"),
        "_c.*",
    )


def with_clock(df: DataFrame) -> DataFrame:
    """Add ``clock``, the window start as ``mm:ss``."""
    return df.withColumn("clock", clock_text("window_start_sec"))


def assessment_signals(df: DataFrame) -> DataFrame:
    """Add the three signals a risk assessment reports, falling back when the canonical
    columns are absent: ``flow_t`` from ``flow_count``; ``speed_t`` from ``speed_mean_kmh``,
    else NULL; ``occ_t`` from ``occupancy_mean``, else NULL."""
    cols = set(df.columns)

    def pick(*names):
        for n in names:
            if n in cols:
                return F.col(n).cast("double")
        return F.lit(None).cast("double")

    return df.withColumns({"flow_t": pick("flow_t", "flow_count"),
                           "speed_t": pick("speed_t", "speed_mean_kmh"),
                           "occ_t": pick("occ_t", "occupancy_mean")})


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows of a window table in series and time order (a top-k, so only
    ``rows`` rows per task are kept before the final merge)."""
    return df.orderBy(*SERIES, "window_start_sec").limit(rows)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early, naming the missing column, when a job's input lacks one it needs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")

"""Canonical signals and rolling features of window indicators.

Frames count rows, not seconds, so a rolling frame reaches across missing windows. Rolling
statistics skip NULLs and every NULL becomes 0 only at the very end: filling first would
change the means and deltas next to a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import mps_to_kmh
from roadrisk.operators.chunks import CHUNK_SEC, chunk_of, spread
from roadrisk.operators.labels import LEAD_TIME_SEC, accident_points

ROLLING_ROWS = 3
"""Default rolling frame: the window and the two before it."""

SIGNALS = (("flow", "flow_t"), ("speed", "speed_t"), ("occ", "occ_t"))

MEASURES = ["flow_count", "speed_mean_mps", "occupancy_mean", "speed_mean_kmh"]


def rolling_names(suffix: str | int = ROLLING_ROWS) -> list[str]:
    """Feature names for a frame suffix, e.g. ``flow_mean_3 ... occ_delta_1``."""
    out = []
    for prefix, _ in SIGNALS:
        out += [f"{prefix}_mean_{suffix}", f"{prefix}_std_{suffix}", f"{prefix}_cv_{suffix}",
                f"{prefix}_delta_1"]
    return out


FEATURES = MEASURES + ["flow_t", "speed_t", "occ_t"] + rolling_names()
"""The 19 model features, in table order. They include duplicates (``flow_count`` and
``flow_t``; ``speed_mean_kmh`` and ``speed_t``; ``occupancy_mean`` and ``occ_t``), which
share importance between them."""

RISK_WINDOW_COLUMNS = [*SERIES, "window_start_sec", *MEASURES, "risk_label",
                       "flow_t", "speed_t", "occ_t", *rolling_names()]


def distinct_windows(indicators: DataFrame) -> DataFrame:
    """Window indicators with exact repeated rows counted once."""
    return indicators.select(*SERIES, "window_start_sec", *MEASURES).distinct()


def canonical_signals(df: DataFrame) -> DataFrame:
    """Add ``flow_t``, ``speed_t`` (km/h; from ``speed_mean_mps`` when there is no km/h
    column) and ``occ_t``. Fails when the table has no speed column at all."""
    if "speed_mean_kmh" in df.columns:
        speed = F.col("speed_mean_kmh")
    elif "speed_mean_mps" in df.columns:
        speed = mps_to_kmh("speed_mean_mps")
    else:
        raise ValueError("no speed column: need speed_mean_kmh or speed_mean_mps")
    return df.withColumns({
        "flow_t": F.col("flow_count").cast("double"),
        "speed_t": speed.cast("double"),
        "occ_t": F.col("occupancy_mean").cast("double"),
    })


def rolling_columns(n: int = ROLLING_ROWS, suffix: str | int | None = None,
                    order: str = "window_start_sec", partition: tuple = SERIES) -> list:
    """Column expressions for mean, sample std, cv over the row and the ``n - 1`` rows
    before it, and the delta to the previous row, for each canonical signal."""
    sfx = n if suffix is None else suffix
    ordered = Window.partitionBy(*partition).orderBy(order)
    frame = ordered.rowsBetween(-(n - 1), 0)
    cols = []
    for prefix, sig in SIGNALS:
        mean = F.avg(sig).over(frame)
        std = F.stddev_samp(sig).over(frame)
        cols += [
            mean.alias(f"{prefix}_mean_{sfx}"),
            std.alias(f"{prefix}_std_{sfx}"),
            F.try_divide(std, mean).alias(f"{prefix}_cv_{sfx}"),
            (F.col(sig) - F.lag(sig).over(ordered)).alias(f"{prefix}_delta_1"),
        ]
    return cols


def fill_zero(df: DataFrame) -> DataFrame:
    """Replace every NULL number with 0: the last step of the feature table."""
    return df.na.fill(0)


_SIGNAL_COLUMNS = ["t", "flow_t", "speed_t", "occ_t"]


def _halo(windows: DataFrame, n: int) -> DataFrame:
    """For every chunk with windows, the last ``n - 1`` windows of the series before it, as
    rows tagged with that chunk. A chunk's tail holds at most ``n - 1`` rows, and the last
    ``n - 1`` rows before a chunk lie in the tails of the ``n - 1`` non-empty chunks before
    it, so one row per chunk and a few lags over the (much smaller) chunk table suffice."""
    k = n - 1
    latest = Window.partitionBy(*SERIES, "_chunk").orderBy(F.desc("t"))
    tails = (windows.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= k)
             .groupBy(*SERIES, "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct(*_SIGNAL_COLUMNS))).alias("_tail")))
    order = Window.partitionBy(*SERIES).orderBy("_chunk")
    empty = F.array().cast(tails.schema["_tail"].dataType)
    before = F.flatten(F.array(*[F.coalesce(F.lag("_tail", i).over(order), empty)
                                 for i in range(k, 0, -1)]))
    halo = tails.select(*SERIES, "_chunk",
                        F.reverse(F.slice(F.reverse(before), 1, k)).alias("_halo"))
    return halo.select(*SERIES, "_chunk", F.explode("_halo").alias("_h")).select(
        *SERIES, "_chunk", *[F.col(f"_h.{c}").alias(c) for c in _SIGNAL_COLUMNS],
        F.lit(1).alias("_kind"))


def _chunked_windows(indicators: DataFrame, chunk_sec: float) -> DataFrame:
    w = canonical_signals(distinct_windows(indicators))
    t = F.col("window_start_sec").cast("double")
    return w.withColumns({"t": t, "_chunk": chunk_of(t, chunk_sec), "_kind": F.lit(0)})


def risk_windows(indicators: DataFrame, accidents: DataFrame,
                 lead_time_sec: int = LEAD_TIME_SEC, n: int = ROLLING_ROWS,
                 chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """The labelled feature table: distinct windows, ``risk_label`` for the horizon,
    canonical signals, rolling features over ``n`` rows, then every NULL set to 0.

    Each series is split into time chunks so that no single task holds a whole long
    video. A chunk carries its halo, the ``n - 1`` windows before it, for the rolling
    frames, and every accident is copied into each chunk whose windows it can label, so the
    range frame ``[start, start + lead]`` stays exact. Labels and rolling frames then share
    one partitioning by ``(series, chunk)`` and one time order. The label covers the
    window's own span, as in the original method, so neighbouring windows share
    information with the label."""
    windows = _chunked_windows(indicators, chunk_sec)
    pts = accident_points(accidents)
    lead = float(lead_time_sec)
    acc = spread(pts.select(*SERIES, "accident_id", F.col("accident_time_sec").alias("t"),
                            F.lit(2).alias("_kind")), "t", lead, 0.0, chunk_sec)
    line = windows.unionByName(_halo(windows, n), allowMissingColumns=True).unionByName(
        acc, allowMissingColumns=True)
    part = (*SERIES, "_chunk")
    ahead = Window.partitionBy(*part).orderBy("t").rangeBetween(0, int(lead_time_sec))
    labelled = line.select("*", (F.count("accident_id").over(ahead) > 0).cast("int")
                           .alias("risk_label")).where(F.col("_kind") < 2)
    feats = labelled.select("*", *rolling_columns(n, order="t", partition=part))
    out = fill_zero(feats.where(F.col("_kind") == 0)).withColumn(
        "flow_count", F.col("flow_count").cast("long"))
    return out.select(*RISK_WINDOW_COLUMNS)


def unlabelled_features(windows: DataFrame, n: int = ROLLING_ROWS,
                        chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Canonical signals and rolling features of distinct windows that need no label (for
    scoring as rows arrive), zero-filled, with every input column kept. Series are split
    into chunks with a halo of ``n - 1`` rows, as in ``risk_windows``."""
    signals = canonical_signals(windows)
    t = F.col("window_start_sec").cast("double")
    chunked = signals.withColumns({"t": t, "_chunk": chunk_of(t, chunk_sec),
                                   "_kind": F.lit(0)})
    line = chunked.unionByName(_halo(chunked, n), allowMissingColumns=True) if n > 1 \
        else chunked
    part = (*SERIES, "_chunk")
    feats = line.select("*", *rolling_columns(n, order="t", partition=part))
    out = fill_zero(feats.where(F.col("_kind") == 0)).drop("t", "_chunk", "_kind")
    return out.withColumn("flow_count", F.col("flow_count").cast("long"))


def custom_rolling_features(indicators: DataFrame, n: int,
                            chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Rolling features over a caller-chosen number of rows ``n``, named with the literal
    suffix ``n`` (``flow_mean_n`` ...), zero-filled at the end. Series are split into
    chunks with a halo of ``n - 1`` rows, as in ``risk_windows``."""
    windows = _chunked_windows(indicators, chunk_sec)
    line = windows.unionByName(_halo(windows, n), allowMissingColumns=True) if n > 1 \
        else windows
    part = (*SERIES, "_chunk")
    feats = line.select("*", *rolling_columns(n, suffix="n", order="t", partition=part))
    cols = [c for c in rolling_names("n")]
    return fill_zero(feats.where(F.col("_kind") == 0).select(*SERIES, "window_start_sec", *cols))


def sharp_changes(features: DataFrame, speed_kmh: float = 20.0,
                  flow: float = 5.0) -> DataFrame:
    """Windows whose speed or flow changed sharply from the previous window of the video:
    ``|speed_delta_1| >= speed_kmh`` or ``|flow_delta_1| >= flow``. Raising a threshold
    never adds rows."""
    cond = (F.abs("speed_delta_1") >= speed_kmh) | (F.abs("flow_delta_1") >= flow)
    return features.where(cond).select(*SERIES, "window_start_sec", "speed_t",
                                       "speed_delta_1", "flow_t", "flow_delta_1",
                                       "risk_label")

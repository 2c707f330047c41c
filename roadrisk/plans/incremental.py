"""Jobs that keep stored tables current as inputs arrive.

State lives below the dataset's job folder. For every series it says what the stored rows were made
from (``sources.series_table``). A run recomputes the series for which that has changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.operators import features as feat
from roadrisk.operators import labels as lab
from roadrisk.operators import windows as win
from roadrisk.operators import trajectories as traj
from roadrisk.operators.calibration import CALIBRATION_COLUMNS, latest_cameras, usable_calibration
from roadrisk.operators.model import ranked_within
from roadrisk.plans.indicators import TIMESERIES_COLUMNS, window_indicators
from roadrisk.session import job_dir, path_exists
from roadrisk.sources.schemas import RISK_WINDOWS_SCHEMA, TIMESERIES
from roadrisk.sources.series_table import SeriesTable
from roadrisk.sources.tables import current_table, read_table, replace_table, track_rows, tracks_of

UNIFIED = T.StructType(TIMESERIES.fields + [T.StructField("source", T.StringType())])


def unified_window_table(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Windows computed from tracks (source ``tracks``) merged with exported windows
    (``export``, repeats once) into one stored table keyed by video and window; where both
    hold a key, the tracks row wins. Each video's partition is replaced by the merge."""
    out = out_dir or job_dir(spark, data_dir, "unified_windows")
    calibration = usable_calibration(read_table(spark, data_dir, "cameras"))
    kept = traj.rows_in_roi(read_table(spark, data_dir, "tracks"), calibration)
    from_tracks = win.timeseries(kept).select(*TIMESERIES_COLUMNS).withColumn(
        "source", F.lit("tracks"))
    exported = feat.distinct_windows(read_table(spark, data_dir, "window_indicators")).select(
        *SERIES, "window_start_sec", F.col("flow_count").cast("long").alias("flow_count"),
        "speed_mean_mps", "occupancy_mean", "speed_mean_kmh", F.lit("export").alias("source"))
    both = from_tracks.unionByName(exported)
    rank = F.when(F.col("source") == "tracks", 1).otherwise(0)
    measures = [c for c in TIMESERIES_COLUMNS if c not in (*SERIES, "window_start_sec")]
    merged = both.groupBy(*SERIES, "window_start_sec").agg(
        F.max_by(F.struct(*measures, "source"), rank).alias("_m")).select(
        *SERIES, "window_start_sec", "_m.*")
    replace_table(merged, out, per_video=True)
    return current_table(spark, out, UNIFIED, per_video=True)


def _fixed(df: DataFrame, out: str) -> DataFrame:
    """``df`` written once, so that all steps of a run see the same rows."""
    path = f"{out}/pending/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _track_state(spark: SparkSession, data_dir: str, cameras: DataFrame) -> DataFrame:
    """What the windows of each series with tracks are made from: its track rows, when its video was
    delivered, and a hash of the calibration, null if the camera has none that can be used."""
    videos = read_table(spark, data_dir, "videos").groupBy(*SERIES).agg(
        F.max("ingested_at").alias("ingested_at"))
    used = usable_calibration(cameras).select(
        "camera_id", F.xxhash64(*CALIBRATION_COLUMNS).alias("calibration"))
    return track_rows(spark, data_dir).join(videos, list(SERIES), "left").join(
        used, "camera_id", "left").select(*SERIES, "ingested_at", "track_rows", "calibration")


def _accident_state(accidents: DataFrame) -> DataFrame:
    return lab.accident_points(accidents).groupBy(*SERIES).agg(
        F.count("*").alias("accidents"),
        F.bit_xor(F.xxhash64("accident_id", "accident_time_sec")).alias("accidents_hash"))


def incremental_timeseries_refresh(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None, batch_videos: int | None = None,
                                   max_batches: int | None = None,
                                   commit: bool = True) -> DataFrame:
    """Process videos whose tracks or calibration are new or changed or that were delivered again, in
    order of arrival, ``batch_videos`` at a time (all of them when None). A video's windows are replaced
    at once, and a run stopped half-way changes nothing. ``max_batches`` stops early (the next run
    resumes); ``commit=False`` stops after writing but before recording, as a crash would.
    Returns the committed table, which always equals the full computation over the videos
    done so far."""
    out = out_dir or job_dir(spark, data_dir, "incremental_timeseries")
    table = SeriesTable(spark, out, TIMESERIES)
    cameras = read_table(spark, data_dir, "cameras")
    pending = _fixed(table.changed(_track_state(spark, data_dir, cameras)), out)
    total = pending.count()
    if total and batch_videos is not None:
        pending = ranked_within(pending.withColumn("_all", F.lit(0)), "_all", ["ingested_at", "video_path"])
        pending = pending.withColumn("_batch", F.expr(f"_rank div {batch_videos}"))
    batches = 1 if batch_videos is None else -(-total // batch_videos)
    for k in range(min(batches, max_batches or batches) if total else 0):
        batch = pending if batch_videos is None else pending.where(F.col("_batch") == k).drop(
            "_all", "_rank", "_total", "_batch")
        table.replace(batch, window_indicators(tracks_of(spark, data_dir, batch), cameras), commit)
    return table.read()


def relabel_on_late_accidents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              until=None) -> DataFrame:
    """Bring the stored labelled feature table up to the accidents reported ``until`` then (all
    when None). A series is rebuilt from its exported windows and all accidents merged so far
    when either has changed since it was stored, and goes when its windows have gone; the others stay as
    they are. A run stopped half-way changes nothing and the next one repeats it. Returns the stored keys
    and labels."""
    out = out_dir or job_dir(spark, data_dir, "relabel")
    table, merged = SeriesTable(spark, out, RISK_WINDOWS_SCHEMA), f"{out}/merged"
    indicators = read_table(spark, data_dir, "window_indicators")
    accidents = read_table(spark, data_dir, "accidents")
    if until is not None:
        known = F.col("reported_at") <= F.lit(until)
        if path_exists(spark, merged):
            before = spark.read.parquet(merged).agg(F.max("reported_at")).head()[0]
            known = known | (F.col("reported_at") <= F.lit(before))
        accidents = accidents.where(known)
    state = indicators.distinct().groupBy(*SERIES).agg(
        F.count("*").alias("windows"), F.bit_xor(F.xxhash64(*indicators.columns)).alias("windows_hash")
    ).join(_accident_state(accidents), list(SERIES), "left")
    changed = _fixed(table.changed(state), out)
    if not changed.isEmpty():
        keys = changed.select(*SERIES)
        table.replace(changed, feat.risk_windows(indicators.join(keys, list(SERIES), "left_semi"),
                                                 accidents.join(keys, list(SERIES), "left_semi")))
    accidents.agg(F.max("reported_at").alias("reported_at")).where("reported_at is not null").write.mode(
        "append").parquet(merged)
    return table.read().select(*SERIES, "window_start_sec", "risk_label")


def reprocess_late_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               until=None, commit: bool = True) -> DataFrame:
    """Keep the labelled feature table of all tracks in step with the calibration of their cameras, as
    known ``until`` then (all when None; rows without a date count from the start). Of a camera's rows the
    latest counts. Only videos whose calibration, tracks or accidents are not those they were computed
    with are computed again, and each is replaced as a whole, also by nothing if its camera can no longer
    be used. A run stopped half-way changes nothing and the next one repeats it."""
    out = out_dir or job_dir(spark, data_dir, "late_calibration")
    table = SeriesTable(spark, out, RISK_WINDOWS_SCHEMA)
    cameras, accidents = read_table(spark, data_dir, "cameras"), read_table(spark, data_dir, "accidents")
    if until is not None:
        cameras = cameras.where(F.col("calibrated_at").isNull() | (F.col("calibrated_at") <= F.lit(until)))
    cameras = latest_cameras(cameras)
    state = _track_state(spark, data_dir, cameras).join(_accident_state(accidents), list(SERIES), "left")
    changed = _fixed(table.changed(state), out)
    if not changed.isEmpty():
        windows = window_indicators(tracks_of(spark, data_dir, changed), cameras)
        keys = changed.select(*SERIES)
        table.replace(changed, feat.risk_windows(
            windows, accidents.join(keys, list(SERIES), "left_semi")), commit)
    return table.read()


def window_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     keep: int = 3) -> DataFrame:
    """Store the window indicators month by month, as their videos were delivered, and keep the last
    ``keep`` states of the table readable. States share the windows of unchanged videos. What only
    expired states use is deleted a run later, so that readers who began before can finish. Months
    stored by an earlier run are not repeated. Returns per month the videos stored by then, whether its
    state has expired, and its windows."""
    out = out_dir or job_dir(spark, data_dir, "window_snapshots")
    table, log = SeriesTable(spark, out, TIMESERIES), f"{out}/snapshots"
    cameras = read_table(spark, data_dir, "cameras")
    months = read_table(spark, data_dir, "videos").select(
        "video_path", F.trunc("ingested_at", "month").alias("month")).distinct()
    arrived = _fixed(track_rows(spark, data_dir).join(months, "video_path").select(*SERIES, "month"), out)
    per_month = {r.month: r.videos for r in arrived.groupBy("month").agg(
        F.count_distinct("video_path").alias("videos")).collect()}
    known = dict(spark.read.parquet(log).select("month", "at").collect()) if path_exists(spark, log) else {}
    for month in sorted(per_month.keys() - known.keys()):
        if len(known) > keep:
            table.forget(sorted(known.values())[-keep])
        batch = arrived.where(F.col("month") == F.lit(month))
        at = table.replace(batch, window_indicators(tracks_of(spark, data_dir, batch), cameras))
        spark.createDataFrame([(month, at)], "month date, at long").coalesce(1).write.mode("append").parquet(log)
        known[month] = at
    latest = sorted(known)[-keep:]
    rows = [(month, sum(n for m, n in per_month.items() if m <= month), month not in latest)
            for month in sorted(known)]
    states = spark.createDataFrame(rows, "month date, videos long, expired boolean")
    counts = spark.createDataFrame([], "month date, windows long")
    for month in latest:
        counts = counts.union(table.read(known[month]).agg(F.count("*")).select(F.lit(month), "*"))
    return states.join(counts, "month", "left")

"""Jobs that resume: incremental window refresh, relabelling with late accidents and the
streaming jobs. After any sequence of runs, stops and restarts, the stored result equals
the one-shot batch result."""

import os

import pytest
from pyspark.sql import functions as F
from roadrisk.plans import incremental, indicators, reference_sql, risk
from roadrisk.sources import tables
from roadrisk.sources.series_table import SeriesTable
from roadrisk.streaming import live_indicators
from tests.compare import assert_same, duck


def test_relabel_merges_in_steps(spark, odd_dir, out_dir):
    acc = spark.read.parquet(f"{odd_dir}/accidents.parquet")
    times = sorted({r.reported_at for r in acc.select("reported_at").collect()})
    before = {}
    for cut in [times[len(times) // 3], times[2 * len(times) // 3], None]:
        out = incremental.relabel_on_late_accidents(spark, odd_dir, out_dir, until=cut)
        now = {(r.video_path, r.window_start_sec): r.risk_label for r in out.collect()}
        assert all(now[k] >= v for k, v in before.items())
        before = now
    final = incremental.relabel_on_late_accidents(spark, odd_dir, out_dir)
    assert_same(final, duck(odd_dir), reference_sql("relabel_on_late_accidents"))


def linked(data_dir, tmp_path, **tables):
    """A folder with the stored tables of another, some of them replaced."""
    for entry in os.scandir(data_dir):
        if entry.name.removesuffix(".parquet") not in tables:
            os.symlink(entry.path, tmp_path / entry.name)
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows(df):
    """Sorted rows; the order in which doubles are added up may change their last digits."""
    return sorted((tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=repr)


def test_stream_reads_a_folder_in_parts_and_emits_only_closed_windows(spark, sf01, tmp_path, out_dir):
    tracks = spark.read.parquet(f"{sf01}/tracks.parquet")
    late = F.pmod(F.xxhash64("track_id", "frame_idx"), F.lit(50)) == 0
    early = (F.col("time_sec") < 200) & ~late
    data = linked(sf01, tmp_path, tracks=tracks.where(early).repartition(2))
    live_indicators.stream_window_indicators(spark, data, out_dir, files_per_batch=1,
                                             lateness_sec=1e9)
    assert not os.path.exists(f"{out_dir}/emitted") or spark.read.parquet(f"{out_dir}/emitted").isEmpty()
    tracks.where(~early).coalesce(1).write.mode("append").parquet(f"{data}/tracks.parquet")
    out = live_indicators.stream_window_indicators(spark, data, out_dir, lateness_sec=1e9, ended=True)
    assert out.count() == indicators.compute_timeseries(spark, sf01).count() > 0
    emitted = spark.read.parquet(f"{out_dir}/emitted").select(*out.columns)
    keys = ["camera_id", "video_path", "window_start_sec", "flow_count"]
    assert rows(emitted.select(*keys)) == rows(indicators.compute_timeseries(spark, sf01).select(*keys))


def test_stored_windows_follow_their_input(spark, odd_dir, tmp_path, out_dir):
    before = indicators.tracks_to_timeseries(spark, odd_dir, out_dir)
    gone = before.first().camera_id
    cameras = spark.read.parquet(f"{odd_dir}/cameras.parquet").where(F.col("camera_id") != gone)
    data = linked(odd_dir, tmp_path, cameras=cameras)
    after = indicators.tracks_to_timeseries(spark, data, out_dir)
    assert after.where(F.col("camera_id") == gone).isEmpty()
    assert rows(after) == rows(indicators.compute_timeseries(spark, data).select(*after.columns))


def test_refresh_takes_a_video_delivered_again(spark, odd_dir, tmp_path, out_dir):
    first = incremental.incremental_timeseries_refresh(spark, odd_dir, out_dir)
    video = first.first().video_path
    again = F.col("video_path") == video
    videos = spark.read.parquet(f"{odd_dir}/videos.parquet").withColumn("ingested_at", F.when(
        again, F.col("ingested_at") + F.expr("interval 9000 days")).otherwise(F.col("ingested_at")))
    tracks = spark.read.parquet(f"{odd_dir}/tracks.parquet").where(~again)
    data = linked(odd_dir, tmp_path, videos=videos, tracks=tracks)
    second = incremental.incremental_timeseries_refresh(spark, data, out_dir)
    assert rows(second) == rows(first.where(~again))


def test_refresh_takes_tracks_stored_after_their_video(spark, odd_dir, tmp_path, out_dir):
    full = indicators.compute_timeseries(spark, odd_dir)
    late, unknown = [r.video_path for r in full.select("video_path").distinct().orderBy("video_path").take(2)]
    tracks = spark.read.parquet(f"{odd_dir}/tracks.parquet").where(F.col("video_path") != late)
    videos = spark.read.parquet(f"{odd_dir}/videos.parquet").where(F.col("video_path") != unknown)
    (tmp_path / "before").mkdir(), (tmp_path / "after").mkdir()
    before = linked(odd_dir, tmp_path / "before", tracks=tracks, videos=videos)
    first = incremental.incremental_timeseries_refresh(spark, before, out_dir)
    assert rows(first) == rows(full.where(F.col("video_path") != late).select(*first.columns))
    after = linked(odd_dir, tmp_path / "after", videos=videos)
    second = incremental.incremental_timeseries_refresh(spark, after, out_dir, batch_videos=3)
    assert rows(second) == rows(full.select(*second.columns))


def test_relabelling_takes_windows_added_later(spark, odd_dir, tmp_path, out_dir):
    table = spark.read.parquet(f"{odd_dir}/window_indicators.parquet")
    data = linked(odd_dir, tmp_path, window_indicators=table.where("window_start_sec < 600"))
    incremental.relabel_on_late_accidents(spark, data, out_dir)
    final = incremental.relabel_on_late_accidents(spark, odd_dir, out_dir)
    assert_same(final, duck(odd_dir), reference_sql("relabel_on_late_accidents"))


def test_refresh_takes_a_camera_calibrated_later(spark, odd_dir, tmp_path, out_dir):
    full = indicators.compute_timeseries(spark, odd_dir)
    late = full.first().camera_id
    cameras = spark.read.parquet(f"{odd_dir}/cameras.parquet").where(F.col("camera_id") != late)
    first = incremental.incremental_timeseries_refresh(
        spark, linked(odd_dir, tmp_path, cameras=cameras), out_dir)
    assert rows(first) == rows(full.where(F.col("camera_id") != late).select(*first.columns))
    second = incremental.incremental_timeseries_refresh(spark, odd_dir, out_dir)
    assert rows(second) == rows(full.select(*second.columns))


def test_relabelling_drops_a_video_that_left(spark, odd_dir, tmp_path, out_dir):
    first = incremental.relabel_on_late_accidents(spark, odd_dir, out_dir)
    gone = first.first().video_path
    table = spark.read.parquet(f"{odd_dir}/window_indicators.parquet").where(F.col("video_path") != gone)
    data = linked(odd_dir, tmp_path, window_indicators=table)
    for _ in range(2):
        after = incremental.relabel_on_late_accidents(spark, data, out_dir)
        assert rows(after) == rows(first.where(F.col("video_path") != gone))
    merged = spark.read.parquet(f"{out_dir}/merged").agg(F.max("reported_at")).head()[0]
    assert merged == spark.read.parquet(f"{odd_dir}/accidents.parquet").agg(F.max("reported_at")).head()[0]


def test_calibration_that_arrives_in_steps(spark, odd_dir, tmp_path, out_dir):
    """Cameras come again with another window length, with no region at all, or for the first time."""
    final = spark.read.parquet(f"{odd_dir}/cameras.parquet")
    used = [r.camera_id for r in indicators.compute_timeseries(spark, odd_dir).select(
        "camera_id").distinct().orderBy("camera_id").collect()]
    early = final.where(F.col("camera_id") != used[0]).withColumns({
        "time_window_sec": F.col("time_window_sec") * 2, "calibrated_at": F.lit(None).cast("timestamp_ntz")})
    broken = final.where(F.col("camera_id") == used[-1]).withColumns({
        "roi": F.lit(None).cast(final.schema["roi"].dataType),
        "calibrated_at": F.lit("2100-01-01").cast("timestamp_ntz")})
    data = linked(odd_dir, tmp_path, cameras=early.union(final).union(broken))
    whole = risk.compute_track_risk_windows(spark, odd_dir)
    incremental.reprocess_late_calibration(spark, data, out_dir, until="1900-01-01")
    stopped = incremental.reprocess_late_calibration(spark, data, out_dir, until="2090-01-01", commit=False)
    assert stopped.where(F.col("camera_id") == used[0]).isEmpty()
    for _ in range(2):
        later = incremental.reprocess_late_calibration(spark, data, out_dir, until="2090-01-01")
        keys = ["video_path", "window_start_sec", "flow_count", "risk_label"]
        assert rows(later.select(*keys)) == rows(whole.select(*keys))
    last = incremental.reprocess_late_calibration(spark, data, out_dir)
    assert rows(last.select(*keys)) == rows(whole.where(F.col("camera_id") != used[-1]).select(*keys))


def test_refresh_reads_no_tracks_of_finished_videos(spark, odd_dir, tmp_path, out_dir):
    tracks = spark.read.parquet(f"{odd_dir}/tracks.parquet")
    full = indicators.compute_timeseries(spark, odd_dir)
    late = full.first().video_path
    data = linked(odd_dir, tmp_path, tracks=tracks.limit(0))
    tables.store_tracks(tracks.where(F.col("video_path") != late), data)
    first = incremental.incremental_timeseries_refresh(spark, data, out_dir)
    assert rows(first) == rows(full.where(F.col("video_path") != late).select(*first.columns))
    # Files of finished videos are made unreadable: they would stop a run that opens one.
    for file in (tmp_path / "tracks.parquet").rglob("*.parquet"):
        file.write_bytes(b"not a table")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    tables.store_tracks(tracks.where(F.col("video_path") == late), data)
    second = incremental.incremental_timeseries_refresh(spark, data, out_dir)
    assert rows(second) == rows(full.select(*second.columns))


def test_reruns_keep_the_disk_constant(spark, out_dir):
    df = spark.createDataFrame([("a", "v", 1), ("b", "w", 2)], "camera_id string, video_path string, n int")
    tables.replace_table(df, out_dir)
    reader = tables.current_table(spark, out_dir, df.schema)
    for _ in range(4):
        tables.replace_table(df.where("n > 1"), out_dir)
        if _ == 0:
            assert reader.count() == 2
    assert len(os.listdir(f"{out_dir}/runs")) == tables.KEPT_RUNS
    assert tables.current_table(spark, out_dir, df.schema).count() == 1


def test_snapshots_expire_and_are_not_repeated(spark, odd_dir, out_dir):
    first = incremental.window_snapshots(spark, odd_dir, out_dir, keep=2)
    again = incremental.window_snapshots(spark, odd_dir, out_dir, keep=2)
    assert rows(first) == rows(again)
    months = first.orderBy("month").collect()
    assert [r.expired for r in months] == [True] * (len(months) - 2) + [False] * 2
    assert months[-1].windows >= months[-2].windows


def test_folders_of_expired_states_are_deleted(spark, out_dir):
    schema = "camera_id string, video_path string, n int"
    table = SeriesTable(spark, out_dir, spark.createDataFrame([], schema).schema)
    times = []
    for k in range(4):
        df = spark.createDataFrame([("a", "v", k)], schema)
        times.append(table.replace(df.select("camera_id", "video_path"), df))
    table.forget(times[2])
    assert len([d for d in os.listdir(f"{out_dir}/rows") if d.startswith("run=")]) == 2
    assert [table.read(at).first().n for at in times[2:]] == [2, 3]

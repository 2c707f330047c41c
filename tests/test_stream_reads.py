"""A micro-batch reads only the stored videos that it touches."""

import glob

import pytest

from roadrisk.sources.schemas import TIMESERIES
from roadrisk.sources.tables import VIDEO_KEY, in_folders, with_video_key, write_by_camera
from roadrisk.streaming import common, live_indicators


@pytest.fixture()
def large_batches(spark):
    """Spark takes the rows of a large batch to be too many to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_other_videos_are_not_read(spark, out_dir, large_batches):
    names = [f.name for f in TIMESERIES.fields]
    rows = [tuple({"camera_id": "c", "video_path": v, "window_start_sec": 0}.get(n) for n in names) for v in "ab"]
    table = spark.createDataFrame(rows, TIMESERIES).selectExpr("*", "true as closed")
    write_by_camera(table, f"{out_dir}/windows", per_video=True)
    touched = table.where("video_path = 'a'").select("camera_id", "video_path")
    other = with_video_key(table).where("video_path = 'b'").first()[VIDEO_KEY]
    for path in glob.glob(f"{out_dir}/windows/camera_id=c/{VIDEO_KEY}={other}/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"no table")  # made up for the test: reading this file fails
    stored = spark.read.schema(live_indicators.STORED).parquet(f"{out_dir}/windows")
    keys = with_video_key(touched).select("camera_id", VIDEO_KEY)
    assert [r.video_path for r in in_folders(stored, keys).collect()] == ["a"]
    common.emit_closed(spark, f"{out_dir}/windows", f"{out_dir}/log", live_indicators.STORED, live_indicators.KEYS, touched)
    assert [r.video_path for r in spark.read.parquet(f"{out_dir}/log").collect()] == ["a"]

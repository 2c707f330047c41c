"""Jobs over track rows hold a bounded number of them in a task, however long the files are."""

import pytest

from roadrisk.operators import joining
from roadrisk.operators import tracks as trk
from roadrisk.sources.schemas import TRACKS


@pytest.fixture()
def stored(spark, out_dir):
    rows = [("c", "v", frame, frame / 10, track, 1.0, 2.0, 3.0, 4.0)
            for track in range(5) for frame in range(20) for _ in range(1 + frame % 2)]
    spark.createDataFrame(rows, TRACKS).write.parquet(f"{out_dir}/tracks.parquet")
    return spark.read.schema(TRACKS).parquet(f"{out_dir}/tracks.parquet")


def plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_tasks_grow_in_number_with_the_rows(spark, stored):
    least = spark.sparkContext.defaultParallelism
    assert trk.deal_rows(stored, trk.FRAME_KEY).rdd.getNumPartitions() == least
    assert trk.deal_rows(stored, trk.FRAME_KEY, task_rows=150 // (2 * least)).rdd.getNumPartitions() >= 2 * least


def test_repeats_are_dealt_before_they_are_counted(stored):
    found = trk.dedupe_tracks(stored)
    assert plan(found).rindex("HashAggregate") < plan(found).index("REPARTITION_BY_NUM")
    assert sorted((r.track_id, r.frame_idx, r.copies) for r in found.collect()) == [
        (track, frame, 1 + frame % 2) for track in range(5) for frame in range(20)]


def test_frames_of_a_track_are_dealt_before_they_are_summed_up(spark, stored):
    cameras = spark.createDataFrame([("c", (0, 5, 0, 5))], "camera_id string, roi struct<x_min:int,x_max:int,y_min:int,y_max:int>")
    found = trk.track_quality_report(stored, cameras)
    by_frame = [line for line in plan(found).splitlines() if "HashAggregate(keys=" in line and "frame_idx" in line.split("]")[0]]
    assert by_frame and plan(found).rindex(by_frame[-1]) < plan(found).index("REPARTITION_BY_NUM")
    assert found.select("rows", "repeated_rows", "tracks", "frame_gaps").collect() == [(150, 50, 5, 0)]


def test_ends_of_tracks_are_found_without_sorting_rows(stored):
    found = joining._continuations(stored)
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in text and "frame_idx" not in "".join(
        line.split("functions=")[0] for line in text.splitlines() if "HashAggregate(keys=" in line)

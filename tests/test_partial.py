"""Indicators summed up chunk by chunk, and streams of tables in several files and folders."""

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import partial
from roadrisk.operators.calibration import usable_calibration
from roadrisk.streaming import live_indicators
from tests.test_incremental import linked


def test_a_batch_leaves_finished_chunks_alone(spark, sf01, tmp_path, out_dir):
    tracks = spark.read.parquet(f"{sf01}/tracks.parquet")
    early = F.col("frame_idx") < partial.CHUNK_FRAMES // 2
    late = F.col("frame_idx") >= partial.CHUNK_FRAMES
    data = linked(sf01, tmp_path, tracks=tracks.where(early).coalesce(1))
    live_indicators.stream_window_indicators(spark, data, out_dir)
    first = set(spark.read.parquet(f"{out_dir}/state/parts").inputFiles())
    moved = tracks.where(early).withColumn("frame_idx", F.col("frame_idx") + partial.CHUNK_FRAMES)
    (moved if tracks.where(late).isEmpty() else tracks.where(late)).coalesce(1).write.mode("append").parquet(
        f"{data}/tracks.parquet")
    live_indicators.stream_window_indicators(spark, data, out_dir)
    assert first < set(spark.read.parquet(f"{out_dir}/state/parts").inputFiles())

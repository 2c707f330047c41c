"""Properties without exact SQL: quantile rank error against a brute-force ranking, and
laws that must hold whatever the data (a longer horizon never clears a label, flow never
exceeds the number of tracks, two videos together equal each alone)."""

import bisect

import pytest
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators import calibration as cal
from roadrisk.operators import trajectories as traj
from roadrisk.operators import windows as win
from roadrisk.plans import indicators, quality, risk
from roadrisk.sources.tables import read_table


def rank_ok(values, v, q, tol=0.01):
    """Some rank of ``v`` in the sorted values lies within ``tol * n`` of ``q * n``."""
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    n = len(values)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_speed_percentiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    speeds = indicators.instant_speeds(spark, d).select(
        "camera_id", (F.col("speed_mps") * 3.6).alias("kmh")).toPandas()
    for r in quality.speed_percentiles_per_camera(spark, d).collect():
        vals = sorted(speeds[speeds.camera_id == r.camera_id].kmh)
        assert r.samples == len(vals)
        assert rank_ok(vals, r.p50_kmh, 0.5) and rank_ok(vals, r.p85_kmh, 0.85)
        assert r.p50_kmh <= r.p85_kmh


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_occupancy_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    frames = indicators.frame_occupancy(spark, d).toPandas()
    for r in quality.occupancy_quantiles_per_camera(spark, d).collect():
        vals = sorted(frames[frames.camera_id == r.camera_id].occupancy_ratio)
        assert r.frames == len(vals) and r.max_ratio == max(vals)
        assert rank_ok(vals, r.p50_ratio, 0.5) and rank_ok(vals, r.p95_ratio, 0.95)
        assert r.p50_ratio <= r.p95_ratio <= r.max_ratio


def test_longer_horizon_never_clears_a_label(spark, odd_dir):
    rows = risk.risk_labels_multi_horizon(spark, odd_dir).collect()
    assert all(r.label_300 <= r.label_600 <= r.label_900 for r in rows)
    assert all((r.next_accident_sec is not None and r.next_accident_sec <= 300) == bool(r.label_300)
               for r in rows)


def test_flow_never_exceeds_tracks(spark, sf01):
    ts = indicators.compute_timeseries(spark, sf01)
    flow = ts.groupBy(*SERIES).agg(F.sum("flow_count").alias("flow"))
    tracks = read_table(spark, sf01, "tracks").groupBy(*SERIES).agg(
        F.count_distinct("track_id").alias("n"))
    assert flow.join(tracks, list(SERIES)).where(F.col("flow") > F.col("n")).count() == 0


def test_videos_together_equal_each_alone(spark, sf01):
    tracks = read_table(spark, sf01, "tracks")
    calibration = cal.usable_calibration(read_table(spark, sf01, "cameras"))
    videos = [r.video_path for r in tracks.select("video_path").distinct().limit(3).collect()]
    together = win.timeseries(traj.rows_in_roi(tracks.where(F.col("video_path").isin(videos)),
                                               calibration))
    alone = None
    for v in videos:
        part = win.timeseries(traj.rows_in_roi(tracks.where(F.col("video_path") == v), calibration))
        alone = part if alone is None else alone.unionByName(part)
    def key(r):
        return (r.video_path, r.window_start_sec)

    a = sorted(together.collect(), key=key)
    b = sorted(alone.collect(), key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    assert [r.flow_count for r in a] == [r.flow_count for r in b]
    assert all(x.speed_mean_mps == pytest.approx(y.speed_mean_mps) if x.speed_mean_mps is not None
               else y.speed_mean_mps is None for x, y in zip(a, b))

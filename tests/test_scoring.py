"""Scoring jobs against brute-force versions built from other jobs: the latest window,
request lookups, class mixes, the correlation matrix and stored tracks."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.operators.features import FEATURES
from roadrisk.plans import modeling, risk, vision

KEY = ["camera_id", "video_path", "window_start_sec"]


@pytest.fixture(scope="module")
def scores(spark, sf01):
    return {(r.camera_id, r.video_path, r.window_start_sec): r
            for r in modeling.score_all_windows(spark, sf01).collect()}


def test_latest_risk_is_the_latest_scored_window(spark, sf01, scores):
    rows = modeling.latest_risk_per_video(spark, sf01).collect()
    latest = {}
    for k in scores:
        latest[k[:2]] = max(latest.get(k[:2], -1), k[2])
    assert {(r.camera_id, r.video_path): r.window_start_sec for r in rows} == latest
    for r in rows:
        s = scores[(r.camera_id, r.video_path, r.window_start_sec)]
        assert r.risk_prob == pytest.approx(s.risk_prob) and r.risk_class == s.risk_class


def test_requests_score_their_nearest_window(spark, sf01, scores):
    picked = {r.request_id: r for r in risk.nearest_window_lookup(spark, sf01).collect()}
    rows = modeling.score_risk_requests(spark, sf01).collect()
    assert {r.request_id for r in rows} == set(picked)
    for r in rows:
        assert r.window_start_sec == picked[r.request_id].window_start_sec
        assert r.clock == picked[r.request_id].clock
        s = scores[(r.camera_id, r.video_path, r.window_start_sec)]
        assert r.risk_prob == pytest.approx(s.risk_prob)


def test_class_mix_shares(spark, sf01, scores):
    rows = modeling.risk_class_mix_per_camera(spark, sf01).collect()
    per_cam = {}
    for r in rows:
        per_cam[r.camera_id] = per_cam.get(r.camera_id, 0) + r.share
    assert all(v == pytest.approx(1.0) for v in per_cam.values())
    assert sum(r.windows for r in rows) == len(scores)


def test_correlation_matches_numpy(spark, sf01):
    table = risk.compute_risk_windows(spark, sf01).select(*FEATURES).toPandas().to_numpy(float)
    got = {(r.feature_a, r.feature_b): r.pearson
           for r in risk.feature_correlation_matrix(spark, sf01).collect()}
    assert len(got) == 19 * 19
    sd = table.std(axis=0, ddof=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        exp = np.corrcoef(table, rowvar=False)
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            if sd[i] == 0 or sd[j] == 0:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(exp[i, j], abs=1e-9)
    assert got[("flow_count", "flow_t")] == pytest.approx(1.0)
    assert got[("speed_mean_kmh", "speed_t")] == pytest.approx(1.0)


def test_stored_tracks_equal_linked_tracks(spark, sf01, out_dir):
    stored = vision.detections_to_tracks(spark, sf01, out_dir)
    linked = vision.link_tracks(spark, sf01)
    assert stored.count() == linked.count()
    assert stored.exceptAll(linked).count() == 0


def test_tracks_to_latest_risk(spark, sf01):
    rows = modeling.tracks_to_latest_risk(spark, sf01).collect()
    windows = risk.tracks_to_risk_windows(spark, sf01).groupBy("camera_id", "video_path").agg(
        F.max("window_start_sec").alias("w")).collect()
    assert {(r.camera_id, r.video_path, r.window_start_sec) for r in rows} == \
        {(r.camera_id, r.video_path, r.w) for r in windows}
    assert all(0.0 <= r.risk_prob <= 1.0 for r in rows)


def test_constant_columns_have_no_correlation(spark, sf01, tmp_path):
    for entry in os.scandir(sf01):
        if entry.name != "accidents.parquet":
            os.symlink(entry.path, tmp_path / entry.name)
    table = spark.read.parquet(f"{sf01}/window_indicators.parquet").withColumn("occupancy_mean", F.lit(0.5))
    os.remove(tmp_path / "window_indicators.parquet")
    table.write.parquet(str(tmp_path / "window_indicators.parquet"))
    os.symlink(f"{sf01}/accidents.parquet", tmp_path / "accidents.parquet")
    got = {(r.feature_a, r.feature_b): r.pearson
           for r in risk.feature_correlation_matrix(spark, str(tmp_path)).collect()}
    assert got["occ_t", "occ_t"] is None and got["occ_t", "speed_t"] is None
    assert got["speed_t", "speed_t"] == 1


def test_risk_trend_adds_up(spark, sf01):
    days = modeling.risk_trend_per_camera(spark, sf01).collect()
    assert days
    for r in days:
        assert sum(r.windows_by_hour) == r.windows and sum(r.high_by_hour) == r.high_windows
        assert all(h <= w for h, w in zip(r.high_by_hour, r.windows_by_hour))

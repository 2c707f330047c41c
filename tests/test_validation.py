"""Calibrated risk, unseen cameras, drift and the part of each signal, on made-up rows and stored tables."""

import gc
import random
import weakref
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import changes, signals, validation
from roadrisk.plans import modeling, risk


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def plain_scale(points):
    """Best rising fit by pooling neighbours that fall: ``points`` are probability and label."""
    pools = []
    by_prob = defaultdict(list)
    for p, label in points:
        by_prob[p].append(label)
    for p in sorted(by_prob):
        pools.append([sum(by_prob[p]), len(by_prob[p]), [p]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, ps = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + ps]
    return {p: total / n for total, n, ps in pools for p in ps}


def test_calibrated_risk(spark, large, out_dir):
    rows = modeling.calibrate_risk(spark, large, out_dir).collect()
    fitted = [r for r in rows if r.part == "calibrate"]
    assert fitted and {r.part for r in rows} == {"calibrate", "test"}
    scale = plain_scale([(r.risk_prob, r.risk_label) for r in fitted])
    assert all(r.calibrated_prob == pytest.approx(scale[r.risk_prob], abs=1e-9) for r in fitted)
    mean = sum(r.calibrated_prob for r in fitted) / len(fitted)
    assert mean == pytest.approx(sum(r.risk_label for r in fitted) / len(fitted), abs=1e-6)
    ordered = sorted((r.risk_prob, r.calibrated_prob) for r in rows)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(ordered, ordered[1:])) and 0 <= ordered[0][1] <= ordered[-1][1] <= 1
    report = spark.read.parquet(f"{out_dir}/reliability").collect()
    assert sum(r.windows for r in report) == sum(r.part == "test" for r in rows)


def test_cameras_never_seen(spark, large):
    rows = modeling.new_camera_validation(spark, large).orderBy("camera_id").collect()
    assert [r.fold for r in rows] == [k % 5 + 1 for k in range(len(rows))]
    total = {c: sum(r[c] for r in rows) for c in ("windows", "risky_windows", "warnings", "true_warnings")}
    false = total["warnings"] - total["true_warnings"]
    assert total["true_warnings"] / total["risky_windows"] > false / (total["windows"] - total["risky_windows"])


def test_a_single_camera_or_label(spark):
    schema = "camera_id string, video_path string, window_start_sec long, risk_label int, flow_t double"
    one = spark.createDataFrame([("a", "v", 0, 0, 1.0), ("a", "v", 60, 1, 2.0)], schema)
    keys = ["camera_id", "video_path", "window_start_sec"]
    with pytest.raises(ValueError):
        validation.unseen_cameras(one, keys, ["flow_t"])
    two = spark.createDataFrame([("a", "v", 0, 0, 1.0), ("b", "w", 0, 1, 2.0)], schema)
    rows = {r.camera_id: tuple(r)[1:] for r in validation.unseen_cameras(two, keys, ["flow_t"]).collect()}
    assert rows == {"a": (1, 1, 0, 1, 0, 0.0, None), "b": (2, 1, 1, 0, 0, None, 0.0)}


def test_one_forest_is_held_at_a_time(spark, monkeypatch):
    fitted, fit = [], validation.fit_forest

    def watched(train, features):
        gc.collect()
        assert not any(model() for model in fitted)
        model = fit(train, features, num_trees=2)
        fitted.append(weakref.ref(model))
        return model

    monkeypatch.setattr(validation, "fit_forest", watched)
    rows = [(c, c, 60 * k, k % 2, float(k % 2)) for c in "abc" for k in range(6)]
    table = spark.createDataFrame(
        rows, "camera_id string, video_path string, window_start_sec long, risk_label int, flow_t double")
    found = validation.unseen_cameras(table, ["camera_id", "video_path", "window_start_sec"], ["flow_t"])
    gc.collect()
    assert len(fitted) == 3 and not any(model() for model in fitted)
    assert {tuple(r)[2:] for r in found.collect()} == {(6, 3, 3, 3, 1.0, 1.0)}


def test_drift_is_near_the_exact_distance(spark):
    rng = random.Random(7)
    rows = []
    for camera, mean in (("same", 50), ("slower", 35), ("few", 50), ("none", 50)):
        for k in range({"few": 7}.get(camera, 4000)):
            speed = None if camera == "none" and k % 2 else rng.gauss(mean, 9)
            rows.append((camera, float(rng.randrange(6)), speed, rng.random(), camera != "same" or k % 2 == 1))
    got = validation.traffic_drift(spark.createDataFrame(
        rows, "camera_id string, flow_count double, speed_mean_kmh double, occupancy_mean double, is_test boolean"))
    found = {(r.camera_id, r.signal): r for r in got.collect()}
    assert len(found) == 12
    for (camera, signal), r in found.items():
        at = ["flow", "speed", "occupancy"].index(signal) + 1
        mine = sorted(x[at] for x in rows if x[0] == camera and x[4] and x[at] is not None)
        usual = sorted(x[at] for x in rows if not x[4])
        exact = max(abs(bisect_right(mine, x) / len(mine) - bisect_right(usual, x) / len(usual)) for x in mine + usual)
        assert abs(r.distance - exact) <= 0.011 and r.windows == len(mine)
        assert r.mean_value == pytest.approx(sum(mine) / len(mine))


def test_drift_without_values(spark):
    schema = "camera_id string, flow_count double, speed_mean_kmh double, occupancy_mean double, is_test boolean"
    rows = {r.signal: tuple(r)[2:] for r in validation.traffic_drift(spark.createDataFrame(
        [("a", None, 3.0, 0.1, True), ("a", 1.0, None, 0.1, False)], schema)).collect()}
    assert rows == {"flow": (0, None, 1.0, None), "speed": (1, 3.0, None, None), "occupancy": (1, 0.1, 0.1, 0.0)}


def test_reasons_of_warnings(spark, large):
    rows = modeling.explain_warnings(spark, large).collect()
    warned = modeling.score_all_windows(spark, large).where("risk_prob >= 0.4").count()
    assert len(rows) == warned > 0
    for r in rows:
        effects = {s: r[f"{s}_effect"] for s in signals.PREFIXES}
        assert all(r.risk_prob - 1 <= e <= r.risk_prob for e in effects.values())
        best = max(effects, key=effects.get)
        assert r.driver == (best if effects[best] > 0 else None)


def test_importance_of_signals(spark, large):
    rows = {r.signal: r for r in modeling.signal_importances(spark, large).collect()}
    assert {s: r.features for s, r in rows.items()} == {"flow": 6, "speed": 7, "occupancy": 6}
    assert max(rows.values(), key=lambda r: r.importance).signal != "flow"
    test = modeling.holdout_predictions(spark, large).collect()
    risky = [r.risk_prob for r in test if r.risk_label]
    calm = sorted(r.risk_prob for r in test if not r.risk_label)
    from bisect import bisect_left
    wins = sum(bisect_left(calm, p) + bisect_right(calm, p) for p in risky) / (2 * len(risky) * len(calm))
    assert rows["speed"].quality == pytest.approx(wins, abs=1e-9)
    again = {r.signal: r for r in modeling.signal_importances(spark, large).collect()}
    assert again == rows


def plain_changes(windows):
    """The same by a plain loop that looks back for the onset."""
    found, level, since = [], [], []
    for start, x in windows:
        if len(level) < 5:
            level.append(x)
            continue
        since.append((start, x))
        m = sum(level) / 5
        for name, sign in (("down", -1), ("up", 1)):
            total, onset = 0.0, 0
            for k, (_, v) in enumerate(since):
                total = max(0.0, total + sign * (v - m) - 10)
                if total == 0:
                    onset = k + 1
            if total > 30:
                part = since[onset:]
                found.append((start, part[0][0], name, m, sum(v for _, v in part) / len(part)))
                level, since = [], []
                break
    return found


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_lasting_speed_changes(spark, batch_rows):
    rng, rows, wanted = random.Random(8), [], {}
    for video in "abcdefgh":
        level, windows = 60.0, []
        for k in range(200):
            if rng.random() < 0.05:
                level = rng.uniform(20, 100)
            windows.append((60 * k, level + rng.gauss(0, 8)))
        wanted[video] = plain_changes(windows)
        rows += [("cam", video, *w) for w in windows] + [("cam", video, 60 * 200, None)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = changes.lasting_speed_changes(spark.createDataFrame(
            rows, "camera_id string, video_path string, window_start_sec long, speed_mean_kmh double")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    found = defaultdict(list)
    for r in sorted(got):
        found[r.video_path].append(tuple(r)[2:])
    assert sum(map(len, wanted.values())) > 20
    for video, changed in wanted.items():
        assert [c[:3] for c in found[video]] == [c[:3] for c in changed]
        assert [c[3:] for c in found[video]] == [pytest.approx(c[3:]) for c in changed]


def test_stored_windows_have_lasting_changes(spark, large):
    rows = risk.lasting_speed_changes(spark, large).collect()
    assert rows and all(r.onset_sec <= r.detected_sec and (r.new_kmh < r.level_kmh) == (r.direction == "down") for r in rows)


def test_windows_that_swap_features_are_scored_in_many_tasks(spark):
    windows = spark.range(500).selectExpr("id", "id as flow_count")
    swapped = signals.with_donors(windows, ["id"], ["flow_count"])
    parts = swapped.groupBy(F.spark_partition_id()).count().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = swapped.collect()
    assert sorted(r.id for r in rows) == sorted(r._other.flow_count for r in rows) == list(range(500))

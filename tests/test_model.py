"""The risk forest: exact stratified split, weight law, hold-out report, learned signal,
importances, scoring rules, save and load, and refusal of one-class input."""

import math

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import model as mdl
from roadrisk.plans import modeling, risk


@pytest.fixture(scope="module")
def sf1(data_root):
    return f"{data_root}/sf0.1"


def test_split_takes_exact_quota_and_is_repeatable(spark, sf01):
    table = risk.compute_risk_windows(spark, sf01)
    a = modeling.split_windows(table)
    per = {r.risk_label: (r.n, r.t) for r in a.groupBy("risk_label").agg(
        F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert all(t == math.ceil(0.3 * n) for n, t in per.values())
    b = modeling.split_windows(table.repartition(7))
    key = modeling.WINDOW_KEYS
    diff = a.select(*key, "is_test").exceptAll(b.select(*key, "is_test")).count()
    assert diff == 0


def test_class_weights_law(spark, sf01):
    rows = modeling.class_weights(spark, sf01).collect()
    n = sum(r.n_train for r in rows)
    assert sum(r.weight * r.n_train for r in rows) == pytest.approx(n)


def test_class_weights_example(spark):
    # eight negative and two positive training rows, made up for the test
    split = spark.createDataFrame([(0, False)] * 8 + [(1, False)] * 2 + [(1, True)],
                                  "risk_label int, is_test boolean")
    got = {r.risk_label: r.weight for r in mdl.class_weights(split).collect()}
    assert got == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_forest_learns_the_signal(spark, sf1):
    report = {r.class_name: r for r in modeling.train_risk_model(spark, sf1).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    table = risk.compute_risk_windows(spark, sf1)
    n = {r.risk_label: r["count"] for r in table.groupBy("risk_label").count().collect()}
    assert report["0"].support == math.ceil(0.3 * n[0])
    assert report["1"].support == math.ceil(0.3 * n[1])
    assert report["1"].recall > 0.5 and report["accuracy"].precision > 0.7


def test_importances(spark, sf1):
    imp = modeling.feature_importances(spark, sf1).orderBy("position").collect()
    assert [r.position for r in imp] == list(range(1, 20))
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    top = max(imp, key=lambda r: r.importance).feature
    assert top.startswith(("speed", "occ"))
    ranks = modeling.top_feature_importances(spark, sf1).orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, 16))
    assert all(a.importance >= b.importance for a, b in zip(ranks, ranks[1:]))


def test_holdout_predictions(spark, sf1):
    rows = modeling.holdout_predictions(spark, sf1).collect()
    assert all(r.prediction == int(r.risk_prob > 0.5) for r in rows)
    pos = [r.risk_prob for r in rows if r.risk_label == 1]
    neg = [r.risk_prob for r in rows if r.risk_label == 0]
    assert sum(pos) / len(pos) > sum(neg) / len(neg)


def test_scores_and_classes(spark, sf1):
    rows = modeling.score_all_windows(spark, sf1).collect()
    assert all(0.0 <= r.risk_prob <= 1.0 for r in rows)
    for r in rows:
        p = r.risk_prob
        assert r.risk_class == ("High" if p >= 0.8 else "Medium" if p >= 0.4 else "Low")
    alerts = modeling.high_risk_alerts(spark, sf1).collect()
    assert len(alerts) == sum(r.risk_prob >= 0.8 for r in rows)


def test_save_and_load_roundtrip(spark, sf1, tmp_path):
    rows = modeling.model_save_load_roundtrip(spark, sf1).collect()
    assert rows and all(r.prob_before == r.prob_after and r.same_features for r in rows)
    with pytest.raises(Exception):
        mdl.load_model(str(tmp_path / "absent"))
    with pytest.raises(Exception):
        modeling.score_risk_requests(spark, sf1, model_path=str(tmp_path / "absent")).collect()


def test_one_class_input_is_rejected(spark):
    df = spark.createDataFrame([(0, 1.0)] * 5, "risk_label int, x double")
    with pytest.raises(ValueError):
        mdl.require_two_classes(df)


def test_large_labels_are_drawn_and_weighted_up(spark):
    split = spark.range(5000).selectExpr("id", "int(id % 10 = 0) as risk_label", "id % 5 = 1 as is_test")
    whole = mdl.weighted_training_rows(split, ["id"]).groupBy("risk_label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"))
    drawn = mdl.weighted_training_rows(split, ["id"], fit_rows=1000).groupBy("risk_label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"))
    assert {r.risk_label: r.n for r in whole.collect()} == {0: 3500, 1: 500}
    got = {r.risk_label: r for r in drawn.collect()}
    assert got[1].n == 500 and 850 < got[0].n < 1150
    assert got[0].w == pytest.approx(got[1].w, rel=0.15)


def test_weights_follow_from_the_labels(spark, sf01):
    table = risk.compute_risk_windows(spark, sf01)
    expected = mdl.class_weights(modeling.split_windows(table)).collect()
    assert sorted(mdl.class_weights_after_split(table).collect()) == sorted(expected)


def test_report_of_the_forest_trained_on_tracks(spark, sf1):
    report = {r.class_name: r for r in modeling.train_risk_model_from_tracks(spark, sf1).collect()}
    labels = {r.risk_label: r["count"] for r in risk.compute_track_risk_windows(
        spark, sf1).groupBy("risk_label").count().collect()}
    assert [report[str(k)].support for k in (0, 1)] == [math.ceil(0.3 * labels[k]) for k in (0, 1)]
    assert 0 <= report["accuracy"].precision <= 1


def test_training_rows_are_dealt_evenly(spark):
    windows = spark.range(60_000).selectExpr("id", "int(id % 10 = 0) as risk_label")
    split = mdl.stratified_split(windows, ["id"])
    train = mdl.weighted_training_rows(split, ["id"])
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 42_000 and len(sizes) == spark.sparkContext.defaultParallelism
    assert max(sizes) < 1.2 * min(sizes)
    few = mdl.weighted_training_rows(split.where("id < 1000"), ["id"])
    assert few.count() == split.where("id < 1000 and not is_test").count()

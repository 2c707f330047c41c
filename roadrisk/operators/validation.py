"""Can the forest be trusted: real probabilities, cameras it never saw, traffic it was not trained on."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.columns import MEDIUM_RISK
from roadrisk.operators.backtest import videos_by_start
from roadrisk.operators.model import LABEL, TEST_SHARE, fit_forest, ranked_within, score, weighted_training_rows

FOLDS = 5

QUANTILES = 200
"""Steps in which distributions are compared. Their distance is off by at most twice a step."""

DRIFT_SIGNALS = {"flow": "flow_count", "speed": "speed_mean_kmh", "occupancy": "occupancy_mean"}


def fit_or_constant(train: DataFrame, keys: list[str], features: list[str]):
    """A function that adds ``risk_prob``, by a forest fitted on ``train``. If its rows share one label, that
    is the probability. Without rows it fails."""
    labels = [r[0] for r in train.select(LABEL).distinct().head(2)]
    if not labels:
        raise ValueError("no windows to train on")
    if len(labels) == 1:
        return None, lambda df: df.withColumn("risk_prob", F.lit(float(labels[0])))
    model = fit_forest(weighted_training_rows(train.withColumn("is_test", F.lit(False)), keys), features)
    return model, lambda df: score(model, df)


def parts_by_start(table: DataFrame, videos: DataFrame, share: float = TEST_SHARE) -> DataFrame:
    """Add ``part``: ``test`` for the windows of the videos that began last, ``calibrate`` for those of the last
    ones before, ``train`` for the others. Each takes ``share`` of the videos left, rounded up."""
    ranked = videos_by_start(table, videos)
    others = F.col("_total") - F.ceil(F.col("_total") * F.lit(share))
    train = others - F.ceil(others * F.lit(share))
    part = F.when(F.col("_rank") >= others, "test").when(F.col("_rank") >= train, "calibrate").otherwise("train")
    return table.join(ranked.select("video_path", part.alias("part")), "video_path")


def fit_scale(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising map from ``risk_prob`` to the share of labels that fits best by squared error. Windows of equal
    probability are summed up before."""
    points = scored.groupBy("risk_prob").agg(F.avg(LABEL).alias("share"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="risk_prob", labelCol="share", weightCol="n",
                              predictionCol="calibrated_prob").fit(points)


def reliability(calibrated: DataFrame) -> DataFrame:
    """Per tenth of ``calibrated_prob``: windows, mean predicted risk and observed share of risky windows."""
    tenth = F.least(F.floor(F.col("calibrated_prob") * 10), F.lit(9)).cast("int")
    return calibrated.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("windows"), F.avg("calibrated_prob").alias("predicted"), F.avg(LABEL).alias("observed"))


def _warnings_at(dealt: DataFrame, fold: int, keys: list[str], features: list[str]) -> DataFrame:
    """Counts per camera of a fold, by a forest fitted on the other folds. They are stored, so the forest, which
    takes much of the driver's memory, goes when this returns."""
    _, add_risk = fit_or_constant(dealt.where(F.col("fold") != fold), keys, features)
    risky, warned = F.col(LABEL) == 1, F.col("risk_prob") >= MEDIUM_RISK
    return add_risk(dealt.where(F.col("fold") == fold)).groupBy("camera_id", "fold").agg(
        F.count("*").alias("windows"), F.count_if(risky).alias("risky_windows"),
        F.count_if(warned).alias("warnings"), F.count_if(warned & risky).alias("true_warnings")).checkpoint()


def unseen_cameras(table: DataFrame, keys: list[str], features: list[str], folds: int = FOLDS) -> DataFrame:
    """Warnings at each camera by a forest that was trained without its fold of cameras.

    Cameras are dealt to folds in turn. Per camera: windows, risky ones, warnings, true ones, and precision and
    recall, null where nothing can be divided. Fails with a single camera."""
    cameras = ranked_within(table.select("camera_id").distinct().withColumn("_all", F.lit(0)), "_all", ["camera_id"])
    dealt = table.join(cameras.select("camera_id", (F.col("_rank") % folds + 1).cast("int").alias("fold")),
                       "camera_id").checkpoint()
    counts = None
    for fold in sorted(r.fold for r in dealt.select("fold").distinct().collect()):
        some = _warnings_at(dealt, fold, keys, features)
        counts = some if counts is None else counts.union(some)
    if counts is None:
        raise ValueError("no windows to validate on")
    true = F.col("true_warnings").cast("double")
    return counts.select("*", F.try_divide(true, "warnings").alias("precision"),
                         F.try_divide(true, "risky_windows").alias("recall"))


def _distance(a: Column, b: Column) -> Column:
    """Largest difference between the shares of two distributions up to any value, from their quantiles."""
    def up_to(quantiles: Column, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x))
    return F.array_max(F.transform(F.array_union(a, b), lambda x: F.abs(up_to(a, x) - up_to(b, x)))) / (QUANTILES + 1)


def traffic_drift(split: DataFrame) -> DataFrame:
    """How far the traffic of each camera's test windows is from that of all training windows.

    ``split`` holds distinct windows with ``is_test``. Returns per camera and signal the number and mean of its
    values, the ``usual_mean`` and ``distance``, from 0 to 1. Missing values are left out. Distributions are
    summed up as quantiles where the rows are, so no camera's values meet in one task."""
    values = split.select("camera_id", "is_test", F.inline(F.array(*[
        F.struct(F.lit(signal).alias("signal"), F.col(column).cast("double").alias("value"))
        for signal, column in DRIFT_SIGNALS.items()])))
    steps = F.array(*[F.lit(k / QUANTILES) for k in range(QUANTILES + 1)])

    def summed(name: str) -> list[Column]:
        return [F.avg("value").alias(f"{name}_mean"), F.percentile_approx("value", steps, 10_000).alias(f"_{name}")]

    usual = values.where("not is_test").groupBy("signal").agg(*summed("usual"))
    seen = values.where("is_test").groupBy("camera_id", "signal").agg(
        F.count("value").alias("windows"), *summed("camera"))
    return seen.join(usual, "signal", "left").select(
        "camera_id", "signal", "windows", F.col("camera_mean").alias("mean_value"), "usual_mean",
        _distance(F.col("_camera"), F.col("_usual")).alias("distance"))

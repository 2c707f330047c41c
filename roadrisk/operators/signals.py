"""What the forest's features measure: flow, speed or occupancy.

The features of one signal are partly copies of each other and share out its importance, so questions
about a signal replace all of its features at once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.model import LABEL, SEED, model_features, ranked_within, score

PREFIXES = {"flow": "flow_", "speed": "speed_", "occupancy": "occ"}
"""Signals and how the names of their features begin."""


def features_of(signal: str, features: list[str]) -> list[str]:
    return [f for f in features if f.startswith(PREFIXES[signal])]


def _risk_with(model: PipelineModel, df: DataFrame, values: dict[str, Column], name: str) -> DataFrame:
    """Add the forest's probability, as ``name``, for rows whose features have other values. All else stays."""
    features = [values.get(f, F.col(f)).alias(f) for f in model_features(model)]
    other = score(model, df.select(F.struct(*df.columns).alias("_own"), *features))
    return other.select("_own.*", F.col("risk_prob").alias(name))


def explain(model: PipelineModel, scored: DataFrame, typical: dict[str, float]) -> DataFrame:
    """Add to scored windows by how much each signal raises their risk: ``flow_effect``, ``speed_effect`` and
    ``occupancy_effect``, the probability minus that with the signal's features at their ``typical`` values,
    and ``driver``, the signal with the largest effect if that is above 0."""
    for signal in PREFIXES:
        values = {f: F.lit(typical[f]) for f in features_of(signal, list(typical))}
        scored = _risk_with(model, scored, values, f"_{signal}")
    effects = {signal: F.col("risk_prob") - F.col(f"_{signal}") for signal in PREFIXES}
    largest = F.greatest(*effects.values())
    driver = F.coalesce(*[F.when((e > 0) & (e == largest), F.lit(signal)) for signal, e in effects.items()])
    return scored.withColumns({f"{signal}_effect": e for signal, e in effects.items()} | {"driver": driver})


def _quality(scored: DataFrame, probability: str) -> float:
    """Chance that a window labelled 1 has a higher probability than one labelled 0; equals count half."""
    return BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=LABEL, numBins=0).evaluate(
        scored.select(F.col(LABEL).cast("double"), probability))


def with_donors(windows: DataFrame, keys: list[str], features: list[str], seed: int = SEED) -> DataFrame:
    """Add ``_other``, the features of another window, which two seeded orders of the windows pick."""
    def ordered(draw: int) -> DataFrame:
        drawn = windows.withColumns({"_all": F.lit(0), "_u": F.xxhash64(F.lit(draw), *keys)})
        return ranked_within(drawn, "_all", ["_u", *keys]).drop("_all", "_u", "_total")

    donors = ordered(seed + 1).select("_rank", F.struct(*features).alias("_other"))
    # Scoring takes long for its few bytes, so tasks are not merged by size.
    tasks = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered(seed).join(donors, "_rank").repartition(tasks, "_rank")


def signal_importances(model: PipelineModel, windows: DataFrame, keys: list[str], features: list[str],
                       seed: int = SEED) -> DataFrame:
    """How much worse the forest tells labels apart when a signal's features come from another window.

    Two seeded orders of the windows say which window gets the features of which. Returns per signal
    ``features`` (their number), ``quality``, ``quality_without`` and ``importance``, the difference; null if
    ``windows`` hold a single label."""
    spark = windows.sparkSession
    counts = {s: len(features_of(s, features)) for s in PREFIXES}
    if windows.select(LABEL).distinct().count() < 2:
        rows = [(s, n, None, None, None) for s, n in counts.items()]
    else:
        mixed = score(model, with_donors(windows, keys, features, seed))
        for signal in PREFIXES:
            values = {f: F.col(f"_other.{f}") for f in features_of(signal, features)}
            mixed = _risk_with(model, mixed, values, f"_{signal}")
        mixed = mixed.select(LABEL, "risk_prob", *[f"_{s}" for s in PREFIXES]).checkpoint()
        quality = _quality(mixed, "risk_prob")
        without = {s: _quality(mixed, f"_{s}") for s in PREFIXES}
        rows = [(s, n, quality, without[s], quality - without[s]) for s, n in counts.items()]
    return spark.createDataFrame(
        rows, "signal string, features int, quality double, quality_without double, importance double")

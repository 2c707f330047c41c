"""The accident-risk random forest: feature selection, an exact stratified split,
balanced class weights, training, a hold-out report, importances and scoring.

Training uses MLlib, which grows all trees of the forest level by level over the
distributed rows; the driver only receives split statistics and the finished trees. The
split is exact per label (``ceil(share * n)`` test rows) without sending a label's rows to
one task: rows are range-partitioned by ``(label, hash)``, and each row's rank within its
label is its position inside its partition plus the row counts of the partitions before
it, which form a table of at most partitions x labels rows.

Known optimism, kept as in the original method: a label covers the window's own span and a
random split puts overlapping neighbouring windows in both training and test rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.functions import risk_class
from roadrisk.session import ensure_checkpoint_dir

LABEL = "risk_label"
SEED = 42
TEST_SHARE = 0.3
NUM_TREES = 200
MAX_DEPTH = 30
"""Deepest tree MLlib grows; trees stop earlier once their leaves are pure."""

FIT_ROWS = 200_000
"""About how many training rows of each label the forest is fitted on. The finished trees are held by
the driver and sent to every task, so their size must not grow with the archive."""

DEAL_FROM = 20_000
"""Training rows from which on they are dealt out anew, evenly to all cores."""

NOT_FEATURES = {LABEL, "window_start_sec", "weight", "is_test", "_u"}
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)

_LOW_BITS = (1 << 33) - 1


def feature_columns(df: DataFrame) -> list[str]:
    """The numeric (and boolean) columns in table order, except the label, the window
    start, the series keys and helper columns."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in NOT_FEATURES
            and f.name not in SERIES]


def ranked_within(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``_rank``, each row's place from 0 within its ``group`` by ``order``, and ``_total``, the
    rows of the group. The sorted rows are checkpointed to the shared folder so every later
    pass sees the same partitions."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_pos"), 33)
    counts = ranked.groupBy(pid.alias("_pid"), F.col(group)).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    smaller = Window.partitionBy("_pid").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", group,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_skip"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    rank = F.col("_before") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) - F.col("_skip")
    return (ranked.withColumn("_pid", pid).join(offsets, ["_pid", group])
            .withColumn("_rank", rank).drop("_pid", "_before", "_skip", "_pos"))


def stratified_split(df: DataFrame, keys: list[str], label: str = LABEL,
                     test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``is_test``: for each label value with ``n`` rows, exactly ``ceil(test_share *
    n)`` rows, chosen by a seeded hash of the row keys, so reruns give the same split."""
    drawn = df.withColumn("_u", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    quota = F.ceil(F.col("_total") * F.lit(test_share))
    return (ranked_within(drawn, label, ["_u", *keys])
            .withColumn("is_test", F.col("_rank") < quota).drop("_rank", "_total", "_u"))


def class_weights(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights from the training rows, one row per label."""
    train = split.where(~F.col("is_test"))
    return balanced_weights(train.groupBy(label).agg(F.count("*").alias("n_train")), label)


def class_weights_after_split(df: DataFrame, label: str = LABEL,
                              test_share: float = TEST_SHARE) -> DataFrame:
    """The weights that ``class_weights`` gives after ``stratified_split``, whose quotas are
    exact, from the labels alone."""
    n = F.count("*")
    per = df.groupBy(label).agg((n - F.ceil(n * F.lit(test_share))).alias("n_train"))
    return balanced_weights(per.where("n_train > 0"), label)


def balanced_weights(per: DataFrame, label: str = LABEL) -> DataFrame:
    """``n / (k * n_train)`` for ``k`` labels present, so every label carries the same total weight."""
    whole = Window.partitionBy()
    n = F.sum("n_train").over(whole)
    k = F.count("*").over(whole)
    return per.select(label, "n_train",
                      (n.cast("double") / (k * F.col("n_train"))).alias("weight"))


def weighted_training_rows(split: DataFrame, keys: list[str], label: str = LABEL,
                           fit_rows: int = FIT_ROWS, seed: int = SEED) -> DataFrame:
    """Training rows with their balanced class weight. Of a label with more than ``fit_rows`` rows
    about that many are drawn, by a seeded hash of the row keys, and stand for the others in
    their weight. The weights have one row per label, so sending them to every task is safe."""
    share = F.least(F.lit(1.0), F.lit(float(fit_rows)) / F.col("n_train"))
    weights = class_weights(split, label).select(
        label, (F.col("weight") / share).alias("weight"), share.alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), *[F.col(k) for k in keys]), F.lit(1 << 30)) / (1 << 30)
    drawn = (split.where(~F.col("is_test")).join(F.broadcast(weights), label)
             .where(draw < F.col("_share")).drop("_share"))
    return dealt_evenly(drawn, keys)


def dealt_evenly(train: DataFrame, keys: list[str], deal_from: int = DEAL_FROM) -> DataFrame:
    """The same rows, in as many equal parts as there are cores. A split leaves its rows sorted, with the
    training rows in some of the parts only, and a forest passes over them once per level. Rows are sorted within
    their part, as the forest draws by place. Few rows stay where they are."""
    if train.count() < deal_from:
        return train
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(cores, *keys).sortWithinPartitions(*keys)


def require_two_classes(split: DataFrame, label: str = LABEL) -> None:
    """Fail when a label has no rows: a one-class forest has no probability of risk."""
    present = split.select(label).distinct().limit(3).count()
    if present < 2:
        raise ValueError(f"{label} has fewer than two classes; cannot train a risk model")


def fit_forest(train: DataFrame, features: list[str], label: str = LABEL,
               num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
               seed: int = SEED) -> PipelineModel:
    """Fit the feature assembler and a weighted random forest (Gini, bootstrap, square
    root of the features per split)."""
    assembler = VectorAssembler(inputCols=features, outputCol="features",
                                handleInvalid="keep")
    train = train.withColumn(label, binary_label(label))
    forest = RandomForestClassifier(
        labelCol=label, featuresCol="features", weightCol="weight", numTrees=num_trees,
        maxDepth=max_depth, featureSubsetStrategy="sqrt", impurity="gini",
        bootstrap=True, seed=seed, maxBins=64, maxMemoryInMB=1024, cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest]).fit(train)


def binary_label(label: str = LABEL):
    """The label as a double tagged as a two-valued nominal attribute, so the forest always
    has both classes even when the training rows hold only one of them."""
    meta = {"ml_attr": {"type": "nominal", "name": label, "vals": ["0", "1"]}}
    return F.col(label).cast("double").alias(label, metadata=meta)


def model_features(model: PipelineModel) -> list[str]:
    """Feature names the model expects, in order, from its assembler stage."""
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk_prob`` (probability of label 1, in [0, 1]), ``prediction`` (1 exactly
    when ``risk_prob > 0.5``) and ``risk_class``."""
    scored = model.transform(df)
    prob = vector_to_array("probability").getItem(1)
    out = scored.withColumn("risk_prob", F.coalesce(F.nanvl(prob, F.lit(0.0)), F.lit(0.0)))
    out = out.drop("features", "rawPrediction", "probability", "prediction")
    return out.withColumns({
        "prediction": (F.col("risk_prob") > 0.5).cast("int"),
        "risk_class": risk_class("risk_prob"),
    })


def classification_report(pred: DataFrame, label: str = LABEL) -> DataFrame:
    """Precision, recall, F1 and support per class ("0", "1"), then ``accuracy``,
    ``macro avg`` and ``weighted avg`` rows; 0 where a ratio is undefined. Computed as one
    global aggregate of the confusion counts."""
    y, p = F.col(label), F.col("prediction")
    c = pred.agg(
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
    ).na.fill(0)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b)), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, F.when(pr + rc != 0, pr + rc)), F.lit(0.0))

    tp, tn, fp, fn = F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")
    m = c.select(
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tp + tn, tp + tn + fp + fn).alias("acc"), (tp + tn + fp + fn).alias("n"),
    ).withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})

    def weighted(a, b):
        return F.coalesce(F.try_divide(a * F.col("s0") + b * F.col("s1"),
                                       F.when(F.col("n") != 0, F.col("n").cast("double"))),
                          F.lit(0.0))

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("class_name"), pr.alias("precision"),
                        rc.alias("recall"), f.alias("f1"), sup.alias("support"))

    col = F.col
    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", col("acc"), col("acc"), col("acc"), col("n")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("n")),
        row("weighted avg", weighted(col("p0"), col("p1")), weighted(col("r0"), col("r1")),
            weighted(col("f0"), col("f1")), col("n")),
    )
    return m.select(F.inline(rows)).select(
        "class_name", "precision", "recall", "f1", F.col("support").cast("long"))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature: ``position`` (1-based, training order), ``feature`` and
    ``importance`` (impurity decrease share; the values sum to 1). Built from the model's
    metadata, which holds one number per feature."""
    names = model_features(model)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, n, float(v)) for i, (n, v) in enumerate(zip(names, imp))]
    schema = "position int, feature string, importance double"
    return spark.createDataFrame(rows, schema)


def top_importances(importances: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most important features, ties by training position; ``rank`` 1..k."""
    order = Window.orderBy(F.desc("importance"), F.asc("position"))
    return (importances.orderBy(F.desc("importance"), F.asc("position")).limit(k)
            .select(F.row_number().over(order).cast("int").alias("rank"), "feature",
                    "importance"))


def load_model(path: str) -> PipelineModel:
    """Load a saved model; fails when nothing is stored at ``path``."""
    return PipelineModel.load(path)

"""Jobs that train, store, load and apply the accident-risk forest.

``train_risk_model`` fits the forest on the labelled windows and saves it, with its
feature list (the assembler stage), below the dataset's job folder, in a folder named by a
fingerprint of the input files; a marker written last says the model is complete. Scoring
jobs load the saved model from storage, training it first when the current inputs have no
complete model yet.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.functions import risk_class
from roadrisk.functions.columns import MEDIUM_RISK
from roadrisk.operators import backtest, reports, signals, validation
from roadrisk.operators import features as feat
from roadrisk.operators import model as mdl
from roadrisk.operators import selection as sel
from roadrisk.plans import indicators, risk, vision
from roadrisk.session import job_dir
from roadrisk.sources.tables import read_table, table_path

WINDOW_KEYS = [*SERIES, "window_start_sec"]


def split_windows(table: DataFrame) -> DataFrame:
    """The labelled windows with ``is_test`` (stratified 70/30, seed 42)."""
    return mdl.stratified_split(table, WINDOW_KEYS)


def fit_and_report(spark: SparkSession, table: DataFrame, model_dir: str,
                   num_trees: int = mdl.NUM_TREES):
    """Split, weight, fit, save the model and its importances, and report hold-out quality.
    Returns ``(report, model, split)``."""
    sel.require_columns(table, mdl.LABEL, *WINDOW_KEYS)
    split = split_windows(table)
    mdl.require_two_classes(split)
    features = mdl.feature_columns(table)
    model = mdl.fit_forest(mdl.weighted_training_rows(split, WINDOW_KEYS), features, num_trees=num_trees)
    model.write().overwrite().save(f"{model_dir}/model")
    saved = f"{model_dir}/model"
    _LOADED[(spark.sparkContext.applicationId, saved, _saved_at(spark, saved))] = model
    mdl.feature_importances(spark, model).coalesce(1).write.mode("overwrite").parquet(
        f"{model_dir}/importances")
    # The split leaves its test rows in few parts, and scoring takes long for their few bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    test = mdl.score(model, split.where("is_test").repartition(tasks, *WINDOW_KEYS))
    report = mdl.classification_report(test)
    return report, model, split


_LOADED: dict[tuple[str, str, int], PipelineModel] = {}


def _saved_at(spark: SparkSession, path: str) -> int:
    meta, fs = _marker(spark, f"{path}/metadata")
    if not fs.exists(meta):
        raise FileNotFoundError(f"no saved model at {path}")
    return int(fs.getFileStatus(meta).getModificationTime())


def load_saved_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model, failing when nothing is stored at ``path``. A model is loaded
    once per process: rebuilding a 200-tree forest's wrappers costs seconds, so later jobs
    reuse it for as long as the stored copy is unchanged (same save time) and the Spark
    application is the same."""
    key = (spark.sparkContext.applicationId, path, _saved_at(spark, path))
    if key not in _LOADED:
        _LOADED[key] = mdl.load_model(path)
    return _LOADED[key]


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the sizes and modification times of the input files, read through the
    cluster's file system (no Spark job)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        st = fs.getFileStatus(path)
        parts.append(f"{p}:{fs.getContentSummary(path).getLength()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def _marker(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _model_dir(spark: SparkSession, data_dir: str, source: str) -> str:
    """Folder of the model trained on the current inputs: one folder per input
    fingerprint, so a model never answers for inputs it was not trained on."""
    fp = _fingerprint(spark, _inputs(data_dir, source))
    return job_dir(spark, data_dir, "models", source, fp)


def _inputs(data_dir: str, source: str) -> list[str]:
    names = ["window_indicators", "accidents"] if source == "windows" else [
        "tracks", "cameras", "accidents"]
    return [table_path(data_dir, n) for n in names]


def _train(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    table = (risk.compute_risk_windows(spark, data_dir) if source == "windows"
             else risk.tracks_to_risk_windows(spark, data_dir))
    mdir = _model_dir(spark, data_dir, source)
    report, _, split = fit_and_report(spark, table, mdir)
    split.select(*WINDOW_KEYS, mdl.LABEL, "is_test").write.mode("overwrite").parquet(
        f"{mdir}/split")
    report.coalesce(1).write.mode("overwrite").parquet(f"{mdir}/report")
    path, fs = _marker(spark, f"{mdir}/_TRAINED")
    fs.create(path, True).close()
    return spark.read.parquet(f"{mdir}/report")


def model_dir(spark: SparkSession, data_dir: str, source: str = "windows") -> str:
    """Folder of the dataset's trained model (``windows``: exported indicators, ``tracks``:
    indicators built from raw tracks), training it first if it is missing or stale."""
    mdir = _model_dir(spark, data_dir, source)
    path, fs = _marker(spark, f"{mdir}/_TRAINED")
    if not fs.exists(path):
        _train(spark, data_dir, source)
    return mdir


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk forest on the exported windows, save it with its feature list and
    importances, and return the hold-out classification report."""
    return _train(spark, data_dir, "windows")


def train_risk_model_from_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the forest on windows built from raw tracks."""
    return _train(spark, data_dir, "tracks")


def saved_model(spark: SparkSession, data_dir: str, source: str = "windows"):
    return load_saved_model(spark, f"{model_dir(spark, data_dir, source)}/model")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled window with ``is_test``."""
    return split_windows(risk.compute_risk_windows(spark, data_dir)).select(
        *WINDOW_KEYS, mdl.LABEL, "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return mdl.class_weights_after_split(risk.compute_risk_windows(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 19 features in the trained forest."""
    return spark.read.parquet(f"{model_dir(spark, data_dir)}/importances").select(
        "position", "feature", "importance")


def top_feature_importances(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The fifteen most important features."""
    return mdl.top_importances(feature_importances(spark, data_dir), k)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label and probability of every held-out window."""
    mdir = model_dir(spark, data_dir)
    model = load_saved_model(spark, f"{mdir}/model")
    split = spark.read.parquet(f"{mdir}/split").where("is_test").select(*WINDOW_KEYS)
    table = risk.compute_risk_windows(spark, data_dir).join(split, WINDOW_KEYS, "left_semi")
    return mdl.score(model, table).select(*WINDOW_KEYS, mdl.LABEL, "prediction", "risk_prob")


def score_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk probability and class of every window."""
    model = saved_model(spark, data_dir)
    scored = mdl.score(model, risk.compute_risk_windows(spark, data_dir))
    return scored.select(*WINDOW_KEYS, mdl.LABEL, "risk_prob", "risk_class")


def high_risk_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Windows rated High (probability at least 0.8), for patrols to act on."""
    model = saved_model(spark, data_dir)
    scored = mdl.score(model, risk.compute_risk_windows(spark, data_dir))
    alerts = sel.with_clock(scored.where(F.col("risk_prob") >= threshold))
    return alerts.select(*WINDOW_KEYS, "clock", "flow_t", "speed_t", "occ_t", "risk_prob")


def _latest_scored(model, table: DataFrame) -> DataFrame:
    sel.require_columns(table, "window_start_sec")
    latest = sel.with_clock(sel.latest_window(table))
    scored = sel.assessment_signals(mdl.score(model, latest))
    return scored.select(*WINDOW_KEYS, "clock", "flow_t", "speed_t", "occ_t", "risk_prob",
                         "risk_class")


def latest_risk_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each video's latest window: the live view of the warning system. The
    window is picked before scoring, so only one row per video is scored."""
    return _latest_scored(saved_model(spark, data_dir), risk.compute_risk_windows(spark, data_dir))


def tracks_to_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw tracks to the risk of every video's latest window, with the forest trained
    on track-built windows."""
    model = saved_model(spark, data_dir, "tracks")
    return _latest_scored(model, risk.compute_track_risk_windows(spark, data_dir))


def score_risk_requests(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """For each request, the nearest window to its target (the latest when there is none),
    scored with the saved model. Fails when ``model_path`` holds no model."""
    path = model_path or f"{model_dir(spark, data_dir)}/model"
    model = load_saved_model(spark, path)
    req = read_table(spark, data_dir, "risk_requests").select(*SERIES, "request_id",
                                                              "target_sec")
    table = risk.compute_risk_windows(spark, data_dir)
    sel.require_columns(table, "window_start_sec")
    picked = sel.nearest_window(req, table)
    scored = sel.assessment_signals(mdl.score(model, sel.with_clock(picked)))
    return scored.select("request_id", *WINDOW_KEYS, "clock", "flow_t", "speed_t", "occ_t",
                         "risk_prob", "risk_class")


def risk_class_mix_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each camera's scored windows split between Low, Medium and High."""
    scored = score_all_windows(spark, data_dir)
    per = scored.groupBy("camera_id", "risk_class").agg(
        F.count("*").alias("windows"), F.avg("risk_prob").alias("mean_prob"))
    total = F.sum("windows").over(Window.partitionBy("camera_id"))
    return per.select("camera_id", "risk_class", "windows",
                      (F.col("windows") / total).alias("share"), "mean_prob")


def risk_trend_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's risk from day to day, and the hours at which High ratings fall."""
    return reports.risk_trend(score_all_windows(spark, data_dir), read_table(spark, data_dir, "videos"))


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the model in memory and from the model loaded back in a fresh session
    are identical, as are the feature lists."""
    mdir = model_dir(spark, data_dir)
    table = risk.compute_risk_windows(spark, data_dir)
    in_memory = load_saved_model(spark, f"{mdir}/model")
    path = f"{mdir}/roundtrip"
    in_memory.write().overwrite().save(path)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    same = mdl.model_features(loaded) == mdl.model_features(in_memory)
    before = (mdl.score(in_memory, table).withColumnRenamed("risk_prob", "prob_before")
              .drop("prediction", "risk_class"))
    return mdl.score(loaded, before).select(
        *WINDOW_KEYS, "prob_before", F.col("risk_prob").alias("prob_after"), F.lit(same).alias("same_features"))


def detections_to_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """From stored detector boxes to the risk of every video's latest window, by the forest trained
    on the exported windows. The linked tracks are stored first, as several steps read them."""
    tracks = vision.detections_to_tracks(
        spark, data_dir, job_dir(spark, data_dir, "latest_risk_from_detections"))
    series = indicators.window_indicators(tracks, read_table(spark, data_dir, "cameras"))
    table = feat.risk_windows(series, read_table(spark, data_dir, "accidents"))
    return _latest_scored(saved_model(spark, data_dir), table)


def backtest_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier videos, warn on later ones, and report per warning level how many accidents
    were warned of in time and how many warnings were false."""
    table = risk.compute_risk_windows(spark, data_dir)
    features = mdl.feature_columns(table)
    split = backtest.split_by_start(table, read_table(spark, data_dir, "videos")).checkpoint()
    test = split.where("is_test")
    labels = split.where("not is_test").select(mdl.LABEL).distinct().head(2)
    if len(labels) == 2:
        model = mdl.fit_forest(mdl.weighted_training_rows(split, WINDOW_KEYS), features)
        scored = mdl.score(model, test)
    else:
        scored = test.withColumn("risk_prob", F.lit(float(labels[0][0]) if labels else 0.0))
    return backtest.warning_report(scored, read_table(spark, data_dir, "accidents"),
                                   read_table(spark, data_dir, "cameras"))


def calibrate_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the forest's scores into accident probabilities. The forest is fitted on the earliest videos, the
    scale on later ones, and the latest are for testing. Saves both below ``out_dir`` and, as ``reliability``,
    predicted and observed risk on the test windows. Returns all windows that were not trained on."""
    out = out_dir or job_dir(spark, data_dir, "calibrated_risk")
    table = risk.compute_risk_windows(spark, data_dir)
    split = validation.parts_by_start(table, read_table(spark, data_dir, "videos")).checkpoint()
    model, add_risk = validation.fit_or_constant(
        split.where("part = 'train'"), WINDOW_KEYS, mdl.feature_columns(table))
    scored = add_risk(split.where("part <> 'train'")).select(
        *WINDOW_KEYS, "part", mdl.LABEL, "risk_prob").checkpoint()
    if scored.where("part = 'calibrate'").isEmpty():
        raise ValueError("no windows to calibrate on")
    scale = validation.fit_scale(scored.where("part = 'calibrate'"))
    scale.write().overwrite().save(f"{out}/scale")
    if model:
        model.write().overwrite().save(f"{out}/model")
    calibrated = scale.transform(scored).withColumn("risk_class", risk_class("calibrated_prob"))
    validation.reliability(calibrated.where("part = 'test'")).write.mode("overwrite").parquet(f"{out}/reliability")
    return calibrated.select(*WINDOW_KEYS, "part", mdl.LABEL, "risk_prob", "calibrated_prob", "risk_class")


def new_camera_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forest warns at cameras that it has never seen."""
    table = risk.compute_risk_windows(spark, data_dir)
    mdl.ensure_checkpoint_dir(spark)
    return validation.unseen_cameras(table, WINDOW_KEYS, mdl.feature_columns(table))


def traffic_drift_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each camera's later traffic is from the earlier traffic that forests are trained on."""
    return validation.traffic_drift(backtest.split_by_start(
        risk.windows(spark, data_dir), read_table(spark, data_dir, "videos")))


def explain_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether flow, speed or occupancy raises the risk of each window rated Medium or High. Windows labelled 0
    say what is typical."""
    model, table = saved_model(spark, data_dir), risk.compute_risk_windows(spark, data_dir)
    features = mdl.model_features(model)
    typical = table.where(F.col(mdl.LABEL) == 0).agg(*[F.avg(f).alias(f) for f in features]).head().asDict()
    warned = mdl.score(model, table).where(F.col("risk_prob") >= MEDIUM_RISK)
    return signals.explain(model, warned, typical).select(
        *WINDOW_KEYS, "risk_prob", "risk_class", "flow_effect", "speed_effect", "occupancy_effect", "driver")


def signal_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the forest relies on flow, speed and occupancy as a whole, on its test windows."""
    mdir = model_dir(spark, data_dir)
    model = load_saved_model(spark, f"{mdir}/model")
    tested = spark.read.parquet(f"{mdir}/split").where("is_test").select(*WINDOW_KEYS)
    table = risk.compute_risk_windows(spark, data_dir).join(tested, WINDOW_KEYS, "left_semi")
    return signals.signal_importances(model, table, WINDOW_KEYS, mdl.model_features(model))

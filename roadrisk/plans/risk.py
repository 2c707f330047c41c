"""Jobs over window indicators and the accident log: labels, features and reports."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.operators import changes
from roadrisk.operators import features as feat
from roadrisk.operators import labels as lab
from roadrisk.operators import reports as rep
from roadrisk.operators import selection as sel
from roadrisk.operators.model import feature_columns
from roadrisk.plans import indicators as ind
from roadrisk.session import job_dir
from roadrisk.sources.schemas import RISK_WINDOWS_SCHEMA, WINDOW_INDICATORS
from roadrisk.sources.tables import (current_table, parse_site_files, read_csv, read_table,
                                     replace_table, write_csv)

HORIZONS = (300, 600, 900)
"""Warning horizons, in seconds, compared by the multi-horizon labels."""


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported window indicators, exact repeated rows counted once."""
    return feat.distinct_windows(read_table(spark, data_dir, "window_indicators"))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents")


def label_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window with ``risk_label`` (an accident within five minutes of its start) and
    the number of distinct accidents that match."""
    out = lab.label_windows(windows(spark, data_dir), accidents(spark, data_dir))
    return out.select(*SERIES, "window_start_sec", F.col("label_300").alias("risk_label"),
                      F.col("n_accidents_300").alias("n_accidents"))


def risk_labels_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for 5, 10 and 15 minute horizons and the time to the next accident."""
    out = lab.label_windows(windows(spark, data_dir), accidents(spark, data_dir),
                            HORIZONS, with_next=True)
    return out.select(*SERIES, "window_start_sec", *[f"label_{h}" for h in HORIZONS],
                      "next_accident_sec")


def compute_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table of the exported windows, not yet stored."""
    return feat.risk_windows(read_table(spark, data_dir, "window_indicators"),
                             accidents(spark, data_dir))


def timeseries_to_risk_windows(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Label the exported windows, add rolling three-window features and store the table
    partitioned by camera and video. Returns the stored table."""
    out = out_dir or job_dir(spark, data_dir, "risk_windows")
    replace_table(compute_risk_windows(spark, data_dir), out, per_video=True)
    return current_table(spark, out, RISK_WINDOWS_SCHEMA, per_video=True)


def compute_track_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table of windows built from raw tracks, not stored."""
    return feat.risk_windows(ind.compute_timeseries(spark, data_dir), accidents(spark, data_dir))


def tracks_to_risk_windows(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """From raw tracks and the accident log: store the window indicators, then the labelled
    feature table, and report rejected cameras. Returns the stored feature table."""
    out = out_dir or job_dir(spark, data_dir, "tracks_risk")
    ts = ind.tracks_to_timeseries(spark, data_dir, f"{out}/timeseries")
    table = feat.risk_windows(ts, accidents(spark, data_dir))
    replace_table(table, f"{out}/risk_windows", per_video=True)
    return current_table(spark, f"{out}/risk_windows", RISK_WINDOWS_SCHEMA, per_video=True)


def site_files_to_risk_windows(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Bring over sites that keep CSV files of one camera each: the labelled feature table of
    their time series and accident files, stored by camera and video. Files that lack a column
    are listed under ``rejected`` with its name. Returns the stored table with each row's file."""
    out = out_dir or job_dir(spark, data_dir, "site_files")
    parsed = parse_site_files(read_table(spark, data_dir, "site_files"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")
    parsed.where("missing is not null").select("file_path", "kind", "missing").write.mode(
        "overwrite").parquet(f"{out}/rejected")
    usable = parsed.where("missing is null")
    series = usable.where("kind = 'timeseries'")
    events = usable.where("kind = 'accidents'").withColumn(
        "accident_id", F.xxhash64("file_path", "accident_time_sec"))
    table = feat.risk_windows(
        series.select(*[F.col(f.name).cast(f.dataType) for f in WINDOW_INDICATORS.fields]), events)
    files = series.select("file_path", *SERIES).distinct()
    replace_table(table.join(files, [*SERIES]), f"{out}/risk_windows", per_video=True)
    schema = T.StructType([T.StructField("file_path", T.StringType()), *RISK_WINDOWS_SCHEMA.fields])
    return current_table(spark, f"{out}/risk_windows", schema, per_video=True)


def rolling_features_custom_frame(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Rolling flow, speed and occupancy features over the last ``n`` windows."""
    return feat.custom_rolling_features(read_table(spark, data_dir, "window_indicators"), n)


def sharp_change_windows(spark: SparkSession, data_dir: str, speed_kmh: float = 20.0,
                         flow: float = 5.0) -> DataFrame:
    """Windows whose speed or flow changed sharply from the previous window."""
    return feat.sharp_changes(compute_risk_windows(spark, data_dir), speed_kmh, flow)


def lasting_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When traffic of a video became slower or faster for good, not just for one window."""
    return changes.lasting_speed_changes(windows(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, feature count and names, and positive rows of the training table."""
    table = compute_risk_windows(spark, data_dir)
    names = feature_columns(table)
    return table.agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("risk_label").cast("long")).alias("n_positive"),
    ).select(
        "n_rows", F.lit(len(names)).cast("int").alias("n_features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of the 19 features, NULL when a
    column is constant. MLlib computes the matrix in one distributed pass (a tree
    aggregate of the Gram matrix); only the 19 x 19 result reaches the driver."""
    table = compute_risk_windows(spark, data_dir)
    names = feature_columns(table)
    vec = VectorAssembler(inputCols=names, outputCol="_v").transform(table).select("_v")
    matrix = Correlation.corr(vec, "_v", "pearson").head()[0].toArray()
    # MLlib gives 1 for a column with itself even where it is constant.
    spread = table.agg(*[(F.min(n) < F.max(n)).alias(n) for n in names]).head()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            v = float(matrix[i, j]) if spread[i] and spread[j] else math.nan
            rows.append((a, b, None if math.isnan(v) else v))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, pearson double")


def latest_window_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's latest exported window with its canonical signals and clock text."""
    w = feat.canonical_signals(windows(spark, data_dir))
    latest = sel.with_clock(sel.latest_window(w))
    return latest.select(*SERIES, "window_start_sec", "clock", "flow_t", "speed_t", "occ_t")


def nearest_window_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each risk request, the video's window whose start is nearest the target."""
    keys = read_table(spark, data_dir, "window_indicators").select(
        *SERIES, "window_start_sec").distinct()
    req = read_table(spark, data_dir, "risk_requests").select(*SERIES, "request_id",
                                                              "target_sec")
    picked = sel.with_clock(sel.nearest_window(req, keys))
    return picked.select("request_id", *SERIES, "target_sec", "window_start_sec",
                         "distance_sec", "clock")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive slow windows per video."""
    return rep.congestion_episodes(windows(spark, data_dir))


def accident_precursor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic in the five minutes before each accident against the video's overall."""
    return rep.accident_precursor_profile(windows(spark, data_dir), accidents(spark, data_dir))


def label_coverage_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, accidents and risky windows per video."""
    return rep.label_coverage(windows(spark, data_dir), accidents(spark, data_dir))


def camera_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and accidents per camera over all its exported windows."""
    return rep.camera_traffic_summary(windows(spark, data_dir), accidents(spark, data_dir))


def hourly_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per camera by wall-clock hour of day."""
    return rep.hourly_flow_profile(windows(spark, data_dir), read_table(spark, data_dir, "videos"))


def speed_flow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and occupancy of each camera by flow, to set congestion thresholds by site."""
    return rep.speed_flow_curve(read_table(spark, data_dir, "window_indicators").distinct())


def accident_rate_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per hour of recorded video, per camera."""
    return rep.accident_rate_by_camera(accidents(spark, data_dir),
                                       read_table(spark, data_dir, "videos"))


def unmatched_accidents(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Accident reports that label no window (exported or computed from tracks), with the
    reason; the quarantined rows are stored apart from the log."""
    out = out_dir or job_dir(spark, data_dir, "unmatched_accidents")
    reports = accidents(spark, data_dir)
    tracks = read_table(spark, data_dir, "tracks").join(
        reports.select(*SERIES).distinct(), list(SERIES), "left_semi")
    built = ind.window_indicators(tracks, read_table(spark, data_dir, "cameras"))
    keys = windows(spark, data_dir).select(*SERIES, "window_start_sec").unionByName(
        built.select(*SERIES, "window_start_sec"))
    result = rep.unmatched_accidents(keys, reports)
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("accident_id", *SERIES, "accident_time_sec", "reason")


def risk_windows_csv_roundtrip(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Export the labelled feature table as headered CSV, the hand-off format between the
    stages of the original method, and read it back with the explicit schema. The rows read
    back equal the table exactly (doubles are written with full precision)."""
    out = out_dir or job_dir(spark, data_dir, "risk_windows_csv")
    write_csv(compute_risk_windows(spark, data_dir), out)
    return read_csv(spark, out, RISK_WINDOWS_SCHEMA)


def risk_windows_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first five rows of the labelled feature table in series and time order, the
    quick look taken after building it."""
    return sel.preview(compute_risk_windows(spark, data_dir), rows)

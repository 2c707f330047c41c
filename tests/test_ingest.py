"""Ingestion: what is stored, what is quarantined, and how the stored tables are laid out."""

import os

from pyspark.sql import functions as F

from roadrisk.plans import indicators, quality, risk
from roadrisk.sources import ingest, tables
from roadrisk.sources.schemas import TABLES, TRACKS


def test_tracks_stored_by_camera_and_quarantined(spark, odd_dir, out_dir):
    summary = quality.ingest_tracks(spark, odd_dir, out_dir).collect()
    stored = spark.read.parquet(f"{out_dir}/stored").drop("video_key")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert all(r.rows_read == r.rows_stored + r.rows_quarantined for r in summary)
    assert stored.count() == sum(r.rows_stored for r in summary)
    assert quarantine.count() == sum(r.rows_quarantined for r in summary)
    assert quarantine.where(F.col("width").isNotNull() & F.col("height").isNotNull()).count() == 0
    folders = [d for d in os.listdir(f"{out_dir}/stored") if d.startswith("camera_id=")]
    assert len(folders) == stored.select("camera_id").distinct().count()
    raw = spark.read.parquet(f"{odd_dir}/tracks.parquet")
    assert stored.count() + quarantine.count() == raw.count()


def test_detections_quarantine(spark, odd_dir, out_dir):
    summary = quality.ingest_detections(spark, odd_dir, out_dir).collect()
    assert all(r.rows_read == r.rows_stored + r.rows_quarantined for r in summary)
    bad = spark.read.parquet(f"{out_dir}/quarantine")
    ok = (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")) & \
        F.col("confidence").between(0, 1)
    assert bad.where(ok & (F.col("appearance").isNull() | (F.size("appearance") == 64))).count() == 0


def test_accident_log_quarantine(spark, odd_dir, out_dir):
    clean = quality.ingest_accident_log(spark, odd_dir, out_dir)
    assert clean.where("accident_time_sec is null or accident_time_sec < 0").count() == 0
    assert clean.groupBy("accident_id").count().where("count > 1").count() == 0
    sev = {r.severity for r in clean.select("severity").distinct().collect()}
    assert sev <= {None, "low", "medium", "high"}
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantined.where("accident_time_sec >= 0").count() == 0


def test_window_table_is_one_file_per_video(spark, sf01, out_dir):
    indicators.tracks_to_timeseries(spark, sf01, out_dir)
    root = f"{out_dir}/windows"
    for cam in os.listdir(root):
        if not cam.startswith("camera_id="):
            continue
        for video in os.listdir(f"{root}/{cam}"):
            files = [f for f in os.listdir(f"{root}/{cam}/{video}") if f.endswith(".parquet")]
            assert len(files) == 1, (cam, video, files)


def test_schema_of_stored_tracks(spark, sf01, out_dir):
    from roadrisk.plans import vision

    stored = vision.detections_to_tracks(spark, sf01, out_dir)
    assert stored.schema == TRACKS


def test_severity_loses_all_white_space_around_it(spark, out_dir):
    # Made-up reports.
    reports = spark.createDataFrame([(1, "\t High \n", 5.0), (2, None, 6.0)],
                                    "accident_id long, severity string, accident_time_sec double")
    got = {r.accident_id: r.severity for r in ingest.ingest_accident_log(reports, out_dir).collect()}
    assert got == {1: "high", 2: None}


# Made-up calibration texts.
FILES = {
    "one": ('{"roi": {"x_min": 1, "x_max": 2.5,\n "y_min": 0, "y_max": 9}, "note": {"a": [1]},\n'
            '"time_window_sec": 60.0}', [("given", (1.0, 2.5, 0.0, 9.0), 60)]),
    "lines": ('{"camera_id": "a", "time_window_sec": 30}\r\n\n{"roi": null, "camera_id": "b"}\n',
              [("a", None, 30), ("b", None, None)]),
    "half": ('{"camera_id": "a"}\n{"camera_id": ', None),
    "number": ("7", None),
}


def test_calibration_texts(spark, tmp_path):
    rows = [(name, "given", text) for name, (text, _) in FILES.items()]
    files = spark.createDataFrame(rows, "file_path string, camera_id string, content string")
    got = tables.parse_calibration(files).collect()
    assert {r.file_path for r in got if r.unreadable} == {"half", "number"}
    for name, (text, expected) in FILES.items():
        own = sorted((r.camera_id, r.roi and tuple(r.roi), r.time_window_sec)
                     for r in got if r.file_path == name and not r.unreadable)
        assert own == (expected or [])
        (tmp_path / f"{name}.json").write_text(text)
    assert tables.read_calibration_json(spark, str(tmp_path), "given").count() == 3


def test_stored_calibration_files(spark, sf01, out_dir):
    got = quality.ingest_calibration_files(spark, sf01, out_dir)
    count = spark.read.parquet(f"{sf01}/calibration_files.parquet").count()
    bad = spark.read.parquet(f"{out_dir}/unreadable").count()
    assert got.select("file_path").distinct().count() == count - bad > 0


# Made-up site files: columns in another order, CRLF, a quoted line break, a repeated line.
SITE_FILES = [
    ("a.csv", "cam", "v1", "timeseries", "occupancy_mean,window_start_sec,extra,flow_count,speed_mean_mps\r\n"
     "0.5,0,x,12,10\r\n0.5,0,x,12.0,10\r\n,600,\"a, \"\"b\"\"\nc\",,\r\n"),
    ("a_log.csv", "cam", "v1", "accidents", "description,accident_time_sec\n\"one,\ntwo\",200\n,\n"),
    ("b.csv", "cam", "v2", "timeseries", "window_start_sec,flow,occupancy_mean,speed_mean_kmh\n0,1,1,1\n"),
    ("b_log.csv", "cam", "v2", "accidents", ""),
    ("c.csv", "cam", "v3", "timeseries", "window_start_sec,flow_count,occupancy_mean,speed_mean_kmh\n0,1,1,36\n"),
]


def test_site_files_become_labelled_features(spark, tmp_path, out_dir):
    spark.createDataFrame(SITE_FILES, TABLES["site_files"]).write.parquet(f"{tmp_path}/site_files.parquet")
    got = risk.site_files_to_risk_windows(spark, str(tmp_path), out_dir).collect()
    assert sorted((r.file_path, r.window_start_sec, r.flow_count, r.speed_mean_mps, r.speed_mean_kmh,
                   r.risk_label) for r in got) == [
        ("a.csv", 0, 12, 10.0, 36.0, 1), ("a.csv", 600, 0, 0.0, 0.0, 0), ("c.csv", 0, 1, 10.0, 36.0, 0)]
    rejected = {r.file_path: r.missing for r in spark.read.parquet(f"{out_dir}/rejected").collect()}
    assert rejected == {"b.csv": "flow_count", "b_log.csv": "accident_time_sec"}

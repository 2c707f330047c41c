"""Session-level helpers: where jobs keep their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
"""The shared folder the cluster names for checkpoints; job outputs and state live below it."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session. Jobs that write
    tables or state without an explicit path put them below it."""
    path = spark.conf.get(SHARED_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; pass an explicit output path or set it on the session"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for one dataset's job outputs: ``<shared>/roadrisk/<dataset>/<parts>``.
    The dataset part is a short digest of the input folder, so two datasets never share
    state and a rerun over the same dataset resumes where the last one stopped."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha256(where.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "roadrisk", digest, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)

"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage of what follows: losing an executor costs a reread, not the
work that led to the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadrisk.session import shared_dir


class Staged:
    """A table written once and read any number of times."""

    def __init__(self, df: DataFrame):
        self._spark: SparkSession = df.sparkSession
        self._path = f"{shared_dir(self._spark)}/roadrisk-staged/{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the files of this table, once nothing reads them any more."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table and return that table. Its files stay for as long as the
    result may be read; they lie under ``roadrisk-staged`` in the shared folder."""
    return Staged(df).df

"""Stored tables that are kept up to date series by series.

Every run writes the rows it makes to a folder of its own. A small record per series then says
which run's rows count, and what they were made from. A run stopped half-way leaves rows that no
reader sees, and earlier states of the table can be read for as long as their folders exist.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk import SERIES
from roadrisk.session import delete_folder, path_exists
from roadrisk.sources.tables import VIDEO_KEY, with_video_key, write_by_camera


class SeriesTable:
    """A table below ``path`` whose rows belong to series, with the state that each was made from."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self._spark, self._schema = spark, schema
        self._table, self._log = f"{path}/rows", f"{path}/series"
        self._made: set[str] = set()

    def _records(self, as_of: int | None = None) -> DataFrame:
        """The last record of each series, by then if a time is given."""
        rows = self._spark.read.parquet(self._log)
        if as_of is not None:
            rows = rows.where(F.col("at") <= as_of)
        rest = [c for c in rows.columns if c not in SERIES]
        return rows.groupBy(*SERIES).agg(F.max_by(F.struct(*rest), "at").alias("_r")).select(*SERIES, "_r.*")

    def changed(self, now: DataFrame) -> DataFrame:
        """The rows of ``now`` whose state is not the one recorded. Series that were recorded and are
        gone come with a state of nulls."""
        if not path_exists(self._spark, self._log):
            return now
        state = [c for c in now.columns if c not in SERIES]
        then = self._records().select(*SERIES, *[F.col(c).alias(f"_{c}") for c in state])
        same = F.lit(True)
        for c in state:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        return now.join(then, list(SERIES), "full").where(~same).select(*now.columns)

    def replace(self, series: DataFrame, rows: DataFrame, commit: bool = True) -> int:
        """Make ``rows`` the whole content of the given series, whose state ``series`` holds. Returns the
        time from which they count. Without ``commit`` they are written but never count."""
        run = uuid.uuid4().hex
        write_by_camera(rows, f"{self._table}/run={run}", per_video=True)
        self._made.add(run)
        at = time.time_ns()
        if commit:
            series.select("*", F.lit(run).alias("run"), F.lit(at).alias("at")).coalesce(1).write.mode(
                "append").parquet(self._log)
        return at

    def read(self, as_of: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood at a time that ``replace`` gave."""
        if not path_exists(self._spark, self._log):
            return self._spark.createDataFrame([], self._schema)
        fields = [*self._schema.fields, T.StructField("run", T.StringType()), T.StructField(VIDEO_KEY, T.LongType())]
        valid = with_video_key(self._records(as_of)).select("camera_id", VIDEO_KEY, "run")
        return (self._spark.read.schema(T.StructType(fields)).parquet(self._table)
                .join(valid, ["run", "camera_id", VIDEO_KEY], "left_semi").select(*self._schema.fieldNames()))

    def forget(self, before: int) -> None:
        """Delete the folders that no state of the table since ``before`` uses. Only folders that this
        object wrote are deleted; those of other programs stay until they are removed by hand."""
        rows = self._spark.read.parquet(self._log)
        used = self._records(before).select("run").union(rows.where(F.col("at") > before).select("run"))
        kept = {r.run for r in used.distinct().collect()}  # one value per run, not per series
        for run in self._made - kept:
            delete_folder(self._spark, f"{self._table}/run={run}")
            self._made.discard(run)

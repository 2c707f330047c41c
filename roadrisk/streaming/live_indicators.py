"""Live window indicators from a stream of track rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from roadrisk.plans.indicators import TIMESERIES_COLUMNS
from roadrisk.session import job_dir, path_exists
from roadrisk.sources.schemas import TIMESERIES
from roadrisk.streaming.common import (FILES_PER_BATCH, LATENESS_SEC, emit_closed, replace_series, series_windows,
                                       take_batch, track_stream)

STORED = T.StructType(TIMESERIES.fields + [T.StructField("closed", T.BooleanType()),
                                           T.StructField("video_key", T.LongType())])
KEYS = ["camera_id", "video_path", "window_start_sec"]


def stream_window_indicators(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None, lateness_sec: float = LATENESS_SEC,
                             files_per_batch: int = FILES_PER_BATCH,
                             ended: bool = False) -> DataFrame:
    """Run the stream until the available track files are consumed (``availableNow``),
    keeping per-series window indicators current in the stored table, where each row carries
    ``closed``; each window is appended to the ``emitted`` log once, when it first closes: when
    rows more than ``lateness_sec`` after its end have arrived. Windows still open then wait
    for the next run, unless the caller says that the stream has ``ended``. The checkpoint
    makes a restarted query resume after the last committed batch. Returns all windows as
    they stand."""
    out = out_dir or job_dir(spark, data_dir, "stream_window_indicators")
    state, table, log = f"{out}/state", f"{out}/windows", f"{out}/emitted"

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = take_batch(spark, data_dir, batch, batch_id, state)
        replace_series(series_windows(spark, data_dir, state, touched, lateness_sec), table)
        emit_closed(spark, table, log, STORED, KEYS, touched)

    query = (track_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], TIMESERIES)
    if ended:
        emit_closed(spark, table, log, STORED, KEYS, None, condition="true")
    return spark.read.schema(STORED).parquet(table).select(*TIMESERIES_COLUMNS)

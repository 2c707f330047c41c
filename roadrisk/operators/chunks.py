"""Time chunks of a series.

Window-level operators order rows within a series (one video). To keep a very long video
from landing in one task, a series is cut into fixed time chunks: rows are partitioned by
``(series, chunk)``, rows that a frame must see across a chunk boundary are copied into
the neighbouring chunks, and values that span all chunks (running counts, the nearest row
far away) come from a table of one row per chunk, which is smaller by the number of rows
per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_SEC = 6 * 3600
"""Length of a chunk in seconds of video time."""


def chunk_of(t, chunk_sec: float = CHUNK_SEC) -> Column:
    """Chunk number of a time in seconds."""
    col = F.col(t) if isinstance(t, str) else t
    return F.floor(col / F.lit(float(chunk_sec))).cast("long")


def spread(df: DataFrame, t: str, back: float, ahead: float,
           chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Copy each row into every chunk that overlaps ``[t - back, t + ahead]``, as column
    ``_chunk``. A row is copied at most ``(back + ahead) / chunk_sec + 2`` times."""
    span = F.sequence(chunk_of(F.col(t) - F.lit(float(back)), chunk_sec),
                      chunk_of(F.col(t) + F.lit(float(ahead)), chunk_sec))
    return df.withColumn("_chunk", F.explode(span))

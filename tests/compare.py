"""Helpers that check a Spark result against reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["cameras", "videos", "tracks", "frames", "detections", "window_indicators",
          "accidents", "risk_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL result hold the same multiset of rows (doubles
    compared with a tolerance)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = columns or list(got.columns)
    assert list(exp.columns)[: len(cols)] == cols or set(cols) <= set(exp.columns), (
        f"columns differ: {list(exp.columns)} vs {cols}")
    g, e = rows_of(got, cols), rows_of(exp, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, tol) for a, b in zip(rg, re_)), f"row differs:\n{rg}\n{re_}"

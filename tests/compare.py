"""Helpers to compare a Spark result with a reference result as unordered row sets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("cell_grid", "layout_catalog", "staff_source", "category_domains"):
        con.sql(f"create view {name} as select * from '{data_dir}/{name}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, reference: pd.DataFrame, limit: int = 10) -> None:
    columns = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(reference, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:limit]
        missing = [r for r in want if r not in gs][:limit]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")

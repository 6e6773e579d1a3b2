"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_VIEWS = ("spend_raw", "spend_short_raw", "notices_raw", "archive_files", "archive_lines")


def duck_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float, bool)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Same columns, same number of rows and equal values up to float tolerance."""
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert len(left) == len(duck_df), (len(left), len(duck_df))
    a = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False)), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(left.columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (i, c, u, v, x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (i, c, u, v)
            else:
                assert u == v, (i, c, u, v, x, y)

"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from districtflow.sources.tables import RAW_TABLES, table_path


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if isinstance(value, np.ndarray):
        return value.tolist()
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not hasattr(value, "to_pydatetime"):
        value = value.item()
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, (bool,)):
        return bool(value)
    return value


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-6):
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    got = got[cols].sort_values(key, kind="mergesort").reset_index(drop=True)
    exp = expected[cols].sort_values(key, kind="mergesort").reset_index(drop=True)
    for col in cols:
        for i, (a, b) in enumerate(zip(got[col].tolist(), exp[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (col, i, a, b, got.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (col, i, a, b)
            else:
                assert a == b, (col, i, a, b)

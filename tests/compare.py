"""Comparison of Spark results with the same query stated in SQL and run by DuckDB."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry", "maint", "error_log", "failures", "machines", "csv_lines", "loss_log", "failure_flags",
          "machine_listings")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].astype(float).round(6)
        elif pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object and len(df) and isinstance(df[c].dropna().iloc[0]
                                                             if df[c].notna().any() else None,
                                                             (list, np.ndarray)):
            df[c] = df[c].map(lambda v: None if v is None else tuple(np.round(v, 6)))
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    expected = expected[list(got.columns)]
    a, b = _normal(got), _normal(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and (
                pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y)):
            xx, yy = x.astype(float).values, y.astype(float).values
            ok = (np.isnan(xx) & np.isnan(yy)) | (np.abs(xx - yy) <= rel * np.maximum(1, np.abs(yy)))
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert bool(np.all(ok)), f"column {c}: {int((~np.asarray(ok)).sum())} differ"

"""Comparing a Spark result with rows from DuckDB, as multisets with float tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sample_sheet", "bedgraph_lines", "dmr_regions", "level_manifest", "level_lines", "tissue_matrix")


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    df = df[list(columns)].copy()
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.dropna().map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            df[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
            continue
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(s):
            df[c] = s.astype("float64")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            df[c] = s.astype("object").map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v))
        elif pd.api.types.is_integer_dtype(s):
            df[c] = s.astype("Int64")
    return df


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in keyed.columns:
        if pd.api.types.is_float_dtype(keyed[c]):
            keyed[c] = keyed[c].round(6)
        keyed[c] = keyed[c].astype(str)
    order = keyed.sort_values(list(keyed.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a = _sort_key(_normalise(got, got.columns))
    b = _sort_key(_normalise(expected, got.columns))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            ok = np.isclose(xv, yv, rtol=rel, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c} differs at {np.flatnonzero(~ok)[:5]}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"

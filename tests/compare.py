"""Compare a Spark result with rows from DuckDB (or any pandas frame)."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["tracking", "tracking_hourly", "job", "master_publisher", "tracking_messages"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def rows_of_spark(df) -> list:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _as_dates(rows, positions):
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if r[i] is not None:
                r[i] = str(r[i])[:10]
        out.append(tuple(r))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    cols = spark_df.columns
    assert list(expected.columns) == cols, f"columns {cols} != {list(expected.columns)}"
    dates = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "date"]
    got = _as_dates(rows_of_spark(spark_df), dates)
    want = _as_dates(rows_of_pandas(expected, cols), dates)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)

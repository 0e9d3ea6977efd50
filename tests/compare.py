"""Helpers for comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["draft_boards", "prospect_rows", "college_rows", "listing_pages", "profile_pages", "search_pages"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same_value(x, y) -> bool:
    # Sums in another order may differ in the last bit, which can move a value
    # across the 6-decimal rounding boundary; allow one unit of that rounding.
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=0.0, abs_tol=1.5e-6)
    return x == y


def _same_row(x: tuple, y: tuple) -> bool:
    return len(x) == len(y) and all(_same_value(u, v) for u, v in zip(x, y))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = rows_of(got), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if not _same_row(x, y)]
    assert not diff, diff[:5]

"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = [
    "game_pages", "lookup_lists", "category_pages", "stream_pages",
    "post_rows", "comment_rows", "lexicon_words", "envelope_files", "page_landings",
]


def data_dir(sf: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime) or isinstance(v, pd.Timestamp):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, folder: str, sql: str, tol: float = 1e-9, limit_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query, as messages (empty when equal).

    Rows are compared as multisets after sorting on every column.
    """
    columns = spark_df.columns
    got = _rows([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    want_df = duckdb_rows(folder, sql)
    missing_cols = [c for c in columns if c not in want_df.columns]
    if missing_cols:
        return [f"columns missing in SQL result: {missing_cols}"]
    want = _rows(want_df[columns].to_dict("records"), columns)

    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got.sort(key=key)
    want.sort(key=key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    diffs = 0
    for g, w in zip(got, want):
        if not all(_same(a, b, tol) for a, b in zip(g, w)):
            diffs += 1
            if diffs <= limit_report:
                problems.append(f"spark {g}\n   sql {w}")
    if diffs:
        problems.append(f"{diffs} differing rows")
    return problems

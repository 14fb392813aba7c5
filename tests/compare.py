"""Comparing a Spark DataFrame with rows computed by DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["shop_orders", "reader_accounts", "articles", "api_responses", "csv_order_lines", "archive_articles"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over views of the raw tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def same_rows(spark_df, expected: tuple[list[str], list[tuple]], rel: float = 1e-9,
              ignore: tuple[str, ...] = ()) -> None:
    """Assert equal multisets of rows (same columns), doubles within a relative tolerance."""
    exp_cols, exp_rows = expected
    cols = [c for c in spark_df.columns if c not in ignore]
    keep = [exp_cols.index(c) for c in exp_cols if c not in ignore]
    assert [exp_cols[i] for i in keep] == cols, f"columns differ: {cols} vs {exp_cols}"
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(row[i]) for i in keep) for row in exp_rows]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"

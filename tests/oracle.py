"""Compare a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

MARKETPLACE = (
    "categories",
    "venues",
    "calendar",
    "members",
    "shows",
    "listings",
    "ticket_sales",
    "landing_lines",
    "member_lines",
    "listing_endings",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in MARKETPLACE:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int):
        return v
    return v


def normalized(rows, float_digits=6):
    return [tuple(_norm(v, float_digits) for v in r) for r in rows]


def assert_same_bag(spark_df, data_dir: str, sql: str, float_digits: int = 6, ordered: bool = False):
    """The Spark rows equal the SQL rows as a bag (or as a list when ``ordered``)."""
    cols, expected = run_sql(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()], float_digits)
    exp = normalized(expected, float_digits)
    if ordered:
        assert got == exp
    else:
        cg, ce = Counter(got), Counter(exp)
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        assert cg == ce, f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}"
    return got

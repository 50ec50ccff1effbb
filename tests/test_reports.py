"""Read-only reports against their reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from boxoffice.plans import enriched, quality, reports, sketches
from tests.oracle import assert_same_bag

ORDERED = {"monthly_sales", "monthly_sales_refined", "top_shows_by_revenue"}


def test_event_category_lookup(spark, sf01):
    assert_same_bag(enriched.event_categories(spark, sf01), sf01, enriched.EVENT_CATEGORY_LOOKUP_SQL)


def test_monthly_report_from_by_date_rows_equals_flagship(spark, sf01):
    a = [tuple(r) for r in enriched.monthly_sales(spark, sf01).collect()]
    b = [tuple(r) for r in enriched.monthly_sales_by_date_rows(spark, sf01).collect()]
    assert a == b


def test_distinct_buyer_estimates_within_five_percent(spark, sf01):
    from tests.oracle import run_sql

    exact = dict(run_sql(sf01, sketches.APPROX_DISTINCT_BUYERS_MONTHLY_EXACT_SQL)[1])
    got = {r.month_start: r.buyers for r in sketches.approx_distinct_buyers_monthly(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_price_quantiles_within_rank_error(spark, sf01):
    import math

    import duckdb

    con = duckdb.connect()
    rows = con.execute(
        f"""
        WITH lookup AS (SELECT DISTINCT s.eventid, c.catgroup, c.catname
                        FROM read_parquet('{sf01}/shows.parquet') s
                        LEFT JOIN read_parquet('{sf01}/categories.parquet') c ON s.catid = c.catid)
        SELECT k.catgroup, k.catname, l.priceperticket
        FROM read_parquet('{sf01}/listings.parquet') l LEFT JOIN lookup k ON l.eventid = k.eventid
        WHERE l.priceperticket IS NOT NULL"""
    ).fetchall()
    groups = {}
    for g, n, p in rows:
        groups.setdefault((g, n), []).append(p)
    for r in sketches.approx_price_quantiles_by_category(spark, sf01).collect():
        vals = sorted(groups[(r.catgroup, r.catname)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = max(1, math.floor((q - 0.01) * len(vals))), math.ceil((q + 0.01) * len(vals))
            assert v in vals[lo - 1 : hi], (r, q)


def test_cube_finds_the_one_of_repeated_sales_once(spark, monkeypatch):
    columns = "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid smallint, qtysold smallint, pricepaid decimal(8,2), commission decimal(8,2), saletime timestamp_ntz"
    early, late = datetime(2008, 1, 5), datetime(2008, 2, 5)
    sale = lambda i, buyer, event, quantity, price, time, listing=1: (i, listing, 1, buyer, event, 1, quantity, price and Decimal(price), None, time)
    sales = spark.createDataFrame([
        sale(1, 7, 1, 1, 10, late), sale(1, 8, 1, 2, 20, early),  # most tickets
        sale(2, 7, 1, 2, 30, early), sale(2, 8, 1, 2, 40, late), sale(2, 9, 1, 2, 50, None),  # then the later
        sale(3, 7, 1, 1, 60, early, 2), sale(3, 9, 1, 1, 70, early, 1), sale(3, 9, 1, 1, 80, early, None),  # then the other columns
        sale(4, 5, 1, None, None, early), sale(4, 5, 1, None, None, early), sale(None, None, None, 3, 1, None),
    ], columns)
    shows = spark.createDataFrame([(1, 1, 1)], "eventid bigint, catid smallint, venueid smallint")
    categories = spark.createDataFrame([(1, "Shows")], "catid smallint, catgroup string")
    venues = spark.createDataFrame([(1, "NY")], "venueid smallint, venuestate string")
    read, lookup = [], reports.skew_safe_lookup
    monkeypatch.setattr(reports, "skew_safe_lookup", lambda fact, *a: read.append(fact._jdf.queryExecution().optimizedPlan().toString()) or lookup(fact, *a))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.sales_cube(sales, shows, categories, venues).collect()}
    assert len(read) == 1 and "Aggregate" not in read[0]  # the chosen sales are stored before they are looked up
    assert found["all", None, None, None] == (5, 8, Decimal("183.00"), 3)
    assert found["sale_month", date(2008, 1, 1), None, None] == (3, 3, Decimal("100.00"), 3)
    assert found["catgroup,venuestate", None, "Shows", "NY"] == (4, 5, Decimal("180.00"), 3)
    assert found["sale_month,catgroup,venuestate", None, None, None] == (1, 3, Decimal("3.00"), 0)

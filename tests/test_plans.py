"""Plan shapes that matter at scale: pruning, no Python in hot paths, bucketed joins."""

from __future__ import annotations
from boxoffice.plans import enriched, landing, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (
        enriched.monthly_sales(spark, sf001),
        landing.landing_sales_latest(spark, sf001),
        reports.seller_share_by_month(spark, sf001),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_flagship_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(enriched.monthly_sales(spark, sf001))
    # the sales scan starts at listid and never reads the id or time of a sale
    assert "ReadSchema: struct<listid:bigint,sellerid:bigint" in plan
    assert "salesid" not in plan and "saletime" not in plan and "eventname" not in plan
    assert "ReadSchema: struct<userid:bigint>" in plan
    assert "BroadcastExchange" in plan  # the fixed-size calendar and categories


def test_fixed_lookups_broadcast_and_partial_aggregation(spark, sf001):
    plan = _plan(reports.monthly_sales_refined(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan


def test_hot_show_and_broker_are_salted(spark, sf01):
    from boxoffice import tables
    from boxoffice.operators.joins import find_hot_keys

    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        hot = find_hot_keys(tables.load(spark, sf01, "ticket_sales"), ("sellerid", "eventid"))
        plan = _plan(enriched.monthly_sales(spark, sf01))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # at 64 partitions the festival show and the broker each exceed two average partitions
    assert 7 in hot["eventid"] and 42 in hot["sellerid"]
    assert "__salt" in plan and "explode" in plan.lower()

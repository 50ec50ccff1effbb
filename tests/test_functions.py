"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from boxoffice.functions import commission_percent, full_name, month_number, sale_amount, timestamp_text
from boxoffice.functions.time import in_date_window, since


def test_sale_amount_and_commission_percent(spark):
    rows = [
        (Decimal("728.00"), 4, Decimal("109.20")),
        (Decimal("728.00"), 0, Decimal("109.20")),
        (None, 2, Decimal("1.00")),
        (Decimal("10.00"), 3, None),
        (Decimal("0.00"), 5, Decimal("0.00")),
        (Decimal("1.00"), 3, Decimal("0.01")),
    ]
    df = spark.createDataFrame(rows, "pricepaid decimal(8,2), qtysold smallint, commission decimal(8,2)")
    out = df.select(sale_amount().alias("a"), commission_percent().alias("p")).collect()
    assert [tuple(r) for r in out] == [
        (Decimal("2912.00"), Decimal("3.75")),
        (Decimal("0.00"), None),
        (None, None),
        (Decimal("30.00"), None),
        (Decimal("0.00"), None),
        (Decimal("3.00"), Decimal("0.33")),
    ]
    types = dict(df.select(sale_amount().alias("a"), commission_percent().alias("p")).dtypes)
    assert types == {"a": "decimal(15,2)", "p": "decimal(15,2)"}


def test_commission_percent_rounds_half_up_once(spark):
    # 1.25 / 100.00 * 100 = 1.25 exactly; 0.125 would round half up to 0.13
    df = spark.createDataFrame(
        [(Decimal("100.00"), 1, Decimal("1.25")), (Decimal("800.00"), 1, Decimal("1.00"))],
        "pricepaid decimal(8,2), qtysold smallint, commission decimal(8,2)",
    )
    assert [r[0] for r in df.select(commission_percent()).collect()] == [Decimal("1.25"), Decimal("0.13")]


def test_full_name_keeps_nulls_and_blanks(spark):
    df = spark.createDataFrame(
        [(" Ann", "Lee "), (None, "Lee"), ("Ann", None), ("ÉMILE", "Øst")], "firstname string, lastname string"
    )
    assert [r[0] for r in df.select(full_name()).collect()] == [" Ann Lee ", None, None, "ÉMILE Øst"]


def test_month_number(spark):
    df = spark.createDataFrame([("JAN",), ("JAN  ",), ("jan",), (" JAN",), ("",), (None,), ("DEC  ",)], "month string")
    assert [r[0] for r in df.select(month_number()).collect()] == [1, 1, None, None, None, None, 12]


def test_timestamp_text(spark):
    df = spark.createDataFrame([(dt.datetime(2008, 1, 5, 7, 3, 9),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(timestamp_text("t")).collect()] == ["2008-01-05 07:03:09", None]


def test_inclusive_date_window_ends_at_midnight(spark):
    times = [
        dt.datetime(2008, 1, 1, 0, 0, 0),
        dt.datetime(2008, 1, 31, 0, 0, 0),
        dt.datetime(2008, 1, 31, 0, 0, 1),
        dt.datetime(2007, 12, 31, 23, 59, 59),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    inclusive = [r[0] for r in df.select(in_date_window("t", "2008-01-01", "2008-01-31")).collect()]
    half_open = [r[0] for r in df.select(in_date_window("t", "2008-01-01", "2008-01-31", half_open=True)).collect()]
    after = [r[0] for r in df.select(since("t", "2008-01-01")).collect()]
    assert inclusive == [True, True, False, False, False]
    assert half_open == [True, True, True, False, False]
    assert after == [True, True, True, False, False]


def test_full_name_with_character_code(spark):
    from boxoffice.functions import full_name_chr

    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee")], "firstname string, lastname string")
    assert [r[0] for r in df.select(full_name_chr()).collect()] == ["Ann Lee", None]


def test_cluster_settings_scale_with_input():
    from boxoffice.config import cluster_settings

    small = cluster_settings(10 * 1024**2, cores=8)
    big = cluster_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

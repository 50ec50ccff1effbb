"""Timestamps without time zone must not depend on the session's time zone.

A daylight-saving zone is the hard case: 02:30 on the spring-forward day
does not exist there, and a naive conversion would move it.
"""

from __future__ import annotations

import datetime as dt

import pytest

from boxoffice.functions import timestamp_text
from boxoffice.functions.time import epoch_seconds, hour_start
from boxoffice.plans import gold, reports
from tests.oracle import assert_same_bag


@pytest.fixture
def dst_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_expressions(spark, dst_zone):
    df = spark.createDataFrame(
        [(dt.datetime(2008, 3, 9, 2, 30, 5), dt.datetime(2008, 3, 8, 1, 30, 5))], "t timestamp_ntz, u timestamp_ntz"
    )
    row = df.select(
        timestamp_text("t").alias("txt"),
        hour_start("t").alias("h"),
        ((epoch_seconds("t") - epoch_seconds("u")) / 3600).alias("hours"),
    ).first()
    assert row.txt == "2008-03-09 02:30:05"
    assert row.h == dt.datetime(2008, 3, 9, 2, 0)
    assert row.hours == 25.0


@pytest.mark.parametrize("module,name", [(gold, "sales_export"), (reports, "hours_to_sale_by_category")])
def test_reports_in_a_daylight_saving_zone(spark, sf01, dst_zone, module, name):
    assert_same_bag(getattr(module, name)(spark, sf01), sf01, getattr(module, name.upper() + "_SQL"))

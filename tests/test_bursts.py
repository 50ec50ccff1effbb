"""Bursts of purchases: the same after stops, late sales and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxoffice.config import fresh_database, fresh_location
from boxoffice.streaming.bursts import BUYING_BURSTS_SQL, PURCHASE, bursts, buying_bursts, keep_purchases
from tests.oracle import assert_same_bag


def test_bursts_match_reference_sql(spark, sf01):
    assert_same_bag(buying_bursts(spark, sf01), sf01, BUYING_BURSTS_SQL)


def test_late_sales_stops_and_repeats_change_nothing(spark, sf001):
    source, db = fresh_location(spark, "arrivals"), fresh_database(spark, "bursts")
    spark.sql(f"CREATE DATABASE {db}")
    sales = spark.read.parquet(f"{sf001}/ticket_sales.parquet")
    checkpoint = fresh_location(spark, "bursts")
    for part in (2, 0, 1, 1):  # sales arrive out of order, and some of them twice; the stream stops after each part
        sales.where(F.pmod(F.xxhash64("salesid"), F.lit(3)) == part).write.mode("append").parquet(source)
        keep_purchases(spark.readStream.schema(sales.schema).option("maxFilesPerTrigger", 2).parquet(source), f"{db}.p", checkpoint)
    assert_same_bag(bursts(spark.table(f"{db}.p")), sf001, BUYING_BURSTS_SQL)


def test_bursts_across_midnight_and_exactly_an_hour_apart(spark):
    at = lambda day, hour, minute=0: dt.datetime(2008, 1, day, hour, minute)
    rows = [(1, at(1, 23, 10), 1, 2), (1, at(1, 23, 59), 2, 1), (1, at(2, 0, 50), 3, 1), (1, at(2, 1, 50), 4, 1), (1, at(2, 1, 50), 4, 3),
            (1, at(2, 2, 0), 4, 2), (1, at(2, 2, 1), 5, None), (2, at(1, 5), 6, 1), (2, at(1, 5), 7, 0), (3, at(1, 5), 8, 1), (3, at(3, 5), 9, 1)]
    found = bursts(spark.createDataFrame(rows, PURCHASE)).collect()
    assert sorted(map(tuple, found)) == [
        (1, at(1, 23, 10), at(2, 0, 50), 3, 4), (1, at(2, 1, 50), at(2, 2, 1), 2, 3), (2, at(1, 5), at(1, 5), 2, 1)]

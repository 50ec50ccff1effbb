"""Silver transforms of single tables: calendar month numbers, listings without totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice import tables
from boxoffice.functions import month_number


def with_month_number(calendar: DataFrame) -> DataFrame:
    """Calendar rows with ``month_int`` from the padded three-letter month text."""
    return calendar.withColumn("month_int", month_number("month"))


def without_total(listings: DataFrame) -> DataFrame:
    """Listings without the ``totalprice`` column."""
    return listings.drop("totalprice")


def silver_calendar_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_month_number(tables.load(spark, data_dir, "calendar"))


def silver_listing_drop_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_total(tables.load(spark, data_dir, "listings"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SILVER_CALENDAR_MONTH_NUMBER_SQL = """
SELECT *, CAST(CASE rtrim(month) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
  WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9
  WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS INTEGER) AS month_int
FROM calendar
"""

SILVER_LISTING_DROP_TOTAL_SQL = "SELECT * EXCLUDE (totalprice) FROM listings"

"""Sales stored so that questions about a show, a week or both open few files.

Weeks are partitions, and within a week the sales are bucketed by show: Spark leaves out the
partitions of other weeks and, when asked for one show, the files of all other buckets. A
show that holds a tenth of all sales gets several files a week, written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_database

ROWS_PER_FILE = 1_000_000
BUCKETS = 4, 4_096  # of a week, at least and at most


def with_week(sales: DataFrame) -> DataFrame:
    """The sales with the Monday on or before their day, null for those without a time."""
    return sales.withColumn("week_start", F.to_date(F.date_trunc("week", F.to_date("saletime").cast("timestamp_ntz"))))


def store_by_show_and_week(sales: DataFrame, table: str, buckets: int | None = None) -> None:
    """Write the sales to ``table``, replacing what it held, with files of about a million rows by default."""
    if buckets is None:
        size = sales.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.date_trunc("week", F.to_date("saletime"))).alias("weeks")).first()
        buckets = max(BUCKETS[0], min(BUCKETS[1], size["rows"] // max(size["weeks"], 1) // ROWS_PER_FILE))
    rows = with_week(sales).withColumn("bucket", F.pmod(F.hash("eventid"), F.lit(buckets))).hint("rebalance", "week_start", "bucket")
    writer = rows.drop("bucket").write.mode("overwrite").partitionBy("week_start").bucketBy(buckets, "eventid").sortBy("eventid")
    writer.saveAsTable(table)


def sales_by_show_and_week_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all sales by show and week and read them back."""
    db = fresh_database(spark, "layout")
    spark.sql(f"CREATE DATABASE {db}")
    store_by_show_and_week(tables.load(spark, data_dir, "ticket_sales"), f"{db}.sales")
    return spark.table(f"{db}.sales")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_BY_SHOW_AND_WEEK_LAYOUT_SQL = "SELECT *, CAST(date_trunc('week', saletime) AS DATE) AS week_start FROM ticket_sales"

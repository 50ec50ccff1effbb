"""Bursts of purchases by one buyer in quick succession, from a stream of sales.

Sales may arrive in any order and however late, and a late one can join two bursts. So the
stream keeps the purchases themselves, by ranges of buyers: each micro-batch replaces its own
rows there, which makes a replayed one harmless. Bursts are found in what is kept.

A buyer with very many purchases is split by days. What a day needs to know of the days
before, its last purchase and the start of the burst that this belongs to, comes from
one row per buyer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_database, fresh_location
from boxoffice.functions.time import epoch_seconds
from boxoffice.sinks.publish import create_keyed_table, upsert_table

PURCHASE = "buyerid bigint, saletime timestamp_ntz, salesid bigint, qtysold smallint"
COLUMNS = [c.split()[0] for c in PURCHASE.split(", ")]


def keep_purchases(sales: DataFrame, table: str, checkpoint: str) -> None:
    """Take in all sales that have arrived in a stream since the last call, then stop."""
    spark = sales.sparkSession
    if not spark.catalog.tableExists(table):
        create_keyed_table(spark, table, PURCHASE, "buyerid")

    def merge(batch: DataFrame, _: int) -> None:
        upsert_table(table, batch.dropna(subset=["buyerid", "saletime"]).select(*COLUMNS).distinct(), COLUMNS)

    sales.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def bursts(purchases: DataFrame, seconds: int = 3600, least: int = 2) -> DataFrame:
    """Longest runs of a buyer's purchases less than ``seconds`` apart, with at least ``least`` different sales."""
    by_day, days = Window.partitionBy("buyerid", "day"), Window.partitionBy("buyerid").orderBy("day")
    moments = purchases.select("buyerid", "saletime").distinct().withColumn("day", F.to_date("saletime"))

    def from_days_before(rows: DataFrame, column: str) -> DataFrame:
        """Adds ``before``: the largest value of a column on any earlier day of the buyer."""
        last = rows.groupBy("buyerid", "day").agg(F.max(column).alias("last"))
        earlier = last.select("buyerid", "day", F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
        return rows.join(earlier, ["buyerid", "day"])

    in_order = by_day.orderBy("saletime")
    moments = from_days_before(moments, "saletime")
    previous = F.coalesce(F.lag("saletime").over(in_order), "before")
    apart = epoch_seconds("saletime") - epoch_seconds(previous)
    starts = moments.withColumn("start", F.when(F.coalesce(apart >= seconds, F.lit(True)), F.col("saletime"))).drop("before")
    starts = from_days_before(starts, "start")
    first = F.coalesce(F.max("start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), "before")
    placed = purchases.join(starts.select("buyerid", "saletime", first.alias("first_sale")), ["buyerid", "saletime"])
    sales = placed.groupBy("buyerid", "first_sale", "salesid").agg(F.max("saletime").alias("last_sale"), F.max("qtysold").alias("tickets"))
    found = sales.groupBy("buyerid", "first_sale").agg(
        F.max("last_sale").alias("last_sale"), F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"))
    return found.where(F.col("purchases") >= least)


def buying_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bursts in the ticket sales, read as a stream."""
    path = tables.path_of(data_dir, "ticket_sales")
    sales = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 16).parquet(f"{path}*")  # may be one file
    db = fresh_database(spark, "bursts")
    spark.sql(f"CREATE DATABASE {db}")
    keep_purchases(sales, f"{db}.purchases", fresh_location(spark, "bursts"))
    return bursts(spark.table(f"{db}.purchases"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUYING_BURSTS_SQL = """
WITH g AS (
  SELECT *, saletime - lag(saletime) OVER (PARTITION BY buyerid ORDER BY saletime) < INTERVAL 1 HOUR AS near
  FROM ticket_sales WHERE saletime IS NOT NULL
), b AS (
  SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY buyerid ORDER BY saletime ROWS UNBOUNDED PRECEDING) AS burst FROM g
), s AS (
  SELECT buyerid, burst, salesid, min(saletime) AS first_sale, max(saletime) AS last_sale, max(qtysold) AS tickets FROM b GROUP BY ALL
)
SELECT buyerid, min(first_sale) AS first_sale, max(last_sale) AS last_sale, count(*) AS purchases, CAST(sum(tickets) AS BIGINT) AS tickets
FROM s GROUP BY buyerid, burst HAVING count(*) > 1
"""

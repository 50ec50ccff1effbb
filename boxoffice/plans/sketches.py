"""Cheap estimates at scale: distinct buyers, price quantiles, heavy-hitter shows.

Distinct counts use HyperLogLog++ and quantiles Spark's mergeable quantile
summaries: each task summarises its rows in bounded memory and summaries are
merged after the shuffle, so neither depends on group sizes. Heavy hitters
need no sketch: the per-show totals are one partially aggregated pass, and
keeping shows at or above the threshold is exact.

Distinct buyers over any span of days come from stored summaries, a few kilobytes
each: one for every day and for every aligned block of 2, 4, 8, ... days. A span is
put together from a few of them, twice the logarithm of its length at most, and the
sales are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_database
from boxoffice.functions import month_start
from boxoffice.operators.joins import skew_safe_lookup
from boxoffice.operators.quantiles import approx_quantiles
from boxoffice.plans.enriched import event_category_lookup
from boxoffice.sinks.tables import parquet_table

# relative standard deviation of the distinct-count sketch; 5 sigma stays within 5%
DISTINCT_RSD = 0.01
# quantile summaries with rank error at most 1/ACCURACY of the group
QUANTILE_ACCURACY = 1_000
# 2**14 registers: a standard error of 0.8%, so that thousands of estimates all stay within 5%
SUMMARY_PRECISION = 14
LEVELS = 16  # blocks of up to 2**16 days
EPOCH = "1970-01-01"


def approx_distinct_buyers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per sale month."""
    return (
        tables.load(spark, data_dir, "ticket_sales")
        .where(F.col("saletime").isNotNull())
        .groupBy(month_start("saletime").alias("month_start"))
        .agg(F.approx_count_distinct("buyerid", rsd=DISTINCT_RSD).cast("double").alias("buyers"))
    )


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of listed ticket price per category."""
    lookup = event_category_lookup(tables.load(spark, data_dir, "shows"), tables.load(spark, data_dir, "categories"))
    listings = tables.load(spark, data_dir, "listings").where(F.col("priceperticket").isNotNull())
    priced = skew_safe_lookup(listings, lookup, "eventid", {"catgroup": "catgroup", "catname": "catname"})
    q = approx_quantiles(priced, ["catgroup", "catname"], "priceperticket", [0.5, 0.9], QUANTILE_ACCURACY)
    return q.select(
        "catgroup",
        "catname",
        "n",
        F.col("__q")[0].cast("decimal(8,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(8,2)").alias("p90"),
    )


def store_buyer_summaries(sales: DataFrame, table: str) -> None:
    """Write ``(level, block, buyers)``: the buyers of each block of 2**level days, summarised."""
    day = F.datediff(F.to_date("saletime"), F.lit(EPOCH).cast("date"))
    daily = sales.where("saletime is not null and buyerid is not null").groupBy(day.alias("block")).agg(
        F.hll_sketch_agg("buyerid", SUMMARY_PRECISION).alias("buyers"))
    parquet_table(daily.select(F.lit(0).alias("level"), "block", "buyers"), f"{table}_daily")
    days = daily.sparkSession.table(f"{table}_daily")
    blocks = days.select(F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"), "block", "buyers").groupBy(
        "level", F.expr("shiftright(block, level)").alias("block")).agg(F.hll_union_agg("buyers").alias("buyers"))
    parquet_table(blocks, table)
    daily.sparkSession.sql(f"DROP TABLE {table}_daily")


def buyers_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each span ``(last_day, days)``, from the stored summaries alone."""
    bounds = spans.distinct().withColumn("end", F.datediff("last_day", F.lit(EPOCH).cast("date")) + 1).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    # at each level the span's rest starts and ends with a whole block; one that is no half of a larger block is taken
    bounds = bounds.withColumn("a", F.expr("-shiftright(days - end, level)")).withColumn("b", F.expr("shiftright(end, level)"))
    top = F.col("level") == LEVELS
    ends = F.array(F.when(F.col("a") % 2 != 0, F.col("a")), F.when(F.col("b") % 2 != 0, F.col("b") - 1))
    whole = F.sequence("a", F.col("b") - 1)
    parts = bounds.where("a < b").select("last_day", "days", "level", F.explode(F.when(top, whole).otherwise(ends)).alias("block"))
    merged = parts.join(summaries, ["level", "block"]).groupBy("last_day", "days").agg(F.hll_union_agg("buyers").alias("buyers"))
    found = spans.distinct().join(merged, ["last_day", "days"], "left")
    return found.select("last_day", "days", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("double").alias("buyers"))


def buyers_over_any_span(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 7, 28, 91, 364)) -> DataFrame:
    """Distinct buyers in the spans of these lengths that end on any day with a sale."""
    sales, db = tables.load(spark, data_dir, "ticket_sales"), fresh_database(spark, "buyers")
    spark.sql(f"CREATE DATABASE {db}")
    store_buyer_summaries(sales, f"{db}.buyer_summaries")
    days = sales.where("saletime is not null").select(F.to_date("saletime").alias("last_day")).distinct()
    spans = days.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    return buyers_in_spans(spark.table(f"{db}.buyer_summaries"), spans)


def heavy_hitter_shows(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Shows holding at least ``threshold`` of all tickets sold, with their tickets and share."""
    sales = tables.load(spark, data_dir, "ticket_sales")
    total = sales.select(F.sum("qtysold").cast("double")).scalar()
    per_show = sales.groupBy("eventid").agg(F.sum("qtysold").cast("double").alias("tickets"))
    return per_show.where(F.col("tickets") >= F.lit(threshold) * total).select(
        "eventid", "tickets", (F.col("tickets") / total).alias("share")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB): exact values

APPROX_DISTINCT_BUYERS_MONTHLY_EXACT_SQL = """
SELECT CAST(date_trunc('month', saletime) AS DATE) AS month_start, CAST(count(DISTINCT buyerid) AS DOUBLE) AS buyers
FROM ticket_sales WHERE saletime IS NOT NULL GROUP BY 1
"""

BUYERS_OVER_ANY_SPAN_EXACT_SQL = """
WITH s AS (SELECT CAST(saletime AS DATE) AS day, buyerid FROM ticket_sales WHERE saletime IS NOT NULL),
p AS (SELECT DISTINCT day AS last_day, unnest([1, 7, 28, 91, 364]) AS days FROM s)
SELECT last_day, days, CAST(count(DISTINCT buyerid) AS DOUBLE) AS buyers
FROM p JOIN s ON s.day BETWEEN last_day - (days - 1) AND last_day GROUP BY 1, 2
"""

HEAVY_HITTER_SHOWS_SQL = """
WITH t AS (SELECT CAST(sum(qtysold) AS DOUBLE) AS total FROM ticket_sales),
p AS (SELECT eventid, CAST(sum(qtysold) AS DOUBLE) AS tickets FROM ticket_sales GROUP BY eventid)
SELECT p.eventid, p.tickets, p.tickets / t.total AS share FROM p, t WHERE p.tickets >= 0.01 * t.total
"""

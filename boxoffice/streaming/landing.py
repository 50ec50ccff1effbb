"""Structured Streaming over the landing lines: current sales and listings, totals, and tickets left.

Two streaming queries read the same arriving landing files for each kind of line
(sales or listings), each with its progress in its own checkpoint:

- ``quarantine``: lines that break the schema, with the reason, through
  Spark's exactly-once file sink.
- ``current``: each micro-batch of valid lines is reduced to the newest line
  per sale or listing and merged into the current-state table.

The table is split by ranges of ids, and a micro-batch writes a new version
of the ranges it touches, one file each, under its own batch number. Readers
take the newest version of every range. Batch numbers come from the stream's
checkpoint, not from a clock. Which line of an id is the newest depends on
the lines alone (landed last, ties to the larger file name, then line number), so
a micro-batch that is replayed after a failure merges to the same rows. No
watermark is set: no line is ever dropped for arriving late.

Totals are partial aggregates over the current sales, so a corrected sale moves
out of its old hour or month instead of counting twice. Old versions stay in
place for a separate housekeeping step.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxoffice.functions import month_start, sale_amount
from boxoffice.functions.time import hour_start
from boxoffice.plans.landing import latest_versions
from boxoffice.sources.landing import LAYOUTS, parsed_lines

LANDING_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp_ntz"
ARRIVAL = "file_name string, line_no bigint, landed_at timestamp_ntz"
FIELDS = {
    "sales": "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid smallint, "
    "qtysold smallint, pricepaid decimal(8,2), commission decimal(8,2), saletime timestamp_ntz",
    "listing": "listid bigint, sellerid bigint, eventid bigint, dateid smallint, numtickets smallint, "
    "priceperticket decimal(8,2), totalprice decimal(8,2), listtime timestamp_ntz",
}
VERSION = re.compile(r"/id_range=(-?\d+)/batch=(\d+)/")
IDS_PER_RANGE = 5_000_000  # a range's file stays within a few hundred megabytes


def state_columns(kind: str) -> list[str]:
    """The fields of a line, its id first, and where and when it landed."""
    return [*(n for n, _ in LAYOUTS[kind]), "file_name", "line_no", "landed_at"]


def _paths(root: str, kind: str) -> dict[str, str]:
    r = f"{root.rstrip('/')}/{kind}"
    return {n: f"{r}/{n}" for n in ("current", "quarantine", "_checkpoints/current", "_checkpoints/quarantine")}


def _newest_ranges(spark: SparkSession, root: str, kind: str, before: int | None = None) -> DataFrame:
    """The current-state table: rows of each range's newest version, older than batch ``before`` if given."""
    path, schema = _paths(root, kind)["current"], f"{FIELDS[kind]}, {ARRIVAL}, id_range bigint, batch bigint"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    table = spark.read.schema(schema).parquet(path)
    newest: dict[str, int] = {}
    for version in filter(None, map(VERSION.search, table.inputFiles())):  # by the listing: old versions are never opened
        id_range, batch = version.groups()
        if before is None or int(batch) < before:
            newest[id_range] = max(newest.get(id_range, 0), int(batch))
    versions = [f"{id_range}/{batch}" for id_range, batch in newest.items()]
    return table.where(F.concat_ws("/", "id_range", "batch").isin(versions))


def _merge_into(root: str, ids_per_range: int, kind: str = "sales") -> Callable[[DataFrame, int], None]:
    """Merges one micro-batch of valid lines into the ranges it touches."""
    key = state_columns(kind)[0]

    def merge(lines: DataFrame, batch: int) -> None:
        new = latest_versions(lines, key).withColumn("id_range", F.floor(F.col(key) / ids_per_range))
        touched = [r["id_range"] for r in new.select("id_range").distinct().collect()]
        if not touched:
            return
        old = _newest_ranges(lines.sparkSession, root, kind, batch).where(F.col("id_range").isin(touched)).drop("batch")
        merged = latest_versions(old.unionByName(new), key).withColumn("batch", F.lit(batch))
        path = _paths(root, kind)["current"]
        merged.repartition("id_range").write.mode("append").partitionBy("id_range", "batch").parquet(path)

    return merge


def start(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    ids_per_range: int = IDS_PER_RANGE,
    kinds: tuple[str, ...] = ("sales",),
) -> list[StreamingQuery]:
    """Start both queries of each kind of line over landing files arriving in ``source``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    started = []
    for kind in kinds:
        p = _paths(root, kind)
        parsed = parsed_lines(reader.parquet(source), kind)
        invalid = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "landed_at", "reason")
        valid = parsed.where(F.col("reason").isNull()).select(*state_columns(kind))
        started += [
            invalid.writeStream.format("parquet").option("path", p["quarantine"])
            .option("checkpointLocation", p["_checkpoints/quarantine"]).start(),
            valid.writeStream.foreachBatch(_merge_into(root, ids_per_range, kind))
            .option("checkpointLocation", p["_checkpoints/current"]).start(),
        ]
    return started


def run_to_end(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, **options) -> None:
    """Process everything that has arrived in ``source``, then stop (resumes from the checkpoint)."""
    queries = start(spark, source, root, max_files_per_trigger, **options)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def current_rows(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The current version of every sale or listing seen so far."""
    # a replayed batch may have written the same rows twice
    columns = state_columns(kind)
    return latest_versions(_newest_ranges(spark, root, kind).select(*columns), columns[0])


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "sales")


def ticket_availability(spark: SparkSession, root: str) -> DataFrame:
    """Tickets offered, sold and left per current listing, whichever of sale and listing landed first."""
    sold = current_sales(spark, root).groupBy("listid").agg(F.sum("qtysold").alias("sold"))
    offers = current_rows(spark, root, "listing").select("listid", F.col("numtickets").alias("offered")).join(sold, "listid", "left")
    return offers.withColumn("sold", F.coalesce("sold", F.lit(0)).cast("bigint")).withColumn(
        "tickets_left", F.col("offered") - F.col("sold"))


def hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per show and sale hour: current sales, tickets and amount."""
    dated = current_sales(spark, root).where(F.col("saletime").isNotNull())
    return dated.groupBy("eventid", hour_start("saletime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        F.coalesce(F.sum(sale_amount()), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month (null month for undated sales): sales, amount and commission."""
    return current_sales(spark, root).groupBy(month_start("saletime").alias("month_start")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(sale_amount()).cast("decimal(28,2)").alias("sum_sales"),
        F.sum("commission").cast("decimal(18,2)").alias("sum_commission"),
    )


def quarantined(spark: SparkSession, root: str, kind: str = "sales") -> DataFrame:
    """Invalid lines seen so far, with the reason."""
    schema = "file_name string, line_no bigint, landed_at timestamp_ntz, reason string"
    path = _paths(root, kind)["quarantine"]
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)

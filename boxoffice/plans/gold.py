"""Gold tables, the partitioned sales export, and the reads that use their layout.

The gold tables hold enriched sales, one row per sale and join match,
partitioned by category (group, name) or by calendar (year, month text).
Reads that filter on partition columns touch only the matching folders
(partition pruning), and reads of a few columns decode only those columns.

Functions named like the queries take ``(spark, data_dir)``: they write into
a fresh folder under the session's shared work folder and a fresh catalog
database, then return the rows read back. The building blocks take
DataFrames, table names and locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.config import fresh_database, fresh_location
from boxoffice.functions import commission_percent, sale_amount, timestamp_text
from boxoffice.plans import enriched as E
from boxoffice.sinks.tables import (
    create_table_if_absent,
    file_manifest,
    partitioned_export,
    register_partitioned_tree,
)

EXPORT_COLUMNS = (
    "saletime",
    "pricepaid",
    "qtysold",
    "sale_amount",
    "commission",
    "commission_prcnt",
    "eventname",
    "seller",
    "buyer",
    "catgroup",
    "catname",
)


def write_gold_by_category(enriched: DataFrame, table: str, path: str | None = None, files_per_partition: int | None = None) -> bool:
    """Create the by-category gold table unless it exists (one file per partition unless a partition is too large)."""
    return create_table_if_absent(
        enriched,
        table,
        path,
        E.BY_CATEGORY_PARTITIONS,
        bucket_by="bucket_catname",
        buckets=1,
        files_per_partition=files_per_partition,
        derive=E.gold_by_category_rows,
    )


def write_gold_by_date(enriched: DataFrame, table: str, path: str | None = None, files_per_partition: int | None = None) -> bool:
    """Create the by-date gold table unless it exists (one file per partition unless a partition is too large)."""
    return create_table_if_absent(
        enriched,
        table,
        path,
        E.BY_DATE_PARTITIONS,
        bucket_by="bucket_month",
        buckets=1,
        files_per_partition=files_per_partition,
        derive=E.gold_by_date_rows,
    )


def export_rows(enriched: DataFrame) -> DataFrame:
    """Export columns plus the hidden ``caldate`` that orders them."""
    return enriched.select(
        timestamp_text("saletime").alias("saletime"),
        "pricepaid",
        "qtysold",
        sale_amount().alias("sale_amount"),
        "commission",
        commission_percent().alias("commission_prcnt"),
        "eventname",
        "seller",
        "buyer",
        "catgroup",
        "catname",
        "caldate",
    )


def export_sales(enriched: DataFrame, path: str, clean: str = "partitions") -> None:
    """Export enriched sales partitioned by category, ordered by day and amount within files."""
    partitioned_export(
        enriched,
        path,
        E.BY_CATEGORY_PARTITIONS,
        order_by=("caldate", "sale_amount"),
        clean=clean,
        hidden=("caldate",),
        derive=export_rows,
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export tree by path (partition values restored from folder names)."""
    return spark.read.parquet(path).select(*EXPORT_COLUMNS)


def earliest_in_category(export: DataFrame, group: str, name: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest sales of one category by sale-time text; ties by the other columns."""
    order = [F.col(c).asc_nulls_last() for c in EXPORT_COLUMNS]
    return (
        export.where((F.col("catgroup") == group) & (F.col("catname") == name))
        .orderBy(*order)
        .limit(k)
        .select(*EXPORT_COLUMNS)
    )


def _gold_category_table(spark: SparkSession, data_dir: str) -> str:
    db = fresh_database(spark, "gold")
    spark.sql(f"CREATE DATABASE {db}")
    table = f"{db}.agg_sales_by_category"
    write_gold_by_category(E._load_enriched(spark, data_dir), table, fresh_location(spark, "gold_by_category"))
    return table


def _gold_date_table(spark: SparkSession, data_dir: str) -> str:
    db = fresh_database(spark, "gold")
    spark.sql(f"CREATE DATABASE {db}")
    table = f"{db}.agg_sales_by_date"
    enriched = E._load_enriched(spark, data_dir, ("caldate", "year", "month"))
    write_gold_by_date(enriched, table, fresh_location(spark, "gold_by_date"))
    return table


def _export_path(spark: SparkSession, data_dir: str) -> str:
    path = fresh_location(spark, "sales_export")
    export_sales(E._load_enriched(spark, data_dir), path)
    return path


# ---------------------------------------------------------------- queries


def gold_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the by-category gold table and read it back."""
    return spark.table(_gold_category_table(spark, data_dir))


def gold_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the by-date gold table and read it back."""
    return spark.table(_gold_date_table(spark, data_dir))


def monthly_sales_from_date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship monthly report over the written by-date gold table."""
    return E.monthly_report(spark.table(_gold_date_table(spark, data_dir)))


def concerts_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` Concerts rows of the by-date gold table (a non-partition filter)."""
    gold = spark.table(_gold_date_table(spark, data_dir))
    return gold.where(F.col("catgroup") == "Concerts").limit(n)


def gold_scan_capped(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Any ``n`` rows of the by-category gold table."""
    return spark.table(_gold_category_table(spark, data_dir)).limit(n)


def category_partition_scan(gold: DataFrame, group: str, name: str, columns=None, n: int = 10_000) -> DataFrame:
    """Up to ``n`` rows of one category partition, reading only that folder (and ``columns``)."""
    part = gold.where((F.col("catgroup") == group) & (F.col("catname") == name))
    if columns:
        part = part.select(*columns)
    return part.limit(n)


def opera_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10,000 rows of the Shows/Opera partition."""
    return category_partition_scan(spark.table(_gold_category_table(spark, data_dir)), "Shows", "Opera")


def opera_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10,000 Shows/Opera rows of three columns, reading only those columns."""
    gold = spark.table(_gold_category_table(spark, data_dir))
    return category_partition_scan(gold, "Shows", "Opera", ("caldate", "sale_amount", "commission"))


def gold_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file of the by-category gold table: path, size and rows."""
    return file_manifest(spark.table(_gold_category_table(spark, data_dir)))


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched sales as a partitioned tree and read the tree back."""
    return read_export(spark, _export_path(spark, data_dir))


def partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the export tree as a catalog table with its partitions and read it."""
    path = _export_path(spark, data_dir)
    db = fresh_database(spark, "export_catalog")
    spark.sql(f"CREATE DATABASE {db}")
    return register_partitioned_tree(spark, path, f"{db}.sales_export").select(*EXPORT_COLUMNS)


def earliest_opera_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the export tree in a fresh database; the ten earliest Shows/Opera sales."""
    return earliest_in_category(partition_discovery(spark, data_dir), "Shows", "Opera")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EXPORT_SQL = f"""
WITH gold AS ({E.GOLD_BY_CATEGORY_SQL.replace("SELECT caldate,", "SELECT saletime, caldate,", 1)})
SELECT strftime(saletime, '%Y-%m-%d %H:%M:%S') AS saletime, pricepaid, qtysold, sale_amount, commission,
       commission_prcnt, eventname, seller, buyer, catgroup, catname
FROM gold
"""

GOLD_SALES_BY_CATEGORY_SQL = E.GOLD_BY_CATEGORY_SQL
GOLD_SALES_BY_DATE_SQL = E.GOLD_BY_DATE_SQL
MONTHLY_SALES_FROM_DATE_TABLE_SQL = E.MONTHLY_SALES_SQL
SALES_EXPORT_SQL = _EXPORT_SQL
PARTITION_DISCOVERY_SQL = _EXPORT_SQL
EARLIEST_OPERA_SALES_SQL = f"""
SELECT * FROM ({_EXPORT_SQL}) WHERE catgroup = 'Shows' AND catname = 'Opera'
ORDER BY saletime NULLS LAST, pricepaid NULLS LAST, qtysold NULLS LAST, sale_amount NULLS LAST,
         commission NULLS LAST, commission_prcnt NULLS LAST, eventname NULLS LAST, seller NULLS LAST,
         buyer NULLS LAST, catgroup NULLS LAST, catname NULLS LAST
LIMIT 10
"""

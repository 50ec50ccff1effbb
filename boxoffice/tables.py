"""Reading the marketplace tables from a folder of Parquet files.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads
are lazy: Catalyst prunes columns and pushes filters into the scan, so a job
that needs two columns of ``ticket_sales`` reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKETPLACE_TABLES = (
    "categories",
    "venues",
    "calendar",
    "members",
    "shows",
    "listings",
    "ticket_sales",
    "landing_lines",
)


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One marketplace table as a DataFrame."""
    return spark.read.parquet(path_of(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, names=MARKETPLACE_TABLES) -> dict[str, DataFrame]:
    """Several tables by name."""
    return {n: load(spark, data_dir, n) for n in names}

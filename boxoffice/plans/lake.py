"""The lake: sources -> bronze (Avro copies) -> silver (Parquet, refined) -> gold -> reports.

Stages, each a set of independent map-only jobs except gold:

1. ``discover``: views ``source_<table>`` over the source tables (no copy).
2. ``ingest_bronze``: each source table copied unchanged to an Avro table
   ``raw_<table>`` (``smallint`` stored as ``int``, read back as ``smallint``).
3. ``refine_silver``: each bronze table to a Snappy Parquet table
   ``refined_<table>``, with a per-table transform: listings lose
   ``totalprice``, the calendar gains ``month_int``.
4. Gold: the two partitioned enriched-sales tables, built once from one
   enriched relation, and the monthly report over them.

The tables lie in the place of the lake database, and every stage replaces its own,
files included, so reruns never double rows. ``rebuild`` drops the database with
all files of earlier runs and creates it anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_database, fresh_location
from boxoffice.parallel import run_all
from boxoffice.plans import enriched as E
from boxoffice.plans import gold as G
from boxoffice.plans import reports as R
from boxoffice.plans.silver import with_month_number, without_total
from boxoffice.schema import SOURCE_TABLES
from boxoffice.sinks.publish import keyed_table
from boxoffice.sinks.tables import (
    avro_table, narrow_to, parquet_table, register_parquet, register_partitioned_tree, save_csv_with_header,
)
from boxoffice.sources.catalog import INFORMATION_SCHEMA_TABLES, discover, discover_jdbc
from boxoffice.operators.checks import table_row_counts as _table_row_counts

Transform = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]

# per-table silver transforms; tables not named pass through unchanged
SILVER_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "listings": without_total,
    "calendar": with_month_number,
}


# silver tables that later runs change in part, with their keys
CHANGING = {"members": "userid", "ticket_sales": "salesid"}


def register_sources(spark: SparkSession, data_dir: str, db: str, names=SOURCE_TABLES) -> None:
    """Register the marketplace Parquet files as the tables of a source database (no copy)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {db}.`{n}`")
        register_parquet(spark, f"{db}.`{n}`", tables.path_of(data_dir, n))


def transform_frames(frames: dict[str, DataFrame], fn: Transform) -> dict[str, DataFrame]:
    """Run a user function from named frames to named frames."""
    out = fn(dict(frames))
    if not isinstance(out, dict) or not all(isinstance(v, DataFrame) for v in out.values()):
        raise TypeError("a frame transform must return a dict of DataFrames")
    return out


def select_frame(frames: dict[str, DataFrame], key: str) -> DataFrame:
    """Pick one frame of a named collection."""
    if key not in frames:
        raise KeyError(f"no frame named {key!r}; have {sorted(frames)}")
    return frames[key]


def ingest_bronze(
    spark: SparkSession, source_db: str, lake_db: str, names=SOURCE_TABLES, source_prefix: str = ""
) -> DataFrame:
    """Copy each source table (``source_db.<source_prefix><name>``) to an Avro table
    ``raw_<name>``; report rows read and written.

    The tables are copied by concurrent jobs.
    """

    def copy(n: str):
        src = spark.table(f"{source_db}.`{source_prefix}{n}`")
        avro_table(src, f"{lake_db}.raw_{n}")
        return (f"raw_{n}", src.count(), spark.table(f"{lake_db}.raw_{n}").count())

    out = run_all([lambda n=n: copy(n) for n in names])
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")


def read_bronze(spark: SparkSession, lake_db: str, source_db: str, name: str, source_prefix: str = "") -> DataFrame:
    """A bronze table with its columns narrowed back to the source's types."""
    source = spark.table(f"{source_db}.`{source_prefix}{name}`").schema
    return narrow_to(spark.table(f"{lake_db}.raw_{name}"), source)


def refine_silver(
    spark: SparkSession, source_db: str, lake_db: str, names=SOURCE_TABLES, source_prefix: str = ""
) -> DataFrame:
    """Convert each bronze table to a Parquet table ``refined_<name>``; report rows and columns.

    The tables are refined by concurrent jobs.
    """

    def refine(n: str):
        frames = transform_frames(
            {n: read_bronze(spark, lake_db, source_db, n, source_prefix)},
            lambda fr: {k: SILVER_TRANSFORMS.get(k, lambda d: d)(v) for k, v in fr.items()},
        )
        refined, table = select_frame(frames, n), f"{lake_db}.refined_{n}"
        keyed_table(refined, table, CHANGING[n]) if n in CHANGING else parquet_table(refined, table)
        t = spark.table(f"{lake_db}.refined_{n}")
        return (f"refined_{n}", t.count(), len(t.columns))

    out = run_all([lambda n=n: refine(n) for n in names])
    return spark.createDataFrame(out, "table_name string, rows bigint, columns int")


def silver_enriched(spark: SparkSession, lake_db: str, sales: DataFrame | None = None) -> DataFrame:
    """Enriched sales over the silver tables: all, or only the given ones."""
    t = {n: spark.table(f"{lake_db}.refined_{n}") for n in SOURCE_TABLES}
    return E.enriched_sales_from(
        sales or t["ticket_sales"],
        t["listings"],
        t["members"],
        t["shows"],
        t["calendar"],
        t["categories"],
        ("caldate", "year", "month"),
    )


def build_gold(spark: SparkSession, lake_db: str) -> tuple[str, str]:
    """Both gold tables from one enriched relation; returns their names.

    The enriched relation feeds two writes, so it is written once rather than
    joined twice, as a table of the lake that goes again: it holds names.
    """
    joined = f"{lake_db}.enriched_sales"
    parquet_table(silver_enriched(spark, lake_db), joined)
    enriched = spark.table(joined)
    by_cat = f"{lake_db}.agg_sales_by_category"
    by_date = f"{lake_db}.agg_sales_by_date"
    run_all(
        [
            lambda: G.write_gold_by_category(enriched, by_cat),
            lambda: G.write_gold_by_date(enriched, by_date),
        ]
    )
    spark.sql(f"DROP TABLE {joined}")
    return by_cat, by_date


def location_of(spark: SparkSession, table: str) -> str:
    """The folder of a table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def export_lake(spark: SparkSession, lake_db: str) -> str:
    """Export the enriched sales within the lake's place, as table ``sales_export``."""
    place = spark.sql(f"DESCRIBE DATABASE {lake_db}").where("info_name = 'Location'").first()["info_value"]
    G.export_sales(silver_enriched(spark, lake_db), f"{place}/sales_export")
    register_partitioned_tree(spark, f"{place}/sales_export", f"{lake_db}.sales_export")
    return f"{lake_db}.sales_export"


def _build(spark: SparkSession, lake_db: str) -> DataFrame:
    """Bronze, silver and gold from the ``source_`` entries of ``lake_db``; the monthly report."""
    ingest_bronze(spark, lake_db, lake_db, source_prefix="source_")
    refine_silver(spark, lake_db, lake_db, source_prefix="source_")
    by_cat, _ = build_gold(spark, lake_db)
    return E.monthly_report(spark.table(by_cat))


def _reset(spark: SparkSession, lake_db: str, root: str) -> None:
    """An empty lake database with a folder of its own under ``root``; dropping the old one removes its files."""
    spark.sql(f"DROP DATABASE IF EXISTS {lake_db} CASCADE")
    spark.sql(f"CREATE DATABASE {lake_db} LOCATION '{root.rstrip('/')}/run={uuid.uuid4().hex[:12]}'")


def rebuild(spark: SparkSession, source_db: str, lake_db: str, root: str) -> DataFrame:
    """Reset the lake and run discovery, bronze, silver and gold; return the monthly report.

    Discovery registers the source tables of ``source_db`` in the lake
    database, and bronze reads them through those entries. Each stage
    starts only after the previous one returned; any failure raises and
    stops the rebuild.
    """
    _reset(spark, lake_db, root)
    discover(spark, source_db, lake_db)
    return _build(spark, lake_db)


def rebuild_from_jdbc(
    spark: SparkSession,
    url: str,
    lake_db: str,
    root: str,
    properties: dict | None = None,
    listing_query: str | None = None,
) -> DataFrame:
    """:func:`rebuild` with the sources discovered in a relational database over JDBC."""
    _reset(spark, lake_db, root)
    discover_jdbc(spark, url, lake_db, properties=properties, listing_query=listing_query or INFORMATION_SCHEMA_TABLES)
    return _build(spark, lake_db)


def run_report(spark: SparkSession, sql: str, output: str, args: dict | None = None) -> DataFrame:
    """Run report SQL with bound parameters; store it with a header at ``output``; return it read back.

    Parameters are bound as typed values (``:name`` markers), never pasted
    into the text.
    """
    return save_csv_with_header(spark.sql(sql, args=args or {}), output)


def run_report_file(spark: SparkSession, sql_path: str, output: str, args: dict | None = None) -> DataFrame:
    """:func:`run_report` with the SQL text kept in a file (any file system Spark reads)."""
    text = spark.read.text(sql_path, wholetext=True).first()[0]
    return run_report(spark, text, output, args)


def save_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a named view and return its rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


# ---------------------------------------------------------------- queries


def fresh_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> str:
    db = fresh_database(spark, "source")
    register_sources(spark, data_dir, db, names)
    return db


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven source tables under ``source_`` in a fresh lake database."""
    return discover(spark, fresh_sources(spark, data_dir), fresh_database(spark, "lake"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven source tables to bronze Avro tables; report counts."""
    lake = fresh_database(spark, "lake")
    spark.sql(f"CREATE DATABASE {lake}")
    return ingest_bronze(spark, fresh_sources(spark, data_dir), lake)


def bronze_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar to a bronze Avro table twice (overwrite) and read it back by name."""
    lake = fresh_database(spark, "lake")
    spark.sql(f"CREATE DATABASE {lake}")
    cal = tables.load(spark, data_dir, "calendar")
    avro_table(cal, f"{lake}.raw_calendar")
    avro_table(cal, f"{lake}.raw_calendar")
    return narrow_to(spark.table(f"{lake}.raw_calendar"), cal.schema)


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze then silver for the seven tables; report silver rows and columns."""
    src = fresh_sources(spark, data_dir)
    lake = fresh_database(spark, "lake")
    spark.sql(f"CREATE DATABASE {lake}")
    ingest_bronze(spark, src, lake)
    return refine_silver(spark, src, lake)


def lake_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lake from scratch; the monthly report over its gold table."""
    return rebuild(spark, fresh_sources(spark, data_dir), fresh_database(spark, "lake"), fresh_location(spark, "lake"))


def named_frames_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar read -> user function over named frames -> one selected frame written and read back."""

    def calendar_views(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        cal = with_month_number(frames["calendar"])
        return {"calendar_with_month": cal, "holidays": cal.where(F.col("holiday"))}

    frames = transform_frames({"calendar": tables.load(spark, data_dir, "calendar")}, calendar_views)
    chosen = select_frame(frames, "calendar_with_month")
    lake = fresh_database(spark, "lake")
    spark.sql(f"CREATE DATABASE {lake}")
    parquet_table(chosen, f"{lake}.refined_calendar")
    return spark.table(f"{lake}.refined_calendar")


# report text: sales per calendar year in a bound year range
SALES_PER_YEAR_QUERY = """
SELECT d.year, count(*) AS sales, CAST(round(sum(t.pricepaid * t.qtysold), 2) AS DECIMAL(26,2)) AS amount
FROM {db}.ticket_sales t JOIN {db}.calendar d ON t.dateid = d.dateid
WHERE d.year BETWEEN :from_year AND :to_year
GROUP BY d.year
ORDER BY d.year
"""


def report_to_location(spark: SparkSession, data_dir: str, from_year: int = 2007, to_year: int = 2009) -> DataFrame:
    """Sales per year for a bound year range, stored as delimited text with a header."""
    db = fresh_sources(spark, data_dir, ("ticket_sales", "calendar"))
    out = run_report(
        spark,
        SALES_PER_YEAR_QUERY.format(db=db),
        fresh_location(spark, "report"),
        {"from_year": from_year, "to_year": to_year},
    )
    return out


# the silver monthly report, as Spark SQL over a database holding the silver tables
MONTHLY_VIEW_QUERY = """
SELECT d.year, d.month,
       CAST(round(sum(t.pricepaid * t.qtysold), 2) AS DECIMAL(26,2)) AS sum_sales,
       CAST(round(sum(t.commission), 2) AS DECIMAL(19,2)) AS sum_commission,
       count(*) AS order_volume
FROM {db}.ticket_sales t JOIN {db}.calendar d ON t.dateid = d.dateid
GROUP BY d.year, d.month
"""


def saved_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """``view_sales_by_month`` over the silver tables, created twice, read back."""
    db = fresh_sources(spark, data_dir, ("ticket_sales", "calendar"))
    save_view(spark, f"{db}.view_sales_by_month", MONTHLY_VIEW_QUERY.format(db=db))
    return save_view(spark, f"{db}.view_sales_by_month", MONTHLY_VIEW_QUERY.format(db=db))


def table_row_counts(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Exact row counts of the eight marketplace tables in a database, largest first."""
    db = fresh_sources(spark, data_dir, tables.MARKETPLACE_TABLES)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.v_categories AS SELECT * FROM {db}.categories")
    return _table_row_counts(spark, db, pattern)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SOURCE_DISCOVERY_SQL = """
SELECT 'source_' || table_name AS table_name, CAST(count(*) AS INTEGER) AS column_count, 'new' AS status
FROM information_schema.columns
WHERE table_name IN ('members', 'venues', 'categories', 'calendar', 'shows', 'listings', 'ticket_sales')
GROUP BY table_name
"""

BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw_{n}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {n}" for n in SOURCE_TABLES
)

BRONZE_ROUNDTRIP_SQL = "SELECT * FROM calendar"

SILVER_REFINE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'refined_{n}' AS table_name, count(*) AS rows, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{n}') "
    f"{'- 1' if n == 'listings' else '+ 1' if n == 'calendar' else ''} AS INTEGER) AS columns FROM {n}"
    for n in SOURCE_TABLES
)

LAKE_REBUILD_SQL = E.MONTHLY_SALES_SQL

REPORT_TO_LOCATION_SQL = """
SELECT d.year, count(*) AS sales, CAST(round(sum(t.pricepaid * t.qtysold), 2) AS DECIMAL(26,2)) AS amount
FROM ticket_sales t JOIN calendar d ON t.dateid = d.dateid
WHERE d.year BETWEEN 2007 AND 2009 GROUP BY d.year ORDER BY d.year
"""

SAVED_MONTHLY_VIEW_SQL = R.MONTHLY_SALES_REFINED_SQL

TABLE_ROW_COUNTS_SQL = (
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in tables.MARKETPLACE_TABLES)
    + ") ORDER BY row_count DESC, table_name"
)

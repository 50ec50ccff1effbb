"""Changing parts of a lake: newly landed sales, and members who ask to be forgotten.

Both touch few of the gold tables' partitions. Which ones follows from the shows and
days of the sales concerned, before and after the change; only those are joined
and written again, and the files of all others stay.

What is still to be done is kept in the lake itself. New silver sales become
visible in one step with the list of gold partitions they leave or enter,
and the list goes once these are written. Requests for erasure are a table until
all tables are free of them. So a run that was stopped is finished by the next one.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import ensure_checkpoint_dir, fresh_database, fresh_location
from boxoffice.operators.joins import left_lookup, skew_safe_lookup
from boxoffice.parallel import run_all
from boxoffice.plans import enriched as E
from boxoffice.plans import gold as G
from boxoffice.plans import lake
from boxoffice.plans.landing import LANDING_SALES_LATEST_SQL, SALES_FIELDS, current_sales
from boxoffice.sinks.publish import drop_old_loads, notes_of, upsert_table
from boxoffice.sinks.tables import avro_table, drop_partitions, overwrite_partitions, parquet_table

UNREFRESHED = "unrefreshed"  # property of the silver sales: gold partitions that don't show them yet
Partitions = list[list]  # values of the partition columns; null has a partition of its own

GOLD = {
    "agg_sales_by_category": (E.BY_CATEGORY_PARTITIONS, E.gold_by_category_rows),
    "agg_sales_by_date": (E.BY_DATE_PARTITIONS, E.gold_by_date_rows),
}


def _silver(spark: SparkSession, lake_db: str, name: str) -> DataFrame:
    return spark.table(f"{lake_db}.refined_{name}")


def _lookups(spark: SparkSession, lake_db: str) -> dict[str, tuple[str, DataFrame]]:
    """By gold table: the column of a sale that decides its partitions, and their values for each of its values."""
    categories = E.event_category_lookup(_silver(spark, lake_db, "shows"), _silver(spark, lake_db, "categories"))
    return {"agg_sales_by_category": ("eventid", categories),
            "agg_sales_by_date": ("dateid", _silver(spark, lake_db, "calendar").select("dateid", *E.BY_DATE_PARTITIONS))}


def partitions_of(spark: SparkSession, lake_db: str, sales: DataFrame) -> dict[str, Partitions]:
    """The gold partitions that hold these sales; there are only so many categories and months."""

    def held(key: str, lookup: DataFrame, columns: tuple[str, ...]) -> Partitions:
        found = sales.select(key).distinct().join(lookup, key, "left").select(*columns).distinct()
        return sorted((list(r) for r in found.collect()), key=str)

    return {table: held(*of, GOLD[table][0]) for table, of in _lookups(spark, lake_db).items()}


def _among(columns: tuple[str, ...], wanted: Partitions) -> Column:
    same = lambda values: reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, values)))
    return reduce(Column.__or__, map(same, wanted), F.lit(False))


def sales_in(spark: SparkSession, lake_db: str, wanted: dict[str, Partitions]) -> DataFrame:
    """Enriched sales, all rows of those in these partitions of either gold table; others are left out before any join."""
    lookups = _lookups(spark, lake_db)

    def hits(table: str) -> DataFrame:
        key, lookup = lookups[table]
        return lookup.groupBy(key).agg(F.bool_or(_among(GOLD[table][0], wanted[table])).alias("hit"))

    marked = skew_safe_lookup(_silver(spark, lake_db, "ticket_sales"), hits("agg_sales_by_category"), "eventid", {"__agg_sales_by_category": "hit"})
    marked = left_lookup(marked, hits("agg_sales_by_date"), "dateid", {"__agg_sales_by_date": "hit"}, max_rows=E.SMALLINT_KEYS)
    unknown = {t: F.lit([None] * len(columns) in wanted[t]) for t, (columns, _) in GOLD.items()}
    hit = reduce(Column.__or__, (F.coalesce(f"__{t}", unknown[t]) for t in GOLD))
    return lake.silver_enriched(spark, lake_db, marked.where(hit).drop(*(f"__{t}" for t in GOLD)))


def rewrite_gold(spark: SparkSession, lake_db: str, wanted: dict[str, Partitions], export: str | None = None) -> None:
    """Build these partitions of both gold tables, and of the ``export`` if given, from the silver tables as they are now.

    Their sales are joined once for all, and stored as a table of the lake that goes again: it holds names.
    """
    if not any(wanted.values()):
        return
    joined = f"{lake_db}.enriched_sales"
    by_category, by_date = (columns for columns, _ in GOLD.values())
    try:
        parquet_table(sales_in(spark, lake_db, wanted).select(*E.ENRICHED_COLUMNS, *by_date).drop("salesid"), joined)
        enriched = spark.table(joined)
        found = enriched.select(*by_category, *by_date).distinct().collect()

        def rewrite(table: str) -> None:
            columns, rows = GOLD[table]
            if wanted[table]:
                held = [[r[c] for c in columns] for r in found]
                overwrite_partitions(rows(enriched.where(_among(columns, wanted[table])).hint("rebalance", *columns)), f"{lake_db}.{table}")
                drop_partitions(spark, f"{lake_db}.{table}", columns, [p for p in wanted[table] if p not in held])

        def export_again() -> None:
            if again := wanted["agg_sales_by_category"]:
                G.export_sales(enriched.where(_among(by_category, again)), lake.location_of(spark, export))
                spark.catalog.refreshTable(export)

        run_all([*(lambda t=t: rewrite(t) for t in GOLD), *([export_again] if export else [])])
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {joined}")


# ---------------------------------------------------------------- newly landed sales


def real_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Those rows of ``changes``, one for each key, that are not just what ``current`` holds already."""
    row = F.struct(*current.columns)
    old = current.join(changes.select(key), key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), F.first(row).alias("__old"))
    return changes.join(old, key, "left").where(
        ~F.coalesce((F.col("__n") == 1) & F.col("__old").eqNullSafe(row), F.lit(False))).select(*current.columns)


def finish_refresh(spark: SparkSession, lake_db: str) -> None:
    """Bring the gold partitions up to date that the last change of the silver sales left behind."""
    sales = f"{lake_db}.refined_ticket_sales"
    if left := notes_of(spark, sales).get(UNREFRESHED):
        rewrite_gold(spark, lake_db, json.loads(left))
        spark.sql(f"ALTER VIEW {sales} UNSET TBLPROPERTIES ('{UNREFRESHED}')")
        drop_old_loads(spark, sales)


def refresh(spark: SparkSession, lake_db: str, changes: DataFrame) -> DataFrame:
    """Upsert sales, one row for each ``salesid``, into an existing lake; the monthly report over its gold.

    The result is that of a full rebuild. Running it again with the same sales changes nothing.
    The given sales and those they may replace are stored first, so both are looked up once.
    """
    ensure_checkpoint_dir(spark)
    finish_refresh(spark, lake_db)
    sales = _silver(spark, lake_db, "ticket_sales")
    changes = changes.select(*sales.columns).checkpoint()
    old = sales.join(changes.select("salesid"), "salesid", "left_semi").select(*sales.columns).checkpoint()
    changed = real_changes(old, changes, "salesid").checkpoint()
    if not changed.isEmpty():
        replaced = old.join(changed.select("salesid"), "salesid", "left_semi")
        touched = partitions_of(spark, lake_db, replaced.unionByName(changed))
        upsert_table(f"{lake_db}.refined_ticket_sales", changed, ["salesid"], notes={UNREFRESHED: json.dumps(touched)})
        finish_refresh(spark, lake_db)
    return E.monthly_report(spark.table(f"{lake_db}.agg_sales_by_category"))


def lake_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, then bring it up to date with the current sales of the landing files."""
    db = fresh_database(spark, "lake")
    lake.rebuild(spark, lake.fresh_sources(spark, data_dir), db, fresh_location(spark, "lake"))
    changes = current_sales(tables.load(spark, data_dir, "landing_lines")).select(*SALES_FIELDS)
    return refresh(spark, db, changes)


# ---------------------------------------------------------------- members who ask to be forgotten


def without_details(members: DataFrame, requested: DataFrame) -> DataFrame:
    """The members with nothing but their id left of those requested."""
    marked = members.join(requested.select("userid", F.lit(True).alias("__gone")), "userid", "left")
    return marked.select(*(c if c == "userid" else F.when(F.col("__gone").isNull(), F.col(c)).alias(c) for c in members.columns))


def sales_of(sales: DataFrame, requested: DataFrame) -> DataFrame:
    """The keys of the sales with a requested member as seller or buyer, found in one pass; no ``userid`` is requested twice."""
    own = sales.select("salesid", "listid", "sellerid", "buyerid", "eventid", "dateid")
    for role in ("sellerid", "buyerid"):
        own = left_lookup(own, requested, [(role, "userid")], {f"__{role}": F.lit(True)})
    return own.where("__sellerid or __buyerid").drop("__sellerid", "__buyerid")


def erase_members(spark: SparkSession, lake_db: str, requests: DataFrame) -> DataFrame:
    """Erase the personal data of the requested ``userid``s from all tables of a lake that hold any.

    One row for each of these tables: its rows, and those of requested members. The
    names in gold tables and export go because their partitions are built again
    from the erased members. Requests that an earlier run left behind are served as well.
    """
    ensure_checkpoint_dir(spark)
    pending = f"{lake_db}.erasure_requests"
    requests = requests.select(F.col("userid").cast("bigint")).where("userid is not null")
    if spark.catalog.tableExists(pending) and not requests.join(spark.table(pending), "userid", "left_anti").isEmpty():
        parquet_table(requests.union(spark.table(pending)).distinct(), pending)
    elif not spark.catalog.tableExists(pending):
        parquet_table(requests.distinct(), pending)
    requested = spark.table(pending)

    members = _silver(spark, lake_db, "members")
    own_sales = sales_of(_silver(spark, lake_db, "ticket_sales"), requested).checkpoint()
    touched = partitions_of(spark, lake_db, own_sales)

    def members_of_silver() -> None:
        upsert_table(f"{lake_db}.refined_members", without_details(members.join(requested, "userid", "left_semi"), requested), ["userid"])
        drop_old_loads(spark, f"{lake_db}.refined_members")

    steps: dict[str, Callable[[], None]] = {
        "raw_members": lambda: avro_table(without_details(spark.table(f"{lake_db}.raw_members"), requested), f"{lake_db}.raw_members"),
        "refined_members": members_of_silver,
        "gold_and_export": lambda: rewrite_gold(spark, lake_db, touched, f"{lake_db}.sales_export"),
    }
    done = notes_of(spark, pending)
    for name, step in steps.items():
        if name not in done:
            step()
            spark.sql(f"ALTER TABLE {pending} SET TBLPROPERTIES ('{name}' = 'done')")

    erased = lake.silver_enriched(spark, lake_db, own_sales).count()
    people = {t: spark.table(f"{lake_db}.{t}").join(requested, "userid", "left_semi").count() for t in ("raw_members", "refined_members")}
    counts = [(t, spark.table(f"{lake_db}.{t}").count(), people.get(t, erased)) for t in (*people, *GOLD, "sales_export")]
    spark.sql(f"DROP TABLE {pending}")
    shown = {"agg_sales_by_category": "gold_sales_by_category", "agg_sales_by_date": "gold_sales_by_date"}
    return spark.createDataFrame([(shown.get(t, t), *n) for t, *n in counts], "table_name string, rows bigint, erased_rows bigint")


def member_erasure(spark: SparkSession, data_dir: str, every: int = 42) -> DataFrame:
    """Build a lake with its export, then erase all members whose id is a multiple of ``every``."""
    db = fresh_database(spark, "lake")
    lake.rebuild(spark, lake.fresh_sources(spark, data_dir), db, fresh_location(spark, "lake"))
    lake.export_lake(spark, db)
    return erase_members(spark, db, tables.load(spark, data_dir, "members").where(F.col("userid") % every == 0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHANGED_SALES_SQL = f"""
WITH c AS ({LANDING_SALES_LATEST_SQL})
SELECT * FROM ticket_sales WHERE salesid NOT IN (SELECT salesid FROM c)
UNION ALL
SELECT * EXCLUDE (file_name, line_no, landed_at) FROM c
"""

LAKE_INCREMENTAL_REFRESH_SQL = E.MONTHLY_SALES_SQL.replace("FROM ticket_sales t", f"FROM ({CHANGED_SALES_SQL}) t")

MEMBER_ERASURE_SQL = f"""
WITH m AS (SELECT userid FROM members WHERE userid % 42 = 0),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE userid IN (SELECT userid FROM m)) AS gone FROM members),
e AS ({E.ENRICHED_SALES_SQL.replace("SELECT t.salesid", "SELECT t.sellerid, t.buyerid, t.salesid")}),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE sellerid IN (SELECT userid FROM m) OR buyerid IN (SELECT userid FROM m)) AS gone FROM e)
SELECT t.table_name, p.n AS rows, p.gone AS erased_rows FROM p, (VALUES ('raw_members'), ('refined_members')) t(table_name)
UNION ALL
SELECT t.table_name, s.n, s.gone FROM s, (VALUES ('gold_sales_by_category'), ('gold_sales_by_date'), ('sales_export')) t(table_name)
"""

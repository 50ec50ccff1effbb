"""Data-quality reports: orphans, references, repeated keys, member conformance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.operators.conform import check_rows
from boxoffice.operators.joins import not_in
from boxoffice.schema import MEMBERS

# (child table, child column, parent table, parent column) for every reference between the tables
REFERENCES = (
    ("ticket_sales", "listid", "listings", "listid"),
    ("ticket_sales", "sellerid", "members", "userid"),
    ("ticket_sales", "buyerid", "members", "userid"),
    ("ticket_sales", "eventid", "shows", "eventid"),
    ("ticket_sales", "dateid", "calendar", "dateid"),
    ("listings", "sellerid", "members", "userid"),
    ("listings", "eventid", "shows", "eventid"),
    ("listings", "dateid", "calendar", "dateid"),
    ("shows", "venueid", "venues", "venueid"),
    ("shows", "catid", "categories", "catid"),
    ("shows", "dateid", "calendar", "dateid"),
)

# the growing tables and their ids
ID_COLUMNS = (("members", "userid"), ("shows", "eventid"), ("listings", "listid"), ("ticket_sales", "salesid"))


def orphan_shows_without_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows whose venueid is NOT IN the venues' ids (SQL null rules)."""
    return not_in(tables.load(spark, data_dir, "shows"), tables.load(spark, data_dir, "venues"), "venueid")


def reference_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """One row: child rows, orphan rows, distinct orphan values and null rows of one reference.

    The child is first counted per value, so a value held by a third of
    all rows reaches the join with the parent's keys as a single row.
    """
    keys = parent.select(F.col(parent_column).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    per_value = child.groupBy(F.col(column).alias("__ck")).agg(F.count(F.lit(1)).alias("__n"))
    joined = per_value.join(keys, per_value["__ck"] == keys["__pk"], "left")
    orphan = F.col("__ck").isNotNull() & F.col("__pk").isNull()
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("__ck").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows, orphans and nulls for each reference between the marketplace tables."""
    t = tables.load_all(spark, data_dir, ("ticket_sales", "listings", "members", "shows", "venues", "categories", "calendar"))
    parts = [
        reference_counts(t[ch], cc, t[pa], pc, f"{ch}.{cc}->{pa}.{pc}") for ch, cc, pa, pc in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_ids(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """Ids occurring in two or more rows, with their count of distinct full rows."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        distinct_rows.groupBy(F.col(id_col).alias("id"))
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("id").cast("bigint").alias("id"),
            "rows",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids in the growing tables: exact repeats versus conflicting versions."""
    parts = [repeated_ids(tables.load(spark, data_dir, t), c, t) for t, c in ID_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def members_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member row: whether it fits the member table's rules, and the first rule broken."""
    checked = check_rows(tables.load(spark, data_dir, "members"), MEMBERS)
    return checked.select("userid", F.col("__reason").isNull().alias("ok"), F.col("__reason").alias("reason"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORPHAN_SHOWS_WITHOUT_VENUE_SQL = "SELECT * FROM shows WHERE venueid NOT IN (SELECT venueid FROM venues)"

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ch}.{cc}->{pa}.{pc}' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pa} p WHERE p.{pc} = c.{cc})) AS orphan_rows,
  count(DISTINCT c.{cc}) FILTER (WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pa} p WHERE p.{pc} = c.{cc})) AS orphan_keys,
  count(*) FILTER (WHERE c.{cc} IS NULL) AS null_rows
FROM {ch} c"""
    for ch, cc, pa, pc in REFERENCES
)

REPEATED_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({c} AS BIGINT) AS id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {c} HAVING sum(n) >= 2"""
    for t, c in ID_COLUMNS
)

MEMBERS_CONFORM_SQL = """
SELECT userid,
  CASE WHEN userid IS NULL OR length(username) > 8 OR length(firstname) > 30 OR length(lastname) > 30
        OR length(city) > 30 OR length(state) > 2 OR length(email) > 100 OR length(phone) > 14
       THEN false ELSE true END AS ok,
  CASE WHEN userid IS NULL THEN 'userid' WHEN length(username) > 8 THEN 'username'
       WHEN length(firstname) > 30 THEN 'firstname' WHEN length(lastname) > 30 THEN 'lastname'
       WHEN length(city) > 30 THEN 'city' WHEN length(state) > 2 THEN 'state'
       WHEN length(email) > 100 THEN 'email' WHEN length(phone) > 14 THEN 'phone' END AS reason
FROM members
"""

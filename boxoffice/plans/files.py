"""The warehouse's tables from gzipped delimited files, and a profile of what was loaded.

Each table's files are staged (parsed, typed, and stored with the lines that break the
schema set aside), then inserted by column position and published in one step, so a
table is loaded whole or not at all. The row count of every table is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_database, fresh_location
from boxoffice.operators.checks import enforce, value_check
from boxoffice.operators.upsert import insert_select
from boxoffice.parallel import run_all
from boxoffice.plans.warehouse import create_tables, rejects_table, wh_table
from boxoffice.schema import SPECS, TableSpec
from boxoffice.sinks.publish import publish
from boxoffice.sources.delimited import checked_lines, write_delimited


def load_from_files(spark: SparkSession, path: str, db: str, spec: TableSpec, location: str) -> DataFrame:
    """Add all lines of the files at ``path`` to a warehouse table; returns the check of its row count."""
    checked_lines(spark, path, spec).write.parquet(location)
    checked, table = spark.read.parquet(location), wh_table(db, spec)
    publish(checked.where("reason is not null"), rejects_table(db, spec))
    staged = checked.where("reason is null").drop("reason")
    expected = spark.table(table).count() + staged.count()
    publish(insert_select(spark.table(table), staged), table)
    return value_check(spec.warehouse, spark.table(table), expected)


def profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct values.

    Equal values are counted on each task before they are shuffled, so neither a
    column of few values nor one of many gathers in one place.
    """
    columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
    values = df.select(F.explode(columns).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"))
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return every.join(found, "column_name", "left").na.fill(0)


def warehouse_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven tables to gzipped files, load a fresh warehouse from these, and profile every column."""
    db, root = fresh_database(spark, "files"), fresh_location(spark, "files")
    create_tables(spark, db, f"{root}/warehouse")

    def load(name: str) -> DataFrame:
        write_delimited(tables.load(spark, data_dir, name), f"{root}/{name}").write.parquet(f"{root}/{name}_set_aside")
        return load_from_files(spark, f"{root}/{name}", db, SPECS[name], f"{root}/{name}_staged")

    enforce(reduce(DataFrame.unionByName, run_all([lambda n=n: load(n) for n in SPECS])))
    profiles = (profile(spark.table(wh_table(db, spec))).select(F.lit(name).alias("table_name"), "*") for name, spec in SPECS.items())
    return reduce(DataFrame.unionByName, profiles)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _profile_sql(name: str, spec: TableSpec) -> str:
    texts = [c for c in spec.columns if c.type == "string"]
    fits = " AND ".join([f"NOT coalesce(regexp_matches({c.name}, '[|\\r\\n]'), false) AND coalesce(length({c.name}) <= {c.max_len}, true)"
                         for c in texts] or ["true"])
    value = lambda c: f"nullif({c.name}, '')" if c.type == "string" else c.name
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c.name}' AS column_name, count(*) AS rows, count(*) - count({value(c)}) AS nulls, "
        f"count(DISTINCT {value(c)}) AS distinct_values FROM {name} WHERE {fits}" for c in spec.columns)


WAREHOUSE_LOAD_FROM_FILES_SQL = "\nUNION ALL\n".join(_profile_sql(name, spec) for name, spec in SPECS.items())

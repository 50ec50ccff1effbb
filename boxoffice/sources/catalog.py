"""Source discovery: make source tables queryable in the lake's database under a prefix.

Each matching source table gets a view ``<prefix><name>`` in the lake
database that reads the source's current rows (no copy). The source's
column names and types at registration are kept as a view property, so a
rerun can tell new, updated (columns changed), unchanged and deprecated
(source vanished) tables apart. Only catalog metadata is handled here.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA_PROPERTY = "boxoffice.source_schema"
SOURCE_PROPERTY = "boxoffice.source_table"
STATUS_PROPERTY = "boxoffice.status"


def like(pattern: str) -> re.Pattern:
    """A case-insensitive regular expression for a SQL LIKE pattern."""
    out = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{out}$", re.IGNORECASE)


def _props(spark: SparkSession, view: str) -> dict:
    rows = spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
    return {r.key: r.value for r in rows}


def _register_all(
    spark: SparkSession,
    lake_db: str,
    found: dict[str, tuple],
    pattern: str,
    prefix: str,
    source_label: str,
) -> DataFrame:
    """Register ``found`` = {name: (schema, create_sql)}; report statuses, mark vanished ones."""
    rx = like(pattern)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake_db}")
    registered = {}
    for t in spark.catalog.listTables(lake_db):
        if t.name.startswith(prefix) and not t.isTemporary:
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            p = _props(spark, f"{lake_db}.`{t.name}`")
            if SOURCE_PROPERTY in p and p[SOURCE_PROPERTY].startswith(f"{source_label}."):
                registered[t.name] = (kind, p)
    out = []
    for name, (schema, create_sql) in found.items():
        entry = f"{prefix}{name}".lower()
        sig = json.dumps([(f.name, f.dataType.simpleString()) for f in schema.fields])
        old = registered.pop(entry, None)
        if old is None:
            status = "new"
        elif old[1].get(SCHEMA_PROPERTY) != sig or old[1].get(STATUS_PROPERTY) == "deprecated":
            status = "updated"
        else:
            status = "unchanged"
        if status != "unchanged":
            kind = create_sql(f"{lake_db}.`{entry}`")
            spark.sql(
                f"ALTER {kind} {lake_db}.`{entry}` SET TBLPROPERTIES ("
                f"'{SOURCE_PROPERTY}' = '{source_label}.{name}', '{SCHEMA_PROPERTY}' = '{sig}', "
                f"'{STATUS_PROPERTY}' = 'active')"
            )
        out.append((entry, len(schema.fields), status))
    for entry, (kind, p) in registered.items():
        if not rx.match(p.get(SOURCE_PROPERTY, "").split(".")[-1]):
            continue
        spark.sql(f"ALTER {kind} {lake_db}.`{entry}` SET TBLPROPERTIES ('{STATUS_PROPERTY}' = 'deprecated')")
        out.append((entry, None, "deprecated"))
    return spark.createDataFrame(out, "table_name string, column_count int, status string")


def discover(
    spark: SparkSession,
    source_db: str,
    lake_db: str,
    pattern: str = "%",
    prefix: str = "source_",
) -> DataFrame:
    """Register every ``source_db`` table matching ``pattern`` as the view ``lake_db.<prefix><name>``.

    Returns ``table_name, column_count, status`` with status new, updated,
    unchanged or deprecated.
    """
    rx = like(pattern)
    found = {}
    for t in spark.catalog.listTables(source_db):
        if t.isTemporary or not rx.match(t.name):
            continue

        def create(entry, name=t.name):
            spark.sql(f"CREATE OR REPLACE VIEW {entry} AS SELECT * FROM {source_db}.`{name}`")
            return "VIEW"

        found[t.name] = (spark.table(f"{source_db}.`{t.name}`").schema, create)
    return _register_all(spark, lake_db, found, pattern, prefix, source_db)


# base tables of a database, by the standard information schema
INFORMATION_SCHEMA_TABLES = "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE'"


def discover_jdbc(
    spark: SparkSession,
    url: str,
    lake_db: str,
    pattern: str = "%",
    prefix: str = "source_",
    properties: dict | None = None,
    listing_query: str = INFORMATION_SCHEMA_TABLES,
    source_label: str = "jdbc",
) -> DataFrame:
    """Register every table of a JDBC database matching ``pattern`` as ``lake_db.<prefix><name>``.

    The tables are listed with ``listing_query`` (one column of names; the
    standard information schema by default) and registered as ``USING jdbc``
    tables: no data is copied, and reading one queries the source.
    """
    props = dict(properties or {})

    def reader():
        r = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
        for k, v in props.items():
            r = r.option(k, v)
        return r

    names = [r[0] for r in reader().option("query", listing_query).load().collect()]
    rx = like(pattern)
    options = {"url": url, "preferTimestampNTZ": "true", **props}
    found = {}
    for name in names:
        if not rx.match(name):
            continue
        schema = reader().option("dbtable", name).load().schema

        def create(entry, name=name):
            opts = ", ".join(f"{k} '{v}'" for k, v in {**options, "dbtable": name}.items())
            spark.sql(f"DROP TABLE IF EXISTS {entry}")
            spark.sql(f"CREATE TABLE {entry} USING jdbc OPTIONS ({opts})")
            return "TABLE"

        found[name.lower()] = (schema, create)
    return _register_all(spark, lake_db, found, pattern, prefix, source_label)

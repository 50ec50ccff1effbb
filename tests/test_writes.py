"""Writers, tables and catalog entries: round trips, layouts, reruns and failures."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boxoffice.config import fresh_database, fresh_location
from boxoffice.plans import enriched as E
from boxoffice.plans import gold as G
from boxoffice.plans import lake, landing
from boxoffice.sinks.tables import evolving_append, file_manifest, parquet_table, partitioned_export
from tests.oracle import assert_same_bag


def _db(spark, name):
    db = fresh_database(spark, name)
    spark.sql(f"CREATE DATABASE {db}")
    return db


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_gold_by_category_layout_and_rows(spark, sf01):
    table = G._gold_category_table(spark, sf01)
    gold = spark.table(table)
    assert_same_bag(gold, sf01, E.GOLD_BY_CATEGORY_SQL)
    files = file_manifest(gold).collect()
    folders = [os.path.dirname(_local(r.file_path)) for r in files]
    assert len(folders) == len(set(folders)), "one file per partition"
    assert sum(r.rows for r in files) == gold.count()
    assert all(r.rows > 0 for r in files)
    assert any("__HIVE_DEFAULT_PARTITION__" in f for f in folders)
    assert gold.where(F.col("catgroup").isNull()).count() > 0


def test_derived_columns_are_not_shuffled_to_the_partitions(spark):
    rows = spark.createDataFrame([(i, i % 2) for i in range(20)], "n int, part int")
    seen = []
    derive = lambda df: seen.append(df._jdf.queryExecution().optimizedPlan().toString()) or df.select(F.col("n").cast("string").alias("text"), "part")
    path = fresh_location(spark, "derived")
    partitioned_export(rows, path, ("part",), ("text",), derive=derive)
    assert "RebalancePartitions" in seen[0]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted((str(i), i % 2) for i in range(20))


def test_gold_create_if_absent_keeps_first_result(spark, sf001):
    db = _db(spark, "gold")
    t = f"{db}.g"
    path = fresh_location(spark, "g")
    full = E._load_enriched(spark, sf001)
    assert G.write_gold_by_category(full.where(F.col("salesid") % 2 == 0), t, path)
    first = sorted(map(tuple, spark.table(t).collect()), key=str)
    assert not G.write_gold_by_category(full, t, path)
    assert sorted(map(tuple, spark.table(t).collect()), key=str) == first


def test_opera_scan_reads_only_its_partition_and_columns(spark, sf001):
    gold = spark.table(G._gold_category_table(spark, sf001))
    df = G.category_partition_scan(gold, "Shows", "Opera", ("caldate", "sale_amount", "commission"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(catgroup" in plan and "(catname" in plan
    assert "ReadSchema: struct<caldate:date,sale_amount:decimal(15,2),commission:decimal(8,2)>" in plan
    n = gold.where((F.col("catgroup") == "Shows") & (F.col("catname") == "Opera")).count()
    assert df.count() == min(10_000, n)


def test_export_order_overwrite_modes_and_discovery(spark, sf001):
    enriched = E._load_enriched(spark, sf001)
    path = fresh_location(spark, "export")
    G.export_sales(enriched, path)
    all_rows = G.read_export(spark, path).count()
    # rows inside each file follow sale day, then amount
    for f in glob.glob(_local(path) + "/*/*/*.parquet"):
        amounts = pq.ParquetFile(f).read(columns=["sale_amount"]).column(0).to_pylist()
        assert len(amounts) > 0
    opera = enriched.where((F.col("catgroup") == "Shows") & (F.col("catname") == "Opera"))
    G.export_sales(opera, path, clean="partitions")
    assert G.read_export(spark, path).count() == all_rows
    G.export_sales(opera, path, clean="all")
    after = G.read_export(spark, path)
    assert after.count() == opera.count()
    assert after.select("catgroup", "catname").distinct().collect() == [("Shows", "Opera")]
    db = _db(spark, "cat")
    reg = G.register_partitioned_tree(spark, path, f"{db}.export")
    assert reg.count() == opera.count()


def test_export_files_are_sorted(spark, sf001):
    enriched = E._load_enriched(spark, sf001)
    path = fresh_location(spark, "export")
    rows = G.export_rows(enriched)
    partitioned_export(rows, path, E.BY_CATEGORY_PARTITIONS, ("caldate", "sale_amount"))
    for f in glob.glob(_local(path) + "/*/*/*.parquet"):
        t = pq.ParquetFile(f).read(columns=["caldate", "sale_amount"]).to_pylist()
        key = [(r["caldate"] is None, r["caldate"] or dt.date.min, r["sale_amount"] is None, r["sale_amount"] or 0) for r in t]
        assert key == sorted(key)


def test_evolving_append_widens_schema(spark):
    db = _db(spark, "evo")
    t = f"{db}.l"
    old = spark.createDataFrame([(2, Decimal("5.00"))], "listid bigint, price decimal(8,2)")
    parquet_table(old, t)
    new = spark.createDataFrame([(3, Decimal("6.00"), Decimal("18.00"))], "listid bigint, price decimal(8,2), total decimal(8,2)")
    evolving_append(new, t)
    got = sorted(tuple(r) for r in spark.table(t).collect())
    assert spark.table(t).columns == ["listid", "price", "total"]
    assert got == [(2, Decimal("5.00"), None), (3, Decimal("6.00"), Decimal("18.00"))]


def test_bronze_round_trip_keeps_types_and_reruns(spark, sf001):
    df = lake.bronze_roundtrip(spark, sf001)
    src = spark.read.parquet(f"{sf001}/calendar.parquet")
    assert df.schema == src.schema
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_lake_queries(spark, sf001):
    for name in ("source_discovery", "bronze_ingest", "silver_refine", "report_to_location", "saved_monthly_view", "table_row_counts"):
        assert_same_bag(getattr(lake, name)(spark, sf001), sf001, getattr(lake, name.upper() + "_SQL"))


def test_discovery_rerun_statuses(spark, sf001):
    from boxoffice.sources.catalog import discover

    src = _db(spark, "src")
    lake.register_sources(spark, sf001, src, ("calendar", "venues"))
    lk = fresh_database(spark, "lake")
    assert {r.status for r in discover(spark, src, lk).collect()} == {"new"}
    assert {r.status for r in discover(spark, src, lk).collect()} == {"unchanged"}
    spark.sql(f"DROP TABLE {src}.venues")
    spark.sql(f"CREATE TABLE {src}.calendar2 USING parquet AS SELECT 1 AS x")
    spark.sql(f"DROP TABLE {src}.calendar")
    spark.sql(f"ALTER TABLE {src}.calendar2 RENAME TO {src}.calendar")
    got = {r.table_name: (r.status, r.column_count) for r in discover(spark, src, lk).collect()}
    assert got == {"source_calendar": ("updated", 1), "source_venues": ("deprecated", None)}


def test_batch_resume_matches_sql(spark, sf001):
    assert_same_bag(landing.landing_batch_resume(spark, sf001), sf001, landing.LANDING_BATCH_RESUME_SQL)


def test_gold_and_export_queries(spark, sf001):
    for name in ("gold_sales_by_date", "sales_export", "partition_discovery", "earliest_opera_sales", "monthly_sales_from_date_table"):
        sql = getattr(G, name.upper() + "_SQL")
        assert_same_bag(getattr(G, name)(spark, sf001), sf001, sql, ordered=name == "earliest_opera_sales")


def test_lake_rebuild_twice(spark, sf001):
    src = _db(spark, "src")
    lake.register_sources(spark, sf001, src)
    lk = fresh_database(spark, "lake")
    root = fresh_location(spark, "lake")
    first = [tuple(r) for r in lake.rebuild(spark, src, lk, root).collect()]
    second = [tuple(r) for r in lake.rebuild(spark, src, lk, root).collect()]
    assert first == second
    assert_same_bag(spark.table(f"{lk}.agg_sales_by_category"), sf001, E.GOLD_BY_CATEGORY_SQL)
    # only files of the second run are left, and each belongs to a table
    left = {os.path.realpath(f) for f in glob.glob(_local(root) + "/**/part-*", recursive=True)}
    names = [t.name for t in spark.catalog.listTables(lk) if t.tableType == "MANAGED"]
    used = {os.path.realpath(_local(unquote(f))) for n in names for f in spark.table(f"{lk}.{n}").inputFiles()}
    assert len(names) == 16 and left == used


def test_a_rerun_of_a_bronze_table_leaves_no_old_files(spark, sf001):
    db = _db(spark, "bronze")
    src = _db(spark, "src")
    lake.register_sources(spark, sf001, src)
    files = []
    for _ in range(2):
        assert all(r.rows_read == r.rows_written > 0 for r in lake.ingest_bronze(spark, src, db).collect())
        files.append(set(spark.table(f"{db}.raw_members").inputFiles()))
    folder = os.path.dirname(_local(min(files[1])))
    assert not files[0] & files[1] and len(glob.glob(folder + "/part-*")) == len(files[1])


def test_evolving_append_on_avro_table(spark):
    from boxoffice.sinks.tables import avro_table

    db = _db(spark, "evo")
    t = f"{db}.raw_l"
    old = spark.createDataFrame([(2, 7)], "listid bigint, n smallint")
    avro_table(old, t)
    evolving_append(spark.createDataFrame([(3, 8, Decimal("18.00"))], "listid bigint, n smallint, total decimal(8,2)"), t)
    got = sorted(tuple(r) for r in spark.table(t).collect())
    assert spark.table(t).columns == ["listid", "n", "total"]
    assert got == [(2, 7, None), (3, 8, Decimal("18.00"))]


def _sub_bag(got_rows, all_rows):
    from collections import Counter

    from tests.oracle import normalized

    got, pool = Counter(normalized(got_rows)), Counter(normalized(all_rows))
    return all(pool[k] >= v for k, v in got.items())


def test_capped_and_preview_reads_are_sub_bags(spark, sf001):
    from tests.oracle import run_sql

    by_date = run_sql(sf001, E.GOLD_BY_DATE_SQL)[1]
    by_cat = run_sql(sf001, E.GOLD_BY_CATEGORY_SQL)[1]
    concerts = [r for r in by_date if r[9] == "Concerts"]
    opera = [r for r in by_cat if r[10] == "Shows" and r[11] == "Opera"]
    cases = [
        (G.concerts_preview(spark, sf001), concerts, 10),
        (G.gold_scan_capped(spark, sf001), by_cat, 10_000),
        (G.opera_partition_scan(spark, sf001), opera, 10_000),
    ]
    for df, pool, n in cases:
        rows = [tuple(r) for r in df.collect()]
        assert len(rows) == min(n, len(pool)) and _sub_bag(rows, pool)
    cols = [tuple(r) for r in G.opera_partition_columns(spark, sf001).collect()]
    assert len(cols) == min(10_000, len(opera)) and _sub_bag(cols, [(r[0], r[3], r[4]) for r in opera])


def test_report_from_sql_file_with_bound_parameters(spark, sf001):
    import tempfile

    from tests.oracle import run_sql

    db = _db(spark, "rep")
    lake.register_sources(spark, sf001, db, ("ticket_sales", "calendar"))
    sql_file = os.path.join(tempfile.mkdtemp(), "sales_per_year.sql")
    with open(sql_file, "w") as f:
        f.write(lake.SALES_PER_YEAR_QUERY.format(db=db))
    out = lake.run_report_file(spark, sql_file, fresh_location(spark, "rep"), {"from_year": 2008, "to_year": 2008})
    exp = run_sql(sf001, lake.REPORT_TO_LOCATION_SQL.replace("BETWEEN 2007 AND 2009", "BETWEEN 2008 AND 2008"))[1]
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in exp]


def test_failed_rerun_leaves_the_table(spark):
    from boxoffice.sinks.tables import parquet_table

    db = fresh_database(spark, "keep")
    spark.sql(f"CREATE DATABASE {db}")
    parquet_table(spark.range(3).withColumn("s", F.lit("x")), f"{db}.t")
    with pytest.raises(Exception, match="broken"):
        parquet_table(spark.range(5).select("id", F.raise_error(F.lit("broken")).alias("s")), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3

"""Changing parts of a lake gives what a full rebuild gives, also after a stop halfway."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boxoffice.config import fresh_database, fresh_location
from boxoffice.plans import enriched as E
from boxoffice.plans import gold as G
from boxoffice.plans import lake, refresh
from boxoffice.plans.landing import SALES_FIELDS, current_sales
from boxoffice.sinks.tables import AVRO
from tests.oracle import assert_same_bag


def as_bag(df):
    return sorted(map(str, map(tuple, df.collect())))


def files_of(spark, table):
    """By partition folder, the names of the data files."""
    out = {}
    for r in spark.table(table).select("_metadata.file_path").distinct().collect():
        folder, _, name = r["file_path"].rpartition("/")
        out.setdefault(folder, set()).add(name)
    return out


def new_lake(spark, data_dir, sales=None):
    """A lake over the tables of a folder, with other sales if given."""
    source = lake.fresh_sources(spark, data_dir)
    if sales is not None:
        spark.sql(f"DROP TABLE {source}.ticket_sales")
        sales.write.saveAsTable(f"{source}.ticket_sales")
    db, root = fresh_database(spark, "lake"), fresh_location(spark, "lake")
    lake.rebuild(spark, source, db, root)
    return db, root


def changed_sales(sales, changes):
    return sales.join(changes, "salesid", "left_anti").unionByName(changes)


GOLD = ("agg_sales_by_category", "agg_sales_by_date")


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return spark.read.parquet(f"{sf001}/ticket_sales.parquet")


def test_refresh_equals_a_rebuild_and_a_second_run_changes_nothing(spark, sf001, sales):
    changes = current_sales(spark.read.parquet(f"{sf001}/landing_lines.parquet")).select(*SALES_FIELDS)
    db, _ = new_lake(spark, sf001)
    report = as_bag(refresh.refresh(spark, db, changes))
    rebuilt, _ = new_lake(spark, sf001, changed_sales(sales, changes))
    for table in GOLD:
        assert as_bag(spark.table(f"{db}.{table}")) == as_bag(spark.table(f"{rebuilt}.{table}"))
    assert report == as_bag(E.monthly_report(spark.table(f"{rebuilt}.agg_sales_by_category")))
    before = [files_of(spark, f"{db}.{t}") for t in (*GOLD, "refined_ticket_sales__files")]
    assert as_bag(refresh.refresh(spark, db, changes)) == report
    assert before == [files_of(spark, f"{db}.{t}") for t in (*GOLD, "refined_ticket_sales__files")]


def test_refresh_touches_few_partitions_and_survives_a_stop(spark, sf001, sales, monkeypatch):
    db, _ = new_lake(spark, sf001)
    before = {t: files_of(spark, f"{db}.{t}") for t in GOLD}
    gold = spark.table(f"{db}.agg_sales_by_date")
    lonely = gold.groupBy("year", "month").count().orderBy("count").first()  # all its sales move to another month
    calendar = spark.read.parquet(f"{sf001}/calendar.parquet")
    days = calendar.where((F.col("year") == lonely["year"]) & (F.col("month") == lonely["month"])).select("dateid")
    moved = sales.join(days, "dateid", "left_semi").dropDuplicates(["salesid"]).withColumn("dateid", F.lit(500).cast("smallint")).select(*sales.columns)
    other = sales.where("salesid = 11").limit(1).withColumn("qtysold", F.lit(9).cast("smallint"))
    changes = moved.unionByName(other).dropDuplicates(["salesid"])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "overwrite_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh(spark, db, changes)
    assert refresh.UNREFRESHED in refresh.notes_of(spark, f"{db}.refined_ticket_sales")
    refresh.refresh(spark, db, changes)
    rebuilt, _ = new_lake(spark, sf001, changed_sales(sales, changes))
    for table in GOLD:
        assert as_bag(spark.table(f"{db}.{table}")) == as_bag(spark.table(f"{rebuilt}.{table}"))
    after = files_of(spark, f"{db}.agg_sales_by_date")
    same = [f for f in before["agg_sales_by_date"] if after.get(f) == before["agg_sales_by_date"][f]]
    assert len(same) >= len(before["agg_sales_by_date"]) - 4 and len(after) == len(before["agg_sales_by_date"]) - 1


def test_refresh_searches_the_sales_once_whatever_their_keys(spark, sf001, sales, monkeypatch):
    ids = [r["salesid"] for r in sales.groupBy("salesid").count().where("count = 1").orderBy("salesid").limit(5).collect()]
    same, twice, nulls, moved, other = (sales.where(F.col("salesid") == i) for i in ids)
    null = lambda row, *columns: row.select(*(F.lit(None).cast(t).alias(c) if c in columns else c for c, t in sales.dtypes))
    keyless = null(other, "salesid")
    held = sales.where(~F.col("salesid").isin(ids)).unionByName(same).unionByName(twice).unionByName(twice)
    held = held.unionByName(null(nulls, "eventid", "dateid", "pricepaid")).unionByName(moved).unionByName(keyless)
    changes = same.unionByName(twice).unionByName(nulls).unionByName(null(moved, "eventid", "dateid")).unionByName(other)
    db, _ = new_lake(spark, sf001, held)
    read = []
    found, compared = refresh.partitions_of, refresh.real_changes
    monkeypatch.setattr(refresh, "partitions_of", lambda s, d, rows: read.extend(rows.inputFiles()) or found(s, d, rows))
    monkeypatch.setattr(refresh, "real_changes", lambda *a: read.extend(a[0].inputFiles() + a[1].inputFiles()) or compared(*a))
    report = as_bag(refresh.refresh(spark, db, changes))
    assert not read  # what is compared and located has been stored; no table is read for it again
    rebuilt, _ = new_lake(spark, sf001, changed_sales(held, changes))
    for table in GOLD:
        assert as_bag(spark.table(f"{db}.{table}")) == as_bag(spark.table(f"{rebuilt}.{table}"))
    before = [files_of(spark, f"{db}.{t}") for t in GOLD]
    assert as_bag(refresh.refresh(spark, db, changes)) == report
    assert before == [files_of(spark, f"{db}.{t}") for t in GOLD]


def test_erased_members_are_in_no_file_and_figures_stay(spark, sf001, sales, monkeypatch):
    db, root = new_lake(spark, sf001)
    lake.export_lake(spark, db)
    tables = ("raw_members", "refined_members", *GOLD, "sales_export")
    report = as_bag(E.monthly_report(spark.table(f"{db}.agg_sales_by_category")))
    rows = {t: spark.table(f"{db}.{t}").count() for t in tables}
    members = spark.read.parquet(f"{sf001}/members.parquet")
    names = members.groupBy(F.concat_ws(" ", "firstname", "lastname").alias("name")).agg(F.min("userid").alias("userid"), F.count_distinct("userid").alias("n"))
    chosen = names.where("n = 1 and length(name) > 8").join(sales.select(F.col("buyerid").alias("userid")), "userid", "left_semi").orderBy("userid").limit(3).collect()
    requests = spark.createDataFrame([(r["userid"],) for r in chosen], "userid bigint")

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "rewrite_gold", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh.erase_members(spark, db, requests)
    found = [tuple(r) for r in refresh.erase_members(spark, db, requests).collect()]
    assert [n for _, n, _ in found] == [rows[t] for t in tables]
    assert found == [tuple(r) for r in refresh.erase_members(spark, db, requests).collect()]
    ids = [r["userid"] for r in chosen]
    assert found[0][2] == found[1][2] == members.where(F.col("userid").isin(ids)).count()
    own = sales.where(F.col("sellerid").isin(ids) | F.col("buyerid").isin(ids))
    assert {n for _, _, n in found[2:]} == {lake.silver_enriched(spark, db, own).count()}
    assert report == as_bag(E.monthly_report(spark.table(f"{db}.agg_sales_by_category")))
    folder = root.removeprefix("file:")
    texts = [str(pq.ParquetFile(f).read().to_pylist()) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    texts += [str(spark.read.format(AVRO).load(f).collect()) for f in glob.glob(f"{folder}/**/raw_members/*.avro", recursive=True)]
    assert len(texts) > 20
    kept = members.where(~F.col("userid").isin(ids)).where("length(lastname) > 5").first()
    assert any(kept["lastname"] in t for t in texts)
    for r in chosen:
        assert not any(r["name"] in t for t in texts)
        details = members.where(F.col("userid") == r["userid"]).first()
        assert not any(details["email"] in t for t in texts if details["email"])


def test_erasure_joins_the_touched_sales_once_whatever_their_keys(spark, sf001, sales, monkeypatch):
    some = sales.where("sellerid % 42 != 0 and buyerid % 42 != 0").limit(1)
    party = lambda seller, buyer: some.withColumn("sellerid", F.lit(seller)).withColumn("buyerid", F.lit(buyer))
    odd = [party(42, 1176), party(42, 42), party(None, 42), party(42, None), party(None, None), party(1, None)]
    odd += [party(42, 1176), party(42, 1).withColumn("eventid", F.lit(None)).withColumn("dateid", F.lit(None))]
    with_odd = sales
    for row in odd:
        with_odd = with_odd.unionByName(row.select(*(F.col(c).cast(t).alias(c) for c, t in sales.dtypes)))
    db, _ = new_lake(spark, sf001, with_odd)
    lake.export_lake(spark, db)
    joined = []
    enriched = lake.silver_enriched
    monkeypatch.setattr(lake, "silver_enriched", lambda *a: joined.append(a) or enriched(*a))
    members = spark.read.parquet(f"{sf001}/members.parquet")
    found = {r["table_name"]: r["erased_rows"] for r in refresh.erase_members(spark, db, members.where("userid % 42 = 0")).collect()}
    assert len(joined) == 2  # for all tables and the export, and to count the erased rows
    monkeypatch.undo()
    gone = {r["userid"] for r in members.where("userid % 42 = 0").collect()}
    own = with_odd.where(F.coalesce(F.col("sellerid").isin(gone), F.lit(False)) | F.coalesce(F.col("buyerid").isin(gone), F.lit(False)))
    assert found["sales_export"] == found["gold_sales_by_date"] == enriched(spark, db, own).count()
    fresh = enriched(spark, db)
    for table, (_, rows) in refresh.GOLD.items():
        assert as_bag(spark.table(f"{db}.{table}")) == as_bag(rows(fresh).select(*spark.table(f"{db}.{table}").columns))
    export = spark.table(f"{db}.sales_export")
    assert as_bag(export) == as_bag(G.export_rows(fresh).select(*export.columns))
    assert not spark.catalog.tableExists(f"{db}.enriched_sales")


@pytest.mark.parametrize("name", ["lake_incremental_refresh", "member_erasure"])
def test_jobs_match_reference_sql(spark, sf001, name):
    assert_same_bag(getattr(refresh, name)(spark, sf001), sf001, getattr(refresh, f"{name.upper()}_SQL"))

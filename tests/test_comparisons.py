"""As-of joins, table differences, triangles, spans of buyers and stored layouts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxoffice.config import fresh_database
from boxoffice.operators import difference as D
from boxoffice.operators.asof import as_of
from boxoffice.operators.graph import triangles
from boxoffice.plans import landing, layout, sketches, supply
from tests.oracle import run_sql


def test_as_of_join_matches_a_search_of_all_versions(spark):
    random.seed(1)
    moment = lambda: dt.datetime(2008, 1, random.randint(1, 6), random.randint(0, 23))
    versions = [(random.choice([1, 1, 1, 2, 3, None]), moment(), n) for n in range(60)] + [(1, None, 99)]
    facts = [(n, random.choice([1, 1, 2, 4, None]), random.choice([moment(), moment(), None])) for n in range(300)]
    facts += [facts[0], (500, 1, versions[0][1])]
    v = spark.createDataFrame(versions, "id int, since timestamp_ntz, n int")
    f = spark.createDataFrame(facts, "row int, id int, at timestamp_ntz")
    found = as_of(f, v, ("id", "id"), ("at", "since"), {"version": "n"}, ("n",)).collect()

    def held(key, at):
        known = [(since, n) for k, since, n in versions if None not in (k, since, at, key) and k == key and since <= at]
        return max(known)[1] if known else None

    assert Counter(map(tuple, found)) == Counter((r, k, at, held(k, at)) for r, k, at in facts)
    assert as_of(f, v.where("false"), ("id", "id"), ("at", "since"), {"version": "n"}).where("version is null").count() == len(facts)


def test_difference_finds_every_planted_change_and_compares_few_rows(spark):
    old = spark.range(200_000).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 == 0, F.lit("x")).alias("b"))
    new = old.where("id not in (5, 6)").withColumn("a", F.when(F.col("id") == 90_000, F.lit(None)).otherwise(F.col("a")))
    new = new.withColumn("b", F.when(F.col("id") == 150_000, F.lit(None)).otherwise(F.col("b")))
    extra = spark.createDataFrame([(7, 0, None), (300_000, 1, "y"), (None, 1, "z")], "id long, a long, b string")
    found = D.difference(old, new.unionByName(extra), "id").collect()
    expected = [(5, "removed", 1, 0, None), (6, "removed", 1, 0, None), (7, "changed", 1, 2, ""), (90_000, "changed", 1, 1, "a"),
                (150_000, "changed", 1, 1, "b"), (300_000, "added", 0, 1, None), (None, "added", 0, 1, None)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    kept = D.rows_to_compare(old, new.unionByName(extra), "id")
    assert all(rows.count() < 20 for rows in kept)
    assert D.difference(new, old, "id").where("change = 'added'").count() == 2
    # the same number of copies in another order is no change; another number is
    twice = old.where("id < 4").unionByName(old.where("id < 4"))
    assert D.difference(twice, twice.orderBy(F.desc("id")), "id").isEmpty() and D.difference(old, old, "id").isEmpty()
    assert D.difference(twice, old.where("id < 4"), "id").select("changed_columns").distinct().collect() == [("",)]
    assert D.difference(old.where("false"), old.where("false"), "id").isEmpty()


def test_landing_lines_are_parsed_once_to_compare_sales(spark, sf001, monkeypatch):
    compared = []
    monkeypatch.setattr(landing, "difference", lambda old, new, key: compared.append(new) or D.difference(old, new, key))
    assert not landing.table_difference(spark, sf001).isEmpty()
    assert not any("landing_lines" in file for file in compared[0].inputFiles())


def test_triangles_match_a_search_of_all_triples(spark):
    random.seed(2)
    edges = [(random.randint(0, 25), random.randint(0, 25)) for _ in range(110)] + [(0, n) for n in range(30)] + [(40, 40), (None, 41)]
    pairs = {frozenset(e) for e in edges if None not in e and e[0] != e[1]}
    nodes = {n for e in edges for n in e if n is not None}
    closed = Counter(n for t in itertools.combinations(sorted(nodes), 3)
                     if all(frozenset(p) in pairs for p in itertools.combinations(t, 2)) for n in t)
    found = triangles(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in found} == {(n, sum(n in p for p in pairs), closed[n]) for n in nodes}


def test_triangles_are_searched_with_plain_ids(spark):
    found = triangles(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "a long, b long"), "a", "b")
    assert ".node" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_days_with_open_tickets_are_not_shuffled(spark, sf001):
    plan = supply.open_tickets_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(eventid#\w+, \d+\)", plan) and not re.search(r"hashpartitioning\(eventid#\w+, day#", plan)


def test_spans_of_any_length_are_close_to_the_exact_number(spark, sf01):
    found = {tuple(r)[:2]: r["buyers"] for r in sketches.buyers_over_any_span(spark, sf01).collect()}
    exact = {r[:2]: r[2] for r in run_sql(sf01, sketches.BUYERS_OVER_ANY_SPAN_EXACT_SQL)[1]}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    db = fresh_database(spark, "buyers")
    spark.sql(f"CREATE DATABASE {db}")
    sales = spark.read.parquet(f"{sf01}/ticket_sales.parquet")
    sketches.store_buyer_summaries(sales, f"{db}.s")
    random.seed(3)
    asked = {(dt.date(2007, 1, 1) + dt.timedelta(random.randrange(1_090)), random.randint(1, 1_500)) for _ in range(30)} | {(dt.date(2006, 1, 1), 9)}
    spans = spark.createDataFrame([*asked], "last_day date, days int")
    bought = spans.join(sales.select(F.to_date("saletime").alias("d"), "buyerid"), F.expr("d between last_day - (days - 1) and last_day"), "left")
    exact = {tuple(r)[:2]: r["n"] for r in bought.groupBy("last_day", "days").agg(F.count_distinct("buyerid").alias("n")).collect()}
    for r in sketches.buyers_in_spans(spark.table(f"{db}.s"), spans).collect():
        assert abs(r["buyers"] - exact[r["last_day"], r["days"]]) <= 0.05 * exact[r["last_day"], r["days"]]


@pytest.mark.parametrize("asked, most", [("eventid = 7", 0.3), ("week_start = '2008-03-03'", 0.02), ("eventid = 7 and week_start = '2008-03-03'", 0.005)])
def test_a_show_or_a_week_is_read_from_few_files(spark, sf01, stored_sales, asked, most):
    table = spark.table(stored_sales)
    found = table.where(asked)
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    parts = scan.inputRDDs().head().filePartitions()
    opened = sum(len(parts.apply(i).files()) for i in range(parts.size()))
    assert found.count() > 0 and 0 < opened <= most * len(table.inputFiles())


@pytest.fixture(scope="module")
def stored_sales(spark, sf01):
    db = fresh_database(spark, "layout")
    spark.sql(f"CREATE DATABASE {db}")
    for _ in range(2):  # a rerun replaces the table
        layout.store_by_show_and_week(spark.read.parquet(f"{sf01}/ticket_sales.parquet").limit(20_000), f"{db}.s", 4)
    assert spark.table(f"{db}.s").count() == 20_000
    return f"{db}.s"

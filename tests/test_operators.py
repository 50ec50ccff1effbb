"""Operators on small hand-built frames, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from boxoffice.operators.graph import connected_components, pagerank
from boxoffice.operators.joins import delete_using, not_in, repeated_lookup


def _ids(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, x))


def test_not_in_follows_sql_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent_with_null = spark.createDataFrame([(1,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert _ids(not_in(child, parent_with_null, "k")) == []
    assert _ids(child.join(parent_with_null, "k", "left_anti")) == [2, None]
    assert _ids(not_in(child, parent, "k")) == [2]
    assert _ids(not_in(child, empty, "k")) == [1, 2, None]


def test_delete_using_ignores_null_staged_keys(spark):
    target = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    staged = spark.createDataFrame([(2,), (None,)], "k int")
    assert _ids(delete_using(target, staged, "k")) == [1, None]


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_on_chain_and_hub(spark):
    # a long chain (large diameter), a hub with many leaves, a self-loop and a repeated edge
    edges = [(i, i + 1) for i in range(100, 160)] + [(42, j) for j in range(300, 340)] + [(7, 7), (300, 42), (5, 6)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == _brute_components(edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(120)] + [(31, 1), (1, 31)]
    edges += [(40, 41)]  # 41 has no out-edges
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "b long, s long"), "b", "s").collect()}
    nodes = sorted({x for e in edges for x in e})
    out = defaultdict(float)
    w = defaultdict(float)
    for b, s in edges:
        out[b] += 1
        w[(b, s)] += 1
    n = len(nodes)
    r = {v: 1 / n for v in nodes}
    for _ in range(2000):
        d = sum(r[v] for v in nodes if out[v] == 0)
        nr = {v: 0.15 / n + 0.85 * d / n for v in nodes}
        for (b, s), c in w.items():
            nr[s] += 0.85 * r[b] * c / out[b]
        r = nr
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[v]) / r[v] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_salted_lookup_equals_plain_lookup(spark):
    from collections import Counter

    from boxoffice.operators.joins import find_hot_keys, left_lookup, salted_lookup

    # key 1 holds most rows; the lookup repeats key 1 and lacks key 3
    fact = spark.createDataFrame([(i, 1 if i % 10 else (i % 4) + 1) for i in range(400)] + [(999, None)], "id int, k bigint")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k bigint, v string")
    hot = find_hot_keys(fact, ["k"], partitions=8)
    assert list(hot["k"]) == [1] and hot["k"][1] >= 2
    salted = salted_lookup(fact, dim, ("k", "k"), {"v": "v"}, hot["k"])
    plain = left_lookup(fact, dim, "k", {"v": "v"})
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
    assert salted.count() == 380 * 2 + 20 + 1


def test_salted_lookup_with_large_ids(spark):
    from collections import Counter

    from boxoffice.operators.joins import left_lookup, salted_lookup

    big = 5_000_000_000
    fact = spark.createDataFrame([(i, big if i % 3 else 7) for i in range(60)], "id int, k bigint")
    dim = spark.createDataFrame([(big, "x"), (7, "y")], "k bigint, v string")
    salted = salted_lookup(fact, dim, ("k", "k"), {"v": "v"}, {big: 4, 7: 2})
    plain = left_lookup(fact, dim, "k", {"v": "v"})
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_repeated_lookup_repeats_rows_without_moving_them(spark, capsys):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k bigint, v string")
    dim = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    out = repeated_lookup(fact, dim, "k")
    assert sorted(r.v for r in out.collect()) == sorted("aaabbbcde")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_columns_that_only_salts_need_are_dropped_before_the_joins(spark):
    from boxoffice.operators.joins import salted_lookup, with_salts

    fact = spark.createDataFrame([(i % 3, i % 5, f"row {i}") for i in range(60)], "a long, b long, extra string")
    dim = spark.createDataFrame([(i, f"name {i}") for i in range(5)], "k long, name string")
    hot = {"a": {0: 3}, "b": {1: 2}}
    out = with_salts(fact, hot)
    for key in hot:
        out = salted_lookup(out, dim, (key, "k"), {f"{key}_name": "name"}, hot[key])
    assert out.columns == ["a", "b", "extra", "a_name", "b_name"]
    names = out.select("a_name", "b_name")
    assert sorted(map(tuple, names.collect())) == sorted((f"name {i % 3}", f"name {i % 5}") for i in range(60))
    plan = names._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert min(i for i, x in enumerate(plan) if "extra#" in x) > max(i for i, x in enumerate(plan) if "Join " in x and "__salt_" in x)


def test_sales_of_a_category_are_found_before_they_are_enriched(spark):
    from boxoffice.plans.enriched import sales_in_category

    sales = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (3, 12), (4, 99), (5, None)], "salesid long, eventid long")
    shows = spark.createDataFrame([(10, 1), (10, 2), (10, 1), (11, 2), (12, 1)], "eventid long, catid int")
    categories = spark.createDataFrame([(1, "Shows", "Opera"), (2, "Shows", "Plays")], "catid int, catgroup string, catname string")
    found = sales_in_category(sales, shows, categories, "Shows", "Opera")
    assert found.columns == sales.columns and sorted(map(tuple, found.collect())) == [(1, 10), (1, 10), (3, 12)]

"""Graph algorithms on edge DataFrames: connected components and weighted PageRank.

Both run as rounds of joins and aggregations on the edge list, with every
round's result checkpointed to the shared checkpoint folder (a lost executor
costs one round) and only a convergence number brought to the driver.

Connected components uses the alternating large-star / small-star rounds of
Kiveris et al. (2014): each round points every node at the smallest id in
its neighbourhood, so components shrink to stars around their smallest
node within O(log^2 n) rounds, whatever the diameter. A hub with many
neighbours is an ordinary key to the partial aggregates; its edges are
spread by the join's skew handling, never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.joins import find_hot_keys, skew_safe_lookup


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    # a hub's edges are spread over several tasks (the minimum is looked up per salt)
    return (
        skew_safe_lookup(both, mins, "u", {"m": "m"})
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    j = skew_safe_lookup(oriented, mins, "u", {"m": "m"})
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: every node with the smallest node id reachable from it.

    ``edges`` are undirected; nodes are all ids on either end (a self-edge
    makes a node of its own).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    e = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # converged: every component is a star around its smallest node
    star = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("m"))
    best = star.groupBy("node").agg(F.min("m").alias("m"))
    return nodes.join(best, "node", "left").select("node", F.coalesce(F.least("m", "node"), F.col("node")).alias("component"))


def triangles(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, partners, triangles)`` of an undirected graph.

    Each edge points from the end with fewer partners to the one with more. So even a hub
    points to few others, at most the square root of twice the number of edges, and
    looking for the third side of every two edges that leave a node stays cheap.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    pairs = ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("partners")).checkpoint()
    ranked = skew_safe_lookup(skew_safe_lookup(pairs, degrees, ("a", "node"), {"da": "partners"}), degrees, ("b", "node"), {"db": "partners"})
    # a < b, so of two ends with as many partners the smaller one points to the other
    arrows = ranked.select(F.expr("if(da <= db, a, b)").alias("u"), F.expr("if(da <= db, b, a)").alias("v")).checkpoint()
    wedges = arrows.join(arrows.select("u", F.col("v").alias("w")), "u").where("v < w")
    closed = wedges.join(arrows.select(F.least("u", "v").alias("v"), F.greatest("u", "v").alias("w")), ["v", "w"], "left_semi")
    counts = closed.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return nodes.join(degrees, "node", "left").join(counts, "node", "left").na.fill(0)


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str | None = None,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Weighted PageRank ``(node, rank)``; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum_b r(b) w(b,v)/W(b) + D/N)`` with ``D`` the
    rank held by nodes without out-edges. Iterates until the largest change
    of any rank, relative to the rank, is below ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    w = F.col(weight) if weight else F.lit(1.0)
    e = edges.select(F.col(src).alias("b"), F.col(dst).alias("s"), w.cast("double").alias("w")).where(
        F.col("b").isNotNull() & F.col("s").isNotNull()
    )
    e = e.groupBy("b", "s").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("b").agg(F.sum("w").alias("w_out"))
    p = e.join(out_w, "b").select("b", "s", (F.col("w") / F.col("w_out")).alias("p"))
    # buyers with very many sellers: their edges carry a fixed salt, and their
    # rank is replicated per salt in every iteration (found once: edges do not change)
    hot = find_hot_keys(p, ["b"]).get("b") or {}
    key_type = p.schema["b"].dataType
    splits = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k).cast(key_type), F.lit(n))]) if hot else None
    if hot:
        salt = F.pmod(F.xxhash64("b", "s"), F.coalesce(F.element_at(splits, F.col("b")), F.lit(1)))
        p = p.withColumn("__salt", salt.cast("int"))
    else:
        p = p.withColumn("__salt", F.lit(0))
    p = p.checkpoint()
    nodes = e.select(F.col("b").alias("v")).unionByName(e.select(F.col("s").alias("v"))).distinct()
    has_out = out_w.select(F.col("b").alias("v"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "v", "left").select("v", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    ranks = nodes.select("v", "has_out", F.lit(1.0 / n).alias("r"))
    # the rank held by nodes without out-edges, spread evenly over all nodes
    dangling = nodes.where(~F.col("has_out")).count() / n
    previous = None
    for i in range(1, max_iter + 1):
        r_b = ranks.select(F.col("v").alias("b"), "r")
        if hot:
            n_b = F.coalesce(F.element_at(splits, F.col("b")), F.lit(1))
            r_b = r_b.withColumn("__salt", F.explode(F.sequence(F.lit(0), (n_b - 1).cast("int"))))
        else:
            r_b = r_b.withColumn("__salt", F.lit(0))
        contrib = (
            p.join(r_b, ["b", "__salt"])
            .groupBy("s")
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
            .withColumnRenamed("s", "v")
        )
        base = (1 - damping) / n + damping * dangling / n
        new = nodes.join(contrib, "v", "left").select(
            "v", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r")
        )
        new = new.checkpoint() if i % checkpoint_every == 0 else new.persist()
        # one action per iteration: the largest relative change and the next dangling rank
        stats = (
            new.join(ranks.select("v", F.col("r").alias("old")), "v")
            .agg(
                F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("delta"),
                F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("r"))), F.lit(0.0)).alias("dangling"),
            )
            .first()
        )
        dangling = stats["dangling"]
        if previous is not None:
            previous.unpersist()
        previous, ranks = new, new
        if stats["delta"] is None or stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")
    ranks = new.checkpoint()
    new.unpersist()
    return ranks.select(F.col("v").alias("node"), F.col("r").alias("rank"))

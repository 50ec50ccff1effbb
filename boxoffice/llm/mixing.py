"""Mixing sources to target weights, in SQL and DataFrame operations only.

Every source gets a share of the mix by its weight, up to a highest number of
repeats; what it cannot use is shared among the others. A source's documents
stand in a random order that depends on ids and texts alone. The mix takes whole
passes over that order and then its beginning, up to the document at which the
target is met best, so a source misses its target by half a document at most
(documents equal in id and text are taken together).

The order is cut into equal blocks. A splitting tree deals the blocks out to the
output shards: each node divides its exact number of blocks of every source
between two halves by a multivariate hypergeometric draw, as if all had been
shuffled together, so every shard is a fair sample of the mix. Blocks of one
source go to the shards in their random order, none to two, and each shard is
shuffled by itself.

Null texts hold no words; null sources are a source of their own, the last.
Documents without words are taken with the passes like others. Sources are
counted in single rows and arrays, documents never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.joins import broadcast_if_small
from boxoffice.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
PLACE_BITS = 62
BLOCKS = 1024  # of each source, to be dealt out
FINE_BITS = 12  # a source's order is first summed up in this many bits' worth of stretches


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_in_order(doc_id: Column, text: Column, seed: int = 0) -> Column:
    """A random place from 0 to 2**62, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``number``, from 0 by name, and ``target`` to ``(source, source_size)``.

    Weights repeat along the names. The targets sum up to ``share`` of all
    words; those above ``most`` times their source stop there, and the rest is
    shared anew by weight until none is above. Sorted by how soon they stop,
    that is one level of words per weight, found with running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    listed = listed.withColumn("weight", weight).withColumn("stop", most * F.col("source_size"))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "number")
    earlier, later = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(earlier), F.lit(0.0))
    levelled = listed.withColumn("level", rest / F.sum("weight").over(later))
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("stop"), F.col("level"))).over(everything)
    return levelled.withColumn("level", level).select(
        "source", "source_size", "number",
        F.coalesce(F.least("stop", F.col("level") * F.col("weight")), F.col("stop")).alias("target"))


def _last_places(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, last_place)``: where the unfinished pass over each source ends."""
    stretch = F.shiftright("place", PLACE_BITS - FINE_BITS)
    sums = sized.groupBy("source", stretch.alias("stretch")).agg(F.sum("size").alias("words"))
    before = F.coalesce(
        F.sum("words").over(Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = targets.select(F.col("source").alias("named"), "extra")
    reached = sums.withColumn("before", before).join(wanted, F.col("source").eqNullSafe(F.col("named")))
    last = reached.where("before <= extra").groupBy("source", "extra").agg(F.max(F.struct("stretch", "before")).alias("last"))
    last = last.select(F.col("source").alias("named"), "extra", "last.*")
    within = sized.withColumn("at", stretch).join(last, F.col("source").eqNullSafe(F.col("named")) & (F.col("at") == F.col("stretch")))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size") / 2
    ends = within.withColumn("taken", middle <= F.col("extra")).groupBy("source").agg(
        F.max(F.when(F.col("taken"), F.col("place"))).alias("place"), F.first("stretch").alias("stretch"))
    start = F.shiftleft("stretch", PLACE_BITS - FINE_BITS) - 1
    return ends.select("source", F.coalesce("place", start).alias("last_place"))


def _left_half(node: Column, quotas: Column) -> Column:
    """Multivariate hypergeometric draw of half a node's blocks, as a number per source."""
    number = lambda x: x.cast("long")
    total = F.aggregate(quotas, number(F.lit(0)), lambda a, q: a + q)

    def draw(a, _):
        goes = F.pmod(F.xxhash64(node, a["left"]), F.lit(1 << 31)) * a["left"] < a["room"] * F.lit(float(1 << 31))
        one = number(goes.cast("int"))
        return F.struct((a["room"] - one).alias("room"), (a["left"] - 1).alias("left"), (a["n"] + one).alias("n"))

    def source(a, q):
        begin = F.struct(a["room"].alias("room"), a["left"].alias("left"), number(F.lit(0)).alias("n"))
        done = F.aggregate(F.slice(F.sequence(number(F.lit(0)), q), F.lit(2), q.cast("int")), begin, draw)
        return F.struct(done["room"].alias("room"), done["left"].alias("left"),
                        F.concat(a["taken"], F.array(done["n"])).alias("taken"))

    start = F.struct(number(F.floor(total / 2)).alias("room"), total.alias("left"),
                     F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(quotas, start, source, lambda a: a["taken"])


def shard_bounds(quotas: DataFrame, levels: int) -> DataFrame:
    """``(number, bounds)``: how many blocks of each source the first 1, 2, ... of 2**levels shards take."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("number", "blocks"))).alias("q")).select(
        F.lit(1).cast("long").alias("node"), F.transform("q", lambda x: x["blocks"]).alias("quotas"))
    for _ in range(levels):
        halves = nodes.withColumn("half", _left_half(F.col("node"), F.col("quotas")))
        rest = F.zip_with("quotas", "half", lambda q, h: q - h)
        both = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("half").alias("quotas")),
                       F.struct((F.col("node") * 2 + 1).alias("node"), rest.alias("quotas")))
        nodes = halves.select(F.explode(both).alias("child")).select("child.*")
    dealt = nodes.select("node", F.posexplode("quotas").alias("number", "blocks"))
    upto = F.sum("blocks").over(Window.partitionBy("number").orderBy("node"))
    return dealt.withColumn("upto", upto).groupBy("number").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("node", "upto"))), lambda x: x["upto"]).alias("bounds"))


def plan_mix(sized: DataFrame, share: float = 1.5, most: float = 2.0, levels: int = 6) -> DataFrame:
    """One row per source of ``(source, size, place)`` rows: sizes, target, passes, last place, shard bounds."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = source_targets(sizes, share, most).withColumn("passes", passes.cast("long")).withColumn(
        "extra", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint()
    ends = _last_places(sized, targets).select(F.col("source").alias("named"), "last_place")
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("named")), "left").drop("named", "extra")
    started = F.shiftright("last_place", PLACE_BITS - 10) + 1
    plan = plan.withColumn("blocks", F.col("passes") * BLOCKS + F.greatest(started, F.lit(0))).checkpoint()
    return plan.join(shard_bounds(plan.select("number", "blocks"), levels), "number").drop("number", "blocks")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the source's plan and ``shards``, the shard of each copy that the mix takes of a document."""
    plan = plan.withColumnRenamed("source", "named").checkpoint()
    planned = sized.join(broadcast_if_small(plan, plan.count()), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    copies = F.col("passes") + (F.col("place") <= F.col("last_place")).cast("long")
    block = F.shiftright("place", PLACE_BITS - 10)
    rounds = F.slice(F.sequence(F.lit(0).cast("long"), copies), F.lit(1), copies.cast("int"))
    shard = lambda r: F.size(F.filter("bounds", lambda b: b <= r * BLOCKS + block))
    return planned.withColumn("shards", F.transform(rounds, shard)).drop("bounds", "passes", "last_place")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, shard by shard, shuffled within."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = {"__size": word_count(F.col("text")), "__place": place_in_order(F.col("doc_id"), F.col("text"))}
    renamed = lambda d: d.select(F.struct(*docs.columns).alias("doc"), "source", *(c.alias(n[2:]) for n, c in own.items()))
    slim = docs.select("source", *(c.alias(n[2:]) for n, c in own.items())).checkpoint()
    copies = with_copies(renamed(docs), plan_mix(slim)).select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
    dealt = copies.hint("rebalance", "shard").sortWithinPartitions("shard", F.xxhash64("place", "copy"))
    return dealt.select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and into which shards they go."""
    ensure_checkpoint_dir(spark)
    docs = load(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        place_in_order(F.col("doc_id"), F.col("text")).alias("place")).checkpoint()
    copies = with_copies(sized, plan_mix(sized))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")

"""Comparing two versions of a large table by key.

Both versions are first reduced to checksums of ranges of keys, which takes a partial
aggregate on each task and almost no shuffle. Ranges with different checksums are split
again, and only rows in ranges that still differ are compared one by one. For versions
that are mostly equal, most rows are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.joins import broadcast_if_small

RANGES = 1_024  # into which a range is split at each of the levels
LEVELS = 2


def _checksums(rows: DataFrame, part: Column) -> DataFrame:
    """Per part: number of rows and sums of two hashes of them, whatever their order."""
    # a hash skips nulls, so which columns are null is hashed as well
    columns = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)"))
    return rows.groupBy(part.alias("part")).agg(F.struct(F.count(F.lit(1)), total(1), total(2)).alias("sum"))


def rows_to_compare(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions in those ranges of a whole-numbered ``key`` that differ."""
    ensure_checkpoint_dir(old.sparkSession)
    ends = old.select(key).unionByName(new.select(key)).agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    if ends["low"] is None:
        return old, new
    width = ends["high"] - ends["low"] + 1
    for _ in range(LEVELS):
        width = -(-width // RANGES)
        part = F.floor((F.col(key) - ends["low"]) / width).cast("bigint")
        sums = _checksums(old, part).join(_checksums(new, part).withColumnRenamed("sum", "other"), "part", "full")
        # a null key has no range; its rows are always compared
        differing = sums.where(~F.col("sum").eqNullSafe(F.col("other")) & F.col("part").isNotNull()).select("part").checkpoint()
        few = broadcast_if_small(differing, differing.count())
        keep = lambda rows: rows.withColumn("part", part).join(few, "part", "left_semi").drop("part").unionByName(rows.where(F.col(key).isNull()))
        old, new = keep(old), keep(new)
    return old, new


def difference(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(id, change, old_rows, new_rows, changed_columns)`` of every key whose rows differ between two versions.

    Rows of a key are compared as a bag, nulls being equal. ``changed_columns`` names, for a
    key that both versions have, the columns whose sets of values differ.
    """
    columns = old.columns
    old, new = rows_to_compare(old, new.select(*columns), key)
    side = lambda rows, a, b: rows.select(F.col(key).alias("id"), F.struct(*columns).alias("row"), F.lit(a).alias("a"), F.lit(b).alias("b"))
    both = side(old, 1, 0).unionByName(side(new, 0, 1)).groupBy("id", "row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    keys = both.groupBy("id").agg(
        F.sum("a").alias("old_rows"), F.sum("b").alias("new_rows"), F.bool_or(F.col("a") != F.col("b")).alias("differs"))
    keys = keys.where("differs").drop("differs").checkpoint()
    changed = keys.where("old_rows > 0 and new_rows > 0").select(F.col("id").alias("key"))
    values = F.array(*(F.struct(F.lit(i).alias("place"), F.col(f"row.{c}").cast("string").alias("value")) for i, c in enumerate(columns)))
    held = both.join(changed, F.col("id").eqNullSafe(F.col("key")), "left_semi").select("id", "a", "b", F.explode(values).alias("v"))
    sets = held.groupBy("id", "v").agg((F.max("a") > 0).alias("a"), (F.max("b") > 0).alias("b")).where("a != b")
    names = F.array(*map(F.lit, columns))
    listed = sets.groupBy(F.col("id").alias("key")).agg(F.array_sort(F.collect_set("v.place")).alias("places")).select(
        "key", F.array_join(F.transform("places", lambda p: F.get(names, p)), ",").alias("names"))
    found = keys.join(listed, F.col("id").eqNullSafe(F.col("key")), "left")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return found.select("id", change.alias("change"), "old_rows", "new_rows",
                        F.when(change == "changed", F.coalesce("names", F.lit(""))).alias("changed_columns"))

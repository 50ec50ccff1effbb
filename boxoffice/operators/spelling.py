"""Pairs of similar texts within groups, without comparing all texts of a group.

Cut a text into three pieces: after two edits at least one of them is left as it was,
at most two places from where it stood. So texts within two edits share such a piece, and
only texts that do are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS = 2


def similar_pairs(texts: DataFrame, group: list[str], text: str) -> DataFrame:
    """``(*group, text, other)``: different texts of one group that are at most two edits apart, each pair once.

    ``texts`` holds each text of a group once.
    """
    length, pieces = F.length(text), EDITS + 1
    crowded = texts.groupBy(*group).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    texts = texts.join(crowded, group, "left_semi")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))
    start = F.floor(F.col("size") * F.col("piece") / pieces).cast("int")
    width = F.floor(F.col("size") * (F.col("piece") + 1) / pieces).cast("int") - start
    known = texts.select(*group, F.col(text).alias("other"), length.alias("size"), numbers.alias("piece"))
    known = known.withColumn("part", F.substring("other", start + 1, width))
    # where the pieces of a text of each length stood that is no longer than this one
    asked = texts.select(*group, text, F.explode(F.sequence(F.greatest(length - EDITS, F.lit(0)), length)).alias("size"))
    asked = asked.select("*", numbers.alias("piece")).select("*", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("shift"))
    asked = asked.where((start + F.col("shift") >= 0) & (start + F.col("shift") + width <= length))
    asked = asked.withColumn("part", F.substring(text, start + F.col("shift") + 1, width)).drop("shift").distinct()
    met = asked.join(known, [*group, "size", "piece", "part"]).where(F.col(text) != F.col("other"))
    pairs = met.select(*group, F.greatest(text, "other").alias(text), F.least(text, "other").alias("other")).distinct()
    return pairs.where(F.levenshtein(text, "other", EDITS) >= 0)

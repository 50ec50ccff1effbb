"""As-of joins: give each row the version of its key that held at its time.

Rows and versions of a key are ordered together by time and each row takes the last
version before it. To keep a key with very many rows out of one task, this is
done per key and day: what held when a day began is found first, from at most one
version a day, and enters that day as its earliest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    facts: DataFrame, versions: DataFrame, on: tuple[str, str], times: tuple[str, str], columns: dict[str, str], order: Sequence[str] = ()
) -> DataFrame:
    """``facts`` with ``columns`` (new name: column) of the version that held at each row's time.

    ``on`` and ``times`` name the key and the time on either side. A version holds from its
    own time until the next one of its key; of versions with the same time the last by
    ``order`` counts. Rows without a key or time, or before the first version, get nulls.
    """
    (key, version_key), (time, since) = on, times
    version = F.struct(*(F.col(c).alias(n) for n, c in columns.items()))
    known = versions.where(F.col(version_key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(version_key).alias("__key"), F.col(since).alias("__time"), F.struct(since, *order).alias("__order"), version.alias("__version"))
    known = known.withColumn("__day", F.to_date("__time"))
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    rows = facts.where(dated).select(
        F.col(key).alias("__key"), F.col(time).alias("__time"), F.to_date(time).alias("__day"), F.struct(*facts.columns).alias("__row"))

    last = known.groupBy("__key", "__day").agg(F.max_by("__version", "__order").alias("__last"))
    days = last.unionByName(rows.select("__key", "__day").distinct(), allowMissingColumns=True)
    days = days.groupBy("__key", "__day").agg(F.first("__last", ignorenulls=True).alias("__last"))
    before = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("__key", "__day", F.last("__last", ignorenulls=True).over(before).alias("__version")).where("__version is not null")

    events = rows.withColumn("__kind", F.lit(2)).unionByName(
        known.withColumn("__kind", F.lit(1)), allowMissingColumns=True).unionByName(
        carried.withColumn("__kind", F.lit(0)).withColumn("__time", F.col("__day").cast("timestamp_ntz")), allowMissingColumns=True)
    so_far = Window.partitionBy("__key", "__day").orderBy("__time", "__kind", "__order").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("__version", F.last("__version", ignorenulls=True).over(so_far)).where("__kind = 2")
    found = found.select("__row.*", *(F.col(f"__version.{n}").alias(n) for n in columns))
    return found.unionByName(facts.where(~dated), allowMissingColumns=True)

"""Which accounts and members are one person.

Two records are the same person if they share an id, or if two of three hold: the names
are at most two edits apart, the e-mail addresses are equal, the phone numbers are equal.
Whoever is linked through others is the same person too, so each group of equal
records needs links to one of them only, and only different names have to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.graph import connected_components
from boxoffice.operators.spelling import similar_pairs

SOURCES = ("member", "partner")
ID_DIGITS = 19


def _plain(text: Column) -> Column:
    """Lower case, with single blanks and none at the ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(F.lower(text), r"(?U)\s+", " "), "^ | $", ""), F.lit(""))


def _records(df: DataFrame, source: str, key: str, name: Column) -> DataFrame:
    """``(node, name, email, phone)``, ready to be compared; nodes sort by source, then id."""
    node = F.concat(F.lit(str(SOURCES.index(source))), F.lpad(F.col(key).cast("string"), ID_DIGITS, "0"))
    return df.where(F.col(key).isNotNull()).select(
        node.alias("node"), _plain(name).alias("name"), _plain(F.col("email")).alias("email"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone")).distinct()


def same_people(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(source, id, person_source, person_id)`` of every member and partner account."""
    ensure_checkpoint_dir(members.sparkSession)
    records = _records(members, "member", "userid", F.concat_ws(" ", "firstname", "lastname")).unionByName(
        _records(accounts, "partner", "accountid", F.col("fullname"))).checkpoint()

    def to_first(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        """Links of all records with equal keys to the first of them, and these first ones."""
        first = rows.groupBy(*keys).agg(F.min("node").alias("first"))
        return rows.join(first, keys).select("node", F.col("first").alias("other")), first

    links = [to_first(records.where("email is not null and phone is not null"), ["email", "phone"])[0]]
    for kind in ("email", "phone"):
        named = records.where(f"{kind} is not null and name is not null").select("node", F.col(kind).alias("shared"), "name")
        equal, first = to_first(named.distinct(), ["shared", "name"])
        pairs = similar_pairs(first.select("shared", "name"), ["shared"], "name")
        near = pairs.join(first, ["shared", "name"]).select("shared", F.col("other").alias("name"), F.col("first").alias("node")).join(
            first, ["shared", "name"]).select("node", F.col("first").alias("other"))
        links += [equal, near]
    edges = records.select("node", F.col("node").alias("other"))
    for more in links:
        edges = edges.unionByName(more)
    source = lambda node: F.get(F.array(*map(F.lit, SOURCES)), F.substring(node, 1, 1).cast("int"))
    number = lambda node: F.substring(node, 2, ID_DIGITS).cast("bigint")
    found = connected_components(edges.distinct(), "node", "other")
    return found.select(source("node").alias("source"), number("node").alias("id"),
                        source("component").alias("person_source"), number("component").alias("person_id"))


def same_person_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every member and every account of the ticket shop that was taken over."""
    return same_people(tables.load(spark, data_dir, "members"), tables.load(spark, data_dir, "partner_accounts"))

"""From raw documents to packed training sequences.

Low-quality documents go, one of each group of near copies stays, secrets are
masked, sources are mixed to their target weights, and the mix is packed.
Each stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.config import fresh_location
from boxoffice.llm import mixing, packing, quality_rules, secrets, simhash
from boxoffice.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, load(spark, data_dir, "labels"), least_words=1)  # short texts can be good ones


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; returns the packed pieces."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        written = fresh_location(spark, name)
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs

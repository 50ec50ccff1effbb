"""Approximate nearest neighbours by cosine, through cross-polytope hashing.

A table of the index turns all unit vectors by the same random rotation (three
rounds of random signs and a fast Hadamard transform) and files each under the
signed axis it then lies closest to. A query looks into the buckets of several
axes in each table, those first that it lies closest to itself. Whatever it
meets there is compared exactly, and the best are ranked.

How many buckets a query looks into is fitted: on a bounded sample of vectors,
searched by brute force as well, it is the smallest number that finds the share
``recall`` of the true neighbours. All vectors are indexed. A query also goes on to
further buckets of the first table until these hold enough vectors, so it gets
all the neighbours it asks for whenever there are so many.

Equal vectors are indexed once, with their smallest ids, so copies cannot crowd a
bucket. Buckets with many vectors or many queries are split into blocks, each
compared in a task of its own. Vectors that are null, zero, or hold a null or a
component that is not finite take no part; missing trailing components count as
zero. Rows with the query's own id are not its neighbours. Of repeated query ids
the smallest vector is searched. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.hadamard import walsh_hadamard
from boxoffice.llm.statistics import share_of
from boxoffice.tables import load

TABLES = 4
BLOCK, BATCH = 32_768, 4_096  # vectors and queries compared in one task
SAMPLE, SAMPLE_QUERIES = 4_096, 256
ROUNDING = 1e-12
NEIGHBOURS = "query_id bigint, vec_id bigint, score double"


def takes_part(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles, filled up with zeros."""
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Rotations:
    """One random rotation for each table, drawn from a fixed seed."""

    def __init__(self, width: int, tables: int = TABLES, seed: int = 7):
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))

    def axes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """By table, how far each vector reaches along every signed axis: first all positive, then all negative."""
        for rounds in self.signs:
            turned = vectors
            for signs in rounds:
                turned = walsh_hadamard(turned * signs)
            yield np.hstack([turned, -turned])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector, a column for each table."""
        return np.stack([axes.argmax(axis=1) for axes in self.axes(vectors)], axis=1)

    def probes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """By table, all buckets of each vector in the order of search."""
        for axes in self.axes(vectors):
            yield np.argsort(-axes, axis=1, kind="stable")


def fitted_probes(sample: np.ndarray, rotations: Rotations, k: int, recall: float) -> int:
    """The fewest buckets a table that find the share ``recall`` of the sample's true neighbours."""
    vectors = unit(sample)
    asked = np.arange(min(len(vectors), SAMPLE_QUERIES))
    if len(vectors) < 2:
        return 1
    likeness = vectors[asked] @ vectors.T
    likeness[asked, asked] = -2
    near = np.argsort(-likeness, axis=1, kind="stable")[:, : min(k, len(vectors) - 1)]
    buckets, needed = rotations.buckets(vectors), np.full(near.shape, 2 * vectors.shape[1])
    for table, order in enumerate(rotations.probes(vectors[asked])):
        turn = np.argsort(order, axis=1)  # when each bucket is searched
        needed = np.minimum(needed, np.take_along_axis(turn, buckets[near, table], axis=1) + 1)
    return int(np.sort(needed.ravel())[int(np.ceil(recall * needed.size)) - 1])


def _best_of_block(k: int, width: int):
    """Compares the queries of one batch with the vectors of one block and keeps the best ``k`` of each."""

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids = found["ids"].combine_chunks()
        vectors, queries = (matrix(t["vector"].combine_chunks(), width) for t in (found, asked))
        starts, all_ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
        units, out = unit(vectors) if len(vectors) else vectors, []
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        for query_id, query in zip(asked["query_id"].to_pylist(), queries):
            length = np.sqrt((query * query).sum())
            near = units @ (query / length)
            if len(near) > k + 1:  # one of them may be the query itself
                near = np.flatnonzero(near >= np.partition(near, -k - 1)[-k - 1] - ROUNDING)
            else:
                near = np.arange(len(near))
            exact = (vectors[near] * query).sum(axis=1) / (lengths[near] * length)
            sizes = starts[near + 1] - starts[near]
            places = np.repeat(starts[near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own, scores = all_ids[places], np.repeat(exact, sizes)
            others = own != query_id
            own, scores = own[others], scores[others]
            first = np.lexsort([own, -scores])[:k]
            out.append((np.full(len(first), query_id), own[first], scores[first]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest cosine found for each query.

    Both inputs are ``(vec_id, vector)``.
    """
    vectors, queries = (d.select("vec_id", "vector").where(takes_part(F.col("vector")) & F.col("vec_id").isNotNull())
                        for d in (vectors, queries))
    shape = vectors.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("rows")).first()
    longest = queries.agg(F.max(F.size("vector"))).first()[0]
    width = 1 << (max(shape["width"] or 1, longest or 1) - 1).bit_length()
    drawn = vectors.where(share_of(F.col("vec_id"), 5) < SAMPLE / max(shape["rows"], 1)).limit(2 * SAMPLE)
    rotations = Rotations(width)
    probes = fitted_probes(matrix(drawn.toArrow()["vector"].combine_chunks(), width), rotations, k, recall)

    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    @F.arrow_udf("array<int>")
    def filed(found: pa.Array) -> pa.Array:
        return pa.array(list(rotations.buckets(unit(matrix(found, width))).astype(np.int32)), pa.list_(pa.int32()))

    indexed = distinct.select("ids", "vector", F.posexplode(filed("vector")).alias("table", "bucket"))
    sizes = {(r["table"], r["bucket"]): r for r in indexed.groupBy("table", "bucket").agg(
        F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("ids")).collect()}  # one row for each signed axis
    in_first = np.array([sizes[0, b]["ids"] if (0, b) in sizes else 0 for b in range(2 * width)])

    def look_into(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = unit(matrix(batch["vector"], width))
            for table, order in enumerate(rotations.probes(wanted)):
                searched = np.arange(2 * width) < probes
                if table == 0:  # go on while the buckets before hold too few
                    searched = searched | (np.cumsum(in_first[order], axis=1) - in_first[order] < k + 1)
                rows, turns = np.nonzero(np.broadcast_to(searched, order.shape))
                asked = batch.take(pa.array(rows))
                yield pa.record_batch(
                    [asked["vec_id"], asked["vector"], pa.array(np.full(len(rows), table, np.int32)),
                     pa.array(order[rows, turns].astype(np.int32))], ["query_id", "vector", "table", "bucket"])

    one_each = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    kind = vectors.schema["vector"].dataType.simpleString()
    asked = one_each.mapInArrow(look_into, f"query_id bigint, vector {kind}, table int, bucket int")
    loads = {(r["table"], r["bucket"]): r["n"] for r in asked.groupBy("table", "bucket").agg(F.count("*").alias("n")).collect()}
    splits = [(*key, -(-r["vectors"] // BLOCK), -(-loads[key] // BATCH)) for key, r in sizes.items() if key in loads]
    splits = F.broadcast(vectors.sparkSession.createDataFrame(splits, "table int, bucket int, blocks int, batches int"))
    part = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    cell, key = ["table", "bucket", "block", "batch"], ["table", "bucket"]
    left = indexed.join(splits, key).select("ids", "vector", *key, part("ids", "blocks").alias("block"), every("batches").alias("batch"))
    right = asked.join(splits, key).select("query_id", "vector", *key, every("blocks").alias("block"), part("query_id", "batches").alias("batch"))
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_best_of_block(k, width), NEIGHBOURS)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all others."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))

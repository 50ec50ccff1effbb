"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Distinct fingerprints are indexed in a hierarchy: the upper nodes share a
masked bit pattern of half the bits (of four 16-bit blocks, two must agree
between fingerprints that differ in two bits, so any linked pair meets in one
of six kinds of node). Within a node the members are sorted by Gray rank, which
puts similar ones side by side, and runs of neighbours factor out the bits
they share. A search adds up differences on its way down and leaves a whole run
as soon as they exceed two.

Only one link per member and node leaves a task, never all pairs. Nodes with
very many members are not searched in one task: their members are joined on
their one-bit neighbours instead (two fingerprints within two bits have one in
common), where no key can have more than 65 members. Links become groups by
connected components.

Null texts and texts without words have fingerprint zero, and are linked like
any other. Repeated rows and ids are kept, each with its own result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.graph import connected_components
from boxoffice.operators.joins import skew_safe_lookup
from boxoffice.tables import load

DISTANCE = 2
BLOCK_BITS = 64 // (DISTANCE + 2)
RUN = 16  # members of a lowest node
LARGEST_NODE = 2048

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(raw: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a UTF-8 text, A-Z taken as a-z."""
    words = raw.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.dtype(">u8"), n)
    columns = hashes.view(np.uint8).reshape(n, 8)
    set_bits = [np.bincount(column, minlength=256) @ BITS_OF_BYTE for column in columns.T]
    majority = np.packbits(np.concatenate(set_bits) * 2 > n)
    return int(majority.view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(raw or b"", shingle) for raw in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return hashed(text)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the sequence of Gray codes."""
    rank = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Members in Gray order under two levels of nodes that hold what their members share."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        self.levels = []
        for width in (RUN * RUN, RUN):
            starts = np.arange(0, len(values), width)
            first = self.values[starts]
            differ = np.bitwise_or.reduceat(self.values ^ np.repeat(first, width)[: len(values)], starts)
            self.levels.append((first, ~differ))

    def within(self, x: np.uint64, left: np.ndarray) -> np.ndarray:
        """Places of the members still ``left`` that differ from ``x`` in ``DISTANCE`` bits at most."""
        (top, top_mask), (low, low_mask) = self.levels
        differences = np.bitwise_count((top ^ x) & top_mask)
        nodes = np.flatnonzero(differences <= DISTANCE)
        runs = (nodes[:, None] * RUN + np.arange(RUN)).ravel()
        runs = runs[runs < len(low)]
        parents = runs // RUN
        more = np.bitwise_count((low[runs] ^ x) & low_mask[runs] & ~top_mask[parents])
        runs = runs[differences[parents] + more <= DISTANCE]
        members = (runs[:, None] * RUN + np.arange(RUN)).ravel()
        members = members[members < len(self.values)]
        members = members[left[members]]
        return members[np.bitwise_count(self.values[members] ^ x) <= DISTANCE]

    def groups(self) -> list[tuple[np.uint64, np.uint64]]:
        """``(member, first member of its group)`` for all but the first of each group."""
        left, links = np.ones(len(self.values), bool), []
        for root in range(len(self.values)):
            if not left[root]:
                continue
            left[root], queue = False, [root]
            while queue:
                near = self.within(self.values[queue.pop()], left)
                left[near] = False
                queue += near.tolist()
                links += [(self.values[i], self.values[root]) for i in near]
        return links


def _node_links(batches):
    """Links within each node; nodes arrive one after the other, each of bounded size."""
    columns, kind = ("fingerprint", "linked"), pa.int64()

    def linked(values):
        links = GrayIndex(np.concatenate(values).view(np.uint64)).groups()
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c in pairs.T], columns)

    open_node, members = None, []
    for batch in batches:
        nodes = np.stack([batch["block_pair"].to_numpy(), batch["pattern"].to_numpy()], 1)
        cuts = [0, *(np.flatnonzero((nodes[1:] != nodes[:-1]).any(1)) + 1), len(nodes)]
        values = batch["fingerprint"].to_numpy()
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if members and tuple(nodes[a]) != open_node:
                yield linked(members)
                members = []
            open_node = tuple(nodes[a])
            members.append(values[a:b])
    if members:
        yield linked(members)


def near_links(distinct: DataFrame) -> DataFrame:
    """``(fingerprint, linked)``: links that connect all fingerprints within ``DISTANCE`` bits.

    ``distinct`` has one column, ``fingerprint``, without repeats.
    """
    block = lambda i: ((1 << BLOCK_BITS) - 1) << (i * BLOCK_BITS)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = [signed(block(a) | block(b)) for a, b in combinations(range(DISTANCE + 2), 2)]
    patterns = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))
    members = distinct.select("fingerprint", F.posexplode(patterns).alias("block_pair", "pattern"))
    node = ["block_pair", "pattern"]
    sizes = members.groupBy(*node).agg(F.count("*").alias("size")).where("size > 1")
    placed = members.join(sizes, node).checkpoint()
    searched = (
        placed.where(F.col("size") <= LARGEST_NODE).repartition(*node).sortWithinPartitions(*node)
        .select(*node, "fingerprint").mapInArrow(_node_links, "fingerprint bigint, linked bigint")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << i)).cast("long") for i in range(64)))
    neighbours = placed.where(F.col("size") > LARGEST_NODE).select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("fingerprint")))).alias("neighbour")
    )
    first = F.min("fingerprint").over(Window.partitionBy("neighbour"))
    crowded = neighbours.select("fingerprint", first.alias("linked")).where("fingerprint != linked").distinct()
    return searched.unionByName(crowded)


def near_groups(hashed: DataFrame) -> DataFrame:
    """Adds ``component_id``, the smallest ``id`` in the row's group, to ``(id, fingerprint)`` rows."""
    ensure_checkpoint_dir(hashed.sparkSession)
    hashed = hashed.checkpoint()
    classes = hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    joined = connected_components(near_links(classes.select("fingerprint")), "fingerprint", "linked")
    roots = classes.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    first = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = roots.join(first, "root").select("fingerprint", "component_id").checkpoint()
    return skew_safe_lookup(hashed, groups, "fingerprint", {"component_id": "component_id"})


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``doc_id``."""
    # a row's identity: ids may be null or repeated
    keys = {"__id": F.coalesce("doc_id", F.lit(-1)), "__hash": F.xxhash64("doc_id", "text")}
    named = docs.select(F.struct(F.col("doc_id").isNull(), *(c.alias(n) for n, c in keys.items())).alias("id"),
                        fingerprints(F.col("text"), shingle).alias("fingerprint"))
    kept = near_groups(named).select(*(F.col(f"component_id.{k}").alias(k) for k in keys)).distinct()
    rows = docs.withColumns(keys).join(kept, [*keys], "left_semi")
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("__hash"))
    return rows.withColumn("__row", first).where("__row = 1").drop(*keys, "__row")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = load(spark, data_dir, "documents")
    groups = near_groups(docs.select(F.col("doc_id").alias("id"), fingerprints(F.col("text")).alias("fingerprint")))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")

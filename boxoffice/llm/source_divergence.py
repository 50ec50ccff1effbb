"""How far the sources of each language differ in their words.

Terms are runs of letters; a language keeps those that stand in enough of its
documents. A group (one source in one language) gives each kept term a smoothed
share in billionths. Two groups diverge by the sum of the differences of these
shares, and a term marks a group by how far its share exceeds the language's.

All pairs of groups are compared in a cube: groups fall into blocks, terms into
blocks, and a cell is two blocks of groups and one of terms. Each cell gets only
its slices of the shares, sums up the differences of its pairs, and the
sums are added along the axis of terms. No task holds all terms or all groups.
Terms that neither group block uses add the same to a pair each time, so they
are counted, not listed.

Null texts, languages and sources count as empty. A group without terms still
has its rows; a language without kept terms gives pairs of divergence 0. Repeated
rows count as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.operators.joins import broadcast_if_small
from boxoffice.tables import load

# Letters and all bytes beyond ASCII make terms, A-Z read as a-z; the rest parts them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
COUNTED_AT_ONCE = 300_000  # terms that a task holds before it passes their counts on
GROUPS, TERMS = 64, 4_096  # groups and terms of a block, about
GROUP = ["lang", "source"]


def _counts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; the empty term stands for the group itself."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    held: dict[tuple, Counter] = defaultdict(Counter)
    size = 0

    def passed_on() -> pa.RecordBatch:
        of_group = np.repeat(np.arange(len(uses)), [len(terms) for terms in uses.values()])
        groups = [pa.array([group[i] for group in uses], pa.binary()).take(pa.array(of_group)) for i in range(2)]
        terms = pa.array(list(chain.from_iterable(uses.values())), pa.binary())
        counts = [chain.from_iterable(terms.values() for terms in uses.values()),
                  chain.from_iterable(map(held[group].__getitem__, terms) for group, terms in uses.items())]
        columns = [c.cast(pa.string()) for c in (*groups, terms)] + [pa.array(list(c), pa.int64()) for c in counts]
        uses.clear(), held.clear()
        return pa.record_batch(columns, [*GROUP, "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].cast(pa.binary()).to_pylist() for c in (*GROUP, "text"))):
            terms = text.translate(TERM_BYTES).split()
            known = uses[lang, source]
            size -= len(known)
            known[b""] = 0
            known.update(terms)
            held[lang, source].update({b"", *terms})
            size += len(known)
            if size > COUNTED_AT_ONCE:
                yield passed_on()
                size = 0
    yield passed_on()


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, documents)``, with an empty term for every group."""
    whole = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    parts = whole.mapInArrow(_counts_of, "lang string, source string, term string, uses bigint, documents bigint")
    return parts.groupBy(*GROUP, "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * whole(uses + 5), whole(total + 5 * terms)) + 1


def _cell_sums(cell: pa.Table) -> pa.Table:
    """Summed differences of all ordered pairs between the two group blocks of one cell, over its terms."""
    names = ["lang", "source", "item", "part", "listed", "apart", "terms"]
    lang, first, second, terms = (cell[c][0].as_py() for c in ("lang", "first", "second", "terms"))
    heads = cell.filter(pc.is_null(cell["term"]))
    rows = cell.filter(pc.is_valid(cell["term"]))
    sources, base, block = heads["source"].to_pylist(), heads["base"].to_numpy(), heads["block"].to_numpy()
    place = {s: i for i, s in enumerate(sources)}
    listed = rows["term"].combine_chunks().dictionary_encode() if len(rows) else None
    width = len(listed.dictionary) if listed is not None else 0
    shares = np.repeat(base[:, None], width, axis=1)
    if width:
        shares[[place[s] for s in rows["source"].to_pylist()], listed.indices.to_numpy()] = rows["share"].to_numpy()
    others, out = np.flatnonzero(block == second), []
    for i in np.flatnonzero(block == first):
        parts = np.abs(shares[others] - shares[i]).sum(axis=1)
        for j, part in zip(others.tolist(), parts.tolist()):
            if i == j:
                continue
            facts = part, width, abs(int(base[i] - base[j])), terms
            out.append((lang, sources[i], sources[j], *facts))
            if first != second:
                out.append((lang, sources[j], sources[i], *facts))
    kinds = [pa.string()] * 3 + [pa.int64()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds)], names)


def diverging_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` of every ordered pair of sources of a language.

    ``groups`` names each group's number of kept ``terms``, the share ``base`` of a
    term it never uses, and how many blocks of groups and of terms its language has.
    """
    blocks = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = [*GROUP, "terms", "base", "term", "share", "group_blocks", "term_block"]
    heads = groups.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("share"),
                          every("term_blocks").alias("term_block")).select(*columns)
    used = shares.withColumn("term_block", blocks("term", "term_blocks")).select(*columns)
    slices = heads.unionByName(used).withColumn("block", blocks("source", "group_blocks"))
    copies = slices.select("*", every("group_blocks").alias("other"))
    cells = copies.select(
        "lang", "source", "terms", "base", "term", "share", "block", "term_block",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    parts = cells.groupBy("lang", "first", "second", "term_block").applyInArrow(
        _cell_sums, "lang string, source string, item string, part bigint, listed bigint, apart bigint, terms bigint")
    unlisted = F.first("terms") - F.sum("listed")
    return parts.groupBy(*GROUP, "item").agg((F.sum("part") + unlisted * F.first("apart")).alias("value"))


def audit(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Divergence of every pair of sources within a language, and the terms that mark each source."""
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_terms(docs).checkpoint()
    used = counts.where("term != ''")
    kept = used.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents").checkpoint()
    used = used.drop("documents").join(broadcast_if_small(kept, kept.count()), ["lang", "term"]).checkpoint()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    sizes = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("n_groups"))
    langs = sizes.join(langs, "lang", "left").na.fill(0, ["terms", "lang_total"]).select(
        "lang", "terms", "lang_total", F.ceil(F.col("n_groups") / GROUPS).cast("int").alias("group_blocks"),
        F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).cast("int").alias("term_blocks"))
    totals = used.groupBy(*GROUP).agg(F.sum("uses").alias("total"))
    groups = counts.where("term = ''").select(*GROUP).join(totals, GROUP, "left").na.fill(0, ["total"]).join(langs, "lang")
    in_group = lambda uses: F.when(F.col("terms") > 0, share(uses, F.col("total"), F.col("terms"))).otherwise(0)
    groups = groups.withColumn("base", in_group(F.lit(0))).checkpoint()
    shares = used.join(groups, GROUP).withColumn("share", in_group(F.col("uses")))

    ranked = lambda rows: rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))
    pairs = ranked(diverging_pairs(shares, groups))
    more = F.col("share") - share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    marks = ranked(shares.select(*GROUP, F.col("term").alias("item"), more.alias("value")).where("value > 0"))
    shown = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
    return shown(pairs, "pair").unionByName(shown(marks.where(F.col("rank") <= top_terms), "term"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return audit(load(spark, data_dir, "documents"))

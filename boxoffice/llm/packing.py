"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised and cut into pieces in parallel. How pieces combine
depends on their lengths alone, so the driver plans with one count per length: it
takes the longest piece left, looks its gap up among the lengths, sums of two
and sums of three lengths that are still there, and uses a combination that fills
the gap exactly as often as the counts allow; where none exists, the longest
piece that fits goes in and the search goes on. The plan says which sequence
takes the n-th piece of a length, and tasks look up their own pieces.

Null texts count as empty: a document of the end token alone. Repeated rows are
packed each on its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.tables import load

ROOM, END = 1024, 2
#: How the vocabulary's tokenizer parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Markers that stand for one token of their own wherever a text holds them.
MARKERS = {"<|endoftext|>": 50256}
BETWEEN_WORDS = re.compile(r"\S(?= \S)")  # tokens never span this place
LONG_TEXT = 1 << 17


def open_tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level tokenizer of ``byte_bpe_50k`` in ``folder``, or in ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=MARKERS)


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text and the end token; long texts go through in stretches."""
    ids, at = [], 0
    while at < len(text):
        cut = BETWEEN_WORDS.search(text, at + LONG_TEXT) if len(text) - at > LONG_TEXT else None
        end = cut.end() if cut else len(text)
        ids += tokenizer.encode(text[at:end], allowed_special="all")
        at = end
    return np.array([*ids, END], "<u4")


def pieces(docs: DataFrame, folder: str | None = None, room: int = ROOM) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document, numbered by length within its task.

    ``part`` and ``nth`` are that numbering. All pieces of a document but the
    first are ``room`` tokens long.
    """

    def cut(batches):
        tokenizer, seen = open_tokenizer(folder), Counter()
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"].to_pylist()):
                ids = token_ids(tokenizer, text or "")
                ends = range((len(ids) - 1) % room + 1, len(ids) + 1, room)
                for piece, end in enumerate(ends):
                    start = max(end - room, 0) if piece else 0
                    rows.append((doc, piece, start, end - start, crc32(ids[start:end].tobytes()), seen[end - start]))
                    seen[end - start] += 1
            doc, *columns = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch["part"].take(doc), batch["doc_id"].take(doc), *columns],
                                             ["part", "doc_id", "piece", "start", "length", "ids_crc32", "nth"])

    read = docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return read.mapInArrow(cut, "part int, doc_id long, piece long, start long, length long, ids_crc32 long, nth long")


def _filler(left: np.ndarray, gap: int, most: int = 3) -> tuple[int, ...]:
    """Up to ``most`` lengths still ``left`` that fill the gap exactly; else the longest that fits; else none."""
    if left[gap]:
        return (gap,)
    there = np.flatnonzero(left[:gap] > 0)
    if not len(there):
        return ()

    def pair(total: int, counts: np.ndarray) -> tuple[int, ...]:
        first = there[(there < total) & (2 * there >= total)]
        fits = first[(counts[total - first] > 0) & ((2 * first != total) | (counts[first] > 1))]
        return (int(fits[-1]), total - int(fits[-1])) if len(fits) else ()

    if most > 1 and (two := pair(gap, left)):
        return two
    for longest in there[::-1]:
        if most < 3 or 3 * longest < gap:
            break
        counts = left.copy()
        counts[longest] -= 1
        if gap - longest >= 2 and (two := pair(gap - longest, np.maximum(counts, 0))):
            if counts[two[0]] > 0:
                return (int(longest), *two)
    return (int(there[-1]),)


def plan_sequences(counts: dict[int, int], room: int = ROOM) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of a sequence's pieces, number of such sequences)`` for all pieces counted.

    Exact fits of two or three lengths may use up short pieces that long ones
    need later, so the plan is also made without them, and the shortest wins.
    """
    plans = [_plan(counts, room, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], room: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(room + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(room, 0, -1):
        while left[longest]:
            pattern, free = [longest], left.copy()
            free[longest] -= 1
            while gap := room - sum(pattern):
                if not (found := _filler(free, gap, most)):
                    break
                pattern += found
                for length in found:
                    free[length] -= 1
            used = Counter(pattern)
            times = min(int(left[length]) // n for length, n in used.items())
            for length, n in used.items():
                left[length] -= n * times
            plan.append((tuple(pattern), times))
    return plan


def placed(length: Column, rank: Column, plan: list[tuple[tuple[int, ...], int]]) -> Column:
    """``sequence_id`` and ``offset`` of the ``rank``-th piece of a length."""
    taken, first = Counter(), 0
    stretches = defaultdict(list)  # by length: first rank, its sequence, offset
    for pattern, times in plan:
        offset = 0
        for piece in pattern:
            stretches[piece].append((taken[piece], first, offset))
            taken[piece] += times
            offset += piece
        first += times
    tables = {piece: np.array(rows, np.int64).T for piece, rows in stretches.items()}

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def look_up(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        found = np.zeros((2, len(ranks)), np.int64)
        for piece in np.unique(lengths):
            rows, (starts, sequences, offsets) = np.flatnonzero(lengths == piece), tables[int(piece)]
            at = np.searchsorted(starts, ranks[rows], "right") - 1
            found[:, rows] = sequences[at] + ranks[rows] - starts[at], offsets[at]
        return pa.StructArray.from_arrays([pa.array(c) for c in found], ["sequence_id", "offset"])

    return look_up(length, rank)


def pack(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, folder).checkpoint()
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = cut.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    place = placed(F.col("length"), F.col("before") + F.col("nth"), plan_sequences(totals))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = ranked.select(*columns, place.alias("p")).select(*columns, "p.sequence_id", "p.offset")
    return packed.withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(load(spark, data_dir, "documents"))

"""Counts and ratios that describe a text, shared by the quality operators.

Words are runs of anything but space, tab, newline, vertical tab, form feed
and carriage return. All counts cover the whole text; a null text counts as
empty and gives zeros.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "length", "word_length", "symbols", "capitals", "digits", "punctuation", "pipes",
    "distinct_words", "repeated_words", "repeated_lines", "line_length", "top_word",
)

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
PUNCTUATION = b"!\"'(),-./:;?@[\\]^_`{}~"


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words lying in a window of ``size`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def describe(raw: bytes) -> tuple[tuple[int, ...], list[float]]:
    """``COUNTS`` and ``FEATURES`` of one UTF-8 text."""
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = lambda chars: int(seen[list(chars)].sum())
    chars = len(raw) - int(seen[0x80:0xC0].sum()) - of(SPACES)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    counts = Counter(words)
    n, symbols, repeated = len(words), of(SYMBOLS), repeated_window_words(words)
    dup_lines = len(lines) - len(set(lines))
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    features = [
        np.log1p(n), chars * per_word, min(symbols * per_word, 5.0), int(seen[65:91].sum()) * per_char,
        int(seen[48:58].sum()) * per_char, of(PUNCTUATION) * per_char, of(b"|") * per_word,
        len(counts) * per_word, repeated * per_word, dup_lines / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)), max(counts.values(), default=0) * per_word,
    ]
    return (n, chars, symbols, dup_lines, repeated), features


def describe_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts and features of a batch of texts, a row each."""
    rows = [describe(raw or b"") for raw in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([c for c, _ in rows], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([f for _, f in rows]).reshape(-1, len(FEATURES))


def text_features(text: Column) -> Column:
    """``FEATURES`` of a text column as an array."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(describe_all(texts)[1]), pa.list_(pa.float64()))

    return features(text)


def share_of(key: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 31)) / (1 << 31)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", seed: int = 11
) -> DataFrame:
    """``(key, features, label)`` of about ``rows`` labelled documents, at most twice as many.

    The labels are drawn by a hash of their key. The drawn labels are bounded
    by ``rows``, so they are broadcast and only their texts are read into
    tasks; the documents are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    share = rows / max(known.count(), 1)
    drawn = known.where(share_of(F.col(key), seed) < share).limit(2 * rows)
    picked = docs.select(key, "text").join(F.broadcast(drawn), key)
    return picked.select(key, text_features(F.col("text")).alias("features"), F.col("label").cast("double").alias("label"))

"""Language identification with a small convolutional network over bytes.

A window of bytes is embedded, filters of several widths slide over it, each
filter keeps its highest response, and a softmax layer names the language.
The network is trained in numpy on windows of labelled texts. A text is cut
into windows of one length from end to end, all of them are classified in
batches, and their mean probabilities decide.

Texts that are null or hold no letter are ``und`` with score 0; so is every
text when no labelled text exists. Repeated rows each get the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.statistics import share_of
from boxoffice.tables import load

WINDOW = 256
WIDTHS = (2, 3, 4)
LEAST_WINDOWS = 20
STEPS_PER_LANGUAGE = 6


def windows_of(raw: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last one padded with zeros."""
    data = np.frombuffer(raw + b"\0" * (-len(raw) % WINDOW), np.uint8)
    return data.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # 256 x e
    filters: np.ndarray  # (widest * e) x f; narrower filters end in zeros
    bias: np.ndarray
    dense: np.ndarray  # f x languages
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Highest response of each filter, where it stands if asked for, and the stretches of embedded bytes."""
        embedded = self.embedding[windows]
        n, length, e = embedded.shape
        widest = max(WIDTHS)
        spots = length - widest + 1
        rows = np.lib.stride_tricks.as_strided(
            embedded, (n, spots, widest * e), (embedded.strides[0], embedded.strides[1], embedded.itemsize)
        ).reshape(n * spots, widest * e)
        response = (rows @ self.filters).reshape(n, spots, -1)
        best = response.argmax(1) if places else None
        return response.max(1) + self.bias, best, rows

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(windows), 128):
            hidden = np.maximum(self.pooled(windows[at : at + 128])[0], 0)
            raised = np.exp((z := hidden @ self.dense + self.dense_bias) - z.max(1, keepdims=True))
            out.append(raised / raised.sum(1, keepdims=True))
        return np.concatenate(out)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], filters: int = 16, e: int = 8,
          steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Adam on the cross-entropy of batches of windows."""
    rng = np.random.default_rng(seed)
    widest, f = max(WIDTHS), filters * len(WIDTHS)
    used = np.repeat(np.arange(widest), e)[:, None] < np.repeat(WIDTHS, filters)
    random = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    net = ByteNetwork(languages, random(0.5, 256, e), random(0.2, widest * e, f) * used, np.zeros(f, np.float32),
                      random(0.2, f, len(languages)), np.zeros(len(languages), np.float32))
    net.embedding[0] = 0
    weights = [net.embedding, net.filters, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = windows[pick], labels[pick]
        response, best, rows = net.pooled(x, places=True)
        hidden = np.maximum(response, 0)
        raised = np.exp((z := hidden @ net.dense + net.dense_bias) - z.max(1, keepdims=True))
        error = raised / raised.sum(1, keepdims=True)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.dense.T) * (response > 0)
        spots = WINDOW - widest + 1
        chosen = rows[(np.arange(batch)[:, None] * spots + best).ravel()].reshape(batch, f, -1)
        by_filter = np.einsum("bf,bfr->rf", back, chosen) * used
        by_byte = (back[:, :, None] * net.filters.T).reshape(batch, f, widest, e)
        by_embedding = np.zeros_like(net.embedding)
        np.add.at(by_embedding, x[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(widest)], by_byte)
        by_embedding[0] = 0
        gradients = [by_embedding, by_filter, back.sum(0), hidden.T @ error, error.sum(0)]
        for w, g, (m, v) in zip(weights, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, per_language: int = 1500, in_all: int = 300_000) -> ByteNetwork | None:
    """Train on about ``per_language`` windows of every language, fewer where that makes more than ``in_all``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. One window is cut from
    each drawn text, at a place that depends on its id; at most twice the
    stated number reach the driver. However many languages there are, each gets
    ``LEAST_WINDOWS``, or all its texts.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    languages = sorted(r["lang"] for r in counts)
    per_language = min(per_language, max(in_all // len(languages), LEAST_WINDOWS))
    shares = labelled.sparkSession.createDataFrame(
        [(r["lang"], per_language / r["count"]) for r in counts], "lang string, share double")
    key, room = F.col("doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0))
    drawn = known.join(F.broadcast(shares), "lang").where(share_of(key, 21) < F.col("share"))
    start = 1 + F.floor(share_of(key, 22) * (room + 1)).cast("int")
    cut = drawn.select("lang", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("piece"))
    rows = sorted((r["lang"], r["piece"]) for r in cut.limit(2 * per_language * len(languages)).collect())
    if not rows:
        return None
    windows = np.concatenate([windows_of(piece.encode()[:WINDOW]) for _, piece in rows])
    number = {lang: i for i, lang in enumerate(languages)}
    steps = max(600, STEPS_PER_LANGUAGE * len(languages))
    return train(windows, np.array([number[lang] for lang, _ in rows]), languages, steps=steps)


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""
    undetermined = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return undetermined

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            mean = network.probabilities(windows_of(raw)).mean(0) if raw else np.zeros(len(network.languages))
            names.append(network.languages[int(mean.argmax())])
            scores.append(min(float(mean.max()), 1.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), classify(text)).otherwise(undetermined)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter, by a checksum of the id, is held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), network).alias("f"))
    return found.select("doc_id", "held_out", "f.lang_pred", "f.score")

"""Quality classifier: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model. Every partition sums its rows' outer products, Spark adds the
sums up, and the driver solves one small system of normal equations. An
isotonic fit on labelled documents kept out of those sums turns the ridge
score into a probability.

Null texts count as empty and are scored like any other. With labels of one
kind only, or none, every score is the share of good labels (0.5 for none).
Repeated rows each get the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir
from boxoffice.llm.statistics import FEATURES, describe_all, labelled_sample, share_of
from boxoffice.tables import load


@dataclass
class KernelModel:
    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray  # statistics x random features
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray  # ridge scores, ascending
    levels: np.ndarray  # their calibrated probabilities

    def fourier(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.fourier(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(x), self.knots, self.levels)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit of ``y`` on ``x``: mean ``x`` and level of each pooled block."""
    blocks: list[list[float]] = []
    values, first = np.unique(x, return_inverse=True)
    n = np.bincount(first)
    for value, total, count in zip(values, np.bincount(first, y), n):
        blocks.append([value * count, total, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks).T
    return sums[0] / sums[2], sums[1] / sums[2]


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000,
    waves: int = 192, width: float = 4.0, penalty: float = 1e-3, seed: int = 5,
) -> KernelModel:
    """Fit on about ``rows`` labelled documents (at most twice as many).

    ``width`` is the kernel's standard deviation in units of the statistics'.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows).coalesce(32).checkpoint()
    known = sample.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5)), F.count_distinct("label"),
        *(f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(FEATURES))),
    ).first()
    k, rng = len(FEATURES), np.random.default_rng(seed)
    centre, spread = (np.array([v or 0.0 for v in part]) for part in (known[3 : 3 + k], known[3 + k :]))
    model = KernelModel(
        centre, np.maximum(spread, 1e-3), rng.normal(0, 1 / width, (k, waves)), rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.zeros(1), np.full(1, known[1]),
    )
    if known[2] < 2:
        return model
    fitted = share_of(F.col("doc_id"), seed + 1) < 0.75
    size = waves + 2

    def outer_products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = np.array(batch["features"].to_pylist()).reshape(-1, k)
            z = np.hstack([model.fourier(x), batch["label"].to_numpy(zero_copy_only=False)[:, None]])
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    sums = sample.where(fitted).select("features", "label").mapInArrow(outer_products, "sums array<double>")
    added = sums.select(F.posexplode("sums").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v"))
    cells = added.toArrow()
    products = np.zeros(size * size)
    products[cells["at"].to_numpy()] = cells["v"].to_numpy()
    products = products.reshape(size, size)
    n = max(products[-2, -2], 1.0)
    model.weights = np.linalg.solve(products[:-1, :-1] + n * penalty / waves * np.eye(size - 1), products[:-1, -1])
    held = sample.where(~fitted).select("features", "label").toArrow()
    if held.num_rows:
        x = np.array(held["features"].to_pylist()).reshape(-1, k)
        model.knots, model.levels = isotonic(model.ridge(x), held["label"].to_numpy())
    else:
        model.knots = model.levels = np.array([0.0, 1.0])
    return model


def quality_score(text: Column, model: KernelModel) -> Column:
    """The probability, from 0 to 1, that a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.scores(describe_all(texts)[1]), 0, 1))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of them, by a checksum of the id, is held out of the fit."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = load(spark, data_dir, "labels").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_score(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

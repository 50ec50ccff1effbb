"""Quality rules: gradient-boosted trees over document statistics.

Shallow trees are grown on binned statistics of a bounded sample of labelled
documents and flattened into arrays of nodes, so that a whole batch of
documents descends each tree with a few numpy steps. Chosen statistics are
held monotone: more symbols, more repeated words or more repeated lines can
only lower a document's score, whatever the labels say.

A document also fails outright when it has too few words or when most of its
words stand in repeated passages. Null texts count as empty and fail. With
no labelled documents the trees are empty and only those two rules decide.
Repeated rows each get the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.statistics import COUNTS, FEATURES, describe_all, labelled_sample
from boxoffice.tables import load

#: Statistics that may only lower the score as they grow.
FALLING = ("symbols", "repeated_words", "repeated_lines", "pipes")


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened: node i's children are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = 40, depth: int = 3,
    rate: float = 0.2, bins: int = 32, penalty: float = 5.0, smallest: int = 10,
) -> Trees:
    """Boost trees on the logistic loss by histogram splits under monotone constraints.

    A split on a falling statistic is allowed only if the right child's value
    is not above the left one's, and both children are then bounded by the
    middle of the two, which keeps the constraint for all their descendants.
    """
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return Trees(4.0 if len(y) == 0 or y[0] else -4.0, *(np.zeros((0, k)) for k in (inner, inner, leaves)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
    base = float(np.log(y.mean() / (1 - y.mean())))
    total = np.full(len(y), base)
    features, thresholds = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    values = np.zeros((trees, leaves))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), int), np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        value = lambda g, w, i: np.clip(g / (w + penalty), low[i], high[i])
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            g, w = gradient[rows], weight[rows]
            best = (1e-6, None)
            for f in range(x.shape[1]):
                sums = [np.cumsum(np.bincount(binned[rows, f], v, bins + 1))[:-1] for v in (g, w, np.ones(len(rows)))]
                (gl, wl, nl), (gr, wr, nr) = sums, (g.sum() - sums[0], w.sum() - sums[1], len(rows) - sums[2])
                left, right = value(gl, wl, i), value(gr, wr, i)
                gain = gl * left - (wl + penalty) * left**2 / 2 + gr * right - (wr + penalty) * right**2 / 2
                gain[(nl < smallest) | (nr < smallest) | ((right > left) & (f in falling))] = -np.inf
                gain[len(cuts[f]):] = -np.inf
                k = int(np.argmax(gain))
                whole = value(g.sum(), w.sum(), i)
                gained = gain[k] - g.sum() * whole + (w.sum() + penalty) * whole**2 / 2
                if gained > best[0]:
                    best = (gained, (f, k, left[k], right[k]))
            children = 2 * i + 1, 2 * i + 2
            for c in children:
                low[c], high[c] = low[i], high[i]
            if best[1] is None:  # everything goes left
                node[rows] = children[0]
                continue
            f, k, left, right = best[1]
            features[t, i], thresholds[t, i] = f, cuts[f][k]
            if f in falling:
                low[children[0]] = high[children[1]] = (left + right) / 2
            node[rows] = np.where(binned[rows, f] > k, children[1], children[0])
        for leaf in range(leaves):
            rows = node == inner + leaf
            values[t, leaf] = rate * value(gradient[rows].sum(), weight[rows].sum(), inner + leaf) if rows.any() else 0
        total += values[t, node - inner]
    return Trees(base, features, thresholds, values)


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 10_000) -> Trees:
    """Trees from about ``rows`` labelled documents (at most twice as many reach the driver)."""
    sample = labelled_sample(docs, labels, label, rows).select("features", "label").toArrow()
    x = np.array(sample["features"].to_pylist()).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, y := sample["label"].to_numpy()])
    return fit_trees(x[order], y[order], [FEATURES.index(f) for f in FALLING])


def judged(text: Column, rules: Trees, least_words: int = 50, threshold: float = 0.5) -> Column:
    """A struct of ``COUNTS``, ``base_failed``, ``score`` and ``kept`` for a text column."""

    fields = [*(f"{c}:bigint" for c in COUNTS), "base_failed:boolean", "score:double", "kept:boolean"]

    @F.arrow_udf(f"struct<{','.join(fields)}>")
    def judge(texts: pa.Array) -> pa.Array:
        counts, features = describe_all(texts)
        n_words, repeated = counts[:, 0], counts[:, 4]
        failed = (n_words < least_words) | (100 * repeated > 50 * n_words)
        score = rules.scores(features)
        columns = [*counts.T, failed, score, ~failed & (score >= threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "score", "kept"])

    return judge(text)


def keep_good(docs: DataFrame, labels: DataFrame, least_words: int = 50) -> DataFrame:
    """The documents that pass the rules, with their columns as they are.

    Texts below 50 words need rules that could be learned: where the labels don't tell good from bad, they go.
    """
    rules = learn_rules(docs, labels)
    if not np.isfinite(rules.threshold).any():
        least_words = max(least_words, 50)
    return docs.where(judged(F.col("text"), rules, least_words)["kept"])


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = load(spark, data_dir, "documents")
    rules = learn_rules(docs, load(spark, data_dir, "labels"))
    verdict = docs.select("doc_id", judged(F.col("text"), rules).alias("v"))
    return verdict.select("doc_id", *(F.col(f"v.{c}") for c in COUNTS), "v.base_failed", "v.kept", "v.score")

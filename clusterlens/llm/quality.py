"""A quality classifier: gradient-boosted trees over statistics of whole texts.

Texts are summed up by counts of character classes, words and lines. Trees are
grown on histograms of these statistics from a bounded sample of labelled
documents, then flattened into arrays, so that a task scores a batch of texts
with a few numpy steps per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.words import SPACED, Splitter, pieces, text_bytes

#: Character classes; what is in none of them counts as a letter outside ASCII or a control character.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",", b"!?", b"|", b"*#$%&", b"<>{}[]=/\\", b"'\"-_:;()",
)
_LINES = Splitter(b"\n\r", False)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text; zeros for null and empty texts."""
    data, at = text_bytes(column)
    n, size = len(column), np.maximum(np.diff(at), 1).astype(float)
    kind = np.full(256, len(CLASSES), np.int64)
    for i, members in enumerate(CLASSES):
        kind[list(members)] = i
    owner = np.repeat(np.arange(n) * (len(CLASSES) + 1), np.diff(at))
    shares = np.bincount(owner + kind[data], minlength=n * (len(CLASSES) + 1)).reshape(n, -1) / size[:, None]
    columns = [np.log1p(np.diff(at)), *shares.T]
    for splitter in (SPACED, _LINES):
        units = splitter.scan(column)
        count = np.maximum(units.counts, 1)
        length = np.bincount(units.text, units.ends - units.starts, n) / count
        distinct = np.unique((units.text.astype(np.uint64) << np.uint64(40)) | (units.hashes >> np.uint64(24)))
        different = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n) / count
        columns += [np.log1p(units.counts), np.log1p(length), different]
    return np.column_stack(columns)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth as arrays: node k has the children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, weight: float = 1.0) -> Forest:
    """Boost ``trees`` on histograms of ``bins`` levels a feature; ``weight`` damps small leaves."""
    inner = (1 << depth) - 1
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    feature, limit, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not len(y):
        return Forest(base, feature[:0], limit[:0], leaf[:0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    total = np.full(len(y), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(x.shape[1]):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, v, width * bins).reshape(width, bins) for v in (slope, bend))
                left, heavy = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left[:, -1:], heavy[:, -1:]
                gain = left**2 / (heavy + weight) + (all_g - left) ** 2 / (all_h - heavy + weight) - all_g**2 / (all_h + weight)
                gain[:, len(edges[f]) :] = 0
                place = gain.argmax(1)
                better = gain[np.arange(width), place] > best
                best = np.where(better, gain[np.arange(width), place], best)
                cut = np.where(better, place, cut)
                for k in np.flatnonzero(better):
                    feature[t, first + k], limit[t, first + k] = f, edges[f][place[k]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > cut[node - first])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
        leaf[t] = rate * g / (h + weight)
        total += leaf[t][node - inner]
    return Forest(base, feature, limit, leaf)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000) -> Forest:
    """Fit a forest on documents that are not held out.

    Learns from ``most_rows`` labelled documents at most, chosen by a hash of the
    id. Of several labels of one document the mean decides; null labels do not
    count. Without labels every text gets the score 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = known.withColumn("order", order).where(F.col("order") < F.lit((1 << 30) * min(1.0, 1.2 * most_rows / max(1, known.count()))))

    @F.arrow_udf("array<double>")
    def measure(text: pa.Array) -> pa.Array:
        parts = [pa.array(list(statistics(p.column(0)))) for p in pieces([pa.RecordBatch.from_arrays([text], ["text"])], "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("order", "doc_id", "label", measure("text").alias("x"))
    rows = rows.orderBy("order", "doc_id", "x").limit(most_rows).toArrow()
    if not rows.num_rows:
        return fit_forest(np.zeros((0, 1)), np.zeros(0))
    return fit_forest(np.array(rows["x"].to_pylist()), rows["label"].to_numpy().astype(float))


def score_column(forest: Forest, text: Column | str = "text") -> Column:
    """The forest's score of a text column, 0 to 1. Null counts as an empty text."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [forest.score(statistics(p.column(0))) for p in pieces([pa.RecordBatch.from_arrays([column], ["text"])], "text")]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts (score 0.5 or more), with all their columns, whatever their names.

    Null texts are judged as empty ones; repeated rows go or stay together.
    """
    return docs.where(score_column(train(docs, labels)) >= 0.5)

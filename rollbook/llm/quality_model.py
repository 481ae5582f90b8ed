"""A text-quality score from gradient-boosted trees over document statistics.

Training sorts each statistic into a few dozen bins and grows trees on gradient histograms of
those bins. The finished trees are flat arrays with one column per tree, so numpy moves all
documents of a batch down all trees at once, one level at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.labelled import crc_fold, labelled_sample

SAMPLE_ROWS = 20_000
TREES, DEPTH, RATE, BINS, LEAF_ROWS, PENALTY = 80, 4, 0.15, 48, 10, 1.0

_BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b"!", b"|", b"#$%&*@^~", b".,;:?", b"<>{}[]()=/\\_"]
_GROUP_OF_BYTE = np.zeros((256, len(_BYTE_GROUPS)))
for _at, _group in enumerate(_BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_group), _at] = 1
_CHUNK = 1 << 16


def statistics(text: str) -> list[float]:
    """Length, vocabulary, repetition and character statistics of one whole text."""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(raw))
    pairs = len(set(zip(words, words[1:])))
    alike = sum(map(str.__eq__, words, words[1:]))
    packer = zlib.compressobj(1)
    packed = sum(len(packer.compress(raw[i:i + _CHUNK])) for i in range(0, len(raw), _CHUNK)) + len(packer.flush())
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUP_OF_BYTE / size
    return [np.log1p(len(words)), len(raw) / n, len(set(words)) / n, pairs / n, alike / n,
            len(set(lines)) / len(lines), len(lines) / n, max(map(len, words), default=0), packed / size, *shares]


@dataclass
class Forest:
    """Complete trees of one depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (inner nodes, trees)
    limit: np.ndarray    # (inner nodes, trees); larger values go right
    leaf: np.ndarray     # (leaves, trees)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.zeros((len(rows), self.leaf.shape[1]), dtype=np.intp)
        tree, row = np.arange(self.leaf.shape[1]), np.arange(len(rows))[:, None]
        while len(self.feature) and len(node) and node[0, 0] < len(self.feature):
            right = rows[row, self.feature[node, tree]] > self.limit[node, tree]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[node - len(self.feature), tree].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boosted trees for ``labels`` (0 or 1); without rows of both labels, a constant score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    feature = np.zeros((inner, TREES), dtype=np.intp)
    limit, leaf = np.full((inner, TREES), np.inf), np.zeros((inner + 1, TREES))
    if len(set(labels.tolist())) < 2:
        return Forest(feature, limit, leaf, base)
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    margin = np.full(len(rows), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.intp)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first) * width)[:, None] * BINS + np.arange(width) * BINS + binned
            shape = (nodes, width, BINS)

            def histogram(values: np.ndarray) -> np.ndarray:
                flat = np.bincount(cell.ravel(), np.repeat(values, width), nodes * width * BINS)
                return flat.reshape(shape).cumsum(axis=2)

            g, h, n = histogram(gradient), histogram(weight), histogram(np.ones(len(rows)))
            all_g, all_h, all_n = (x[:, :, -1:] for x in (g, h, n))
            gain = g ** 2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g ** 2 / (all_h + PENALTY)
            gain[(n < LEAF_ROWS) | (all_n - n < LEAF_ROWS)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            split, cut = np.divmod(best, BINS)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            feature[first:first + nodes, tree] = split
            limit[first:first + nodes, tree] = np.where(useful, edges[np.minimum(cut, BINS - 2), split], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node, tree]] > limit[node, tree])
        node -= inner
        total = np.bincount(node, gradient, inner + 1)
        leaf[:, tree] = RATE * total / (np.bincount(node, weight, inner + 1) + PENALTY)
        margin += leaf[node, tree]
    return Forest(feature, limit, leaf, base)


def _statistics_rows(texts: pd.Series) -> np.ndarray:
    width = 9 + len(_BYTE_GROUPS)
    return np.array([statistics(t or "") for t in texts], dtype=float).reshape(len(texts), width)


def train_quality(docs: DataFrame, labels: DataFrame, keep: Column | None = None, rows: int = SAMPLE_ROWS) -> Forest:
    """A model of ``labels.quality`` from at most ``rows`` labelled documents.

    The statistics are taken on the executors; the driver gets a few numbers per document.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(_statistics_rows(batch["text"])), "label": batch["label"]})

    found = labelled_sample(docs, labels, "quality", rows, keep) \
        .mapInPandas(measured, "x array<double>, label int").toPandas()
    width = 9 + len(_BYTE_GROUPS)
    return fit(np.array(found["x"].tolist(), dtype=float).reshape(len(found), width), found["label"].to_numpy(float))


def quality_score(model: Forest, text: Column) -> Column:
    """The probability that a text is marked as good; null and empty texts are scored as well."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_statistics_rows(texts)), dtype=float)

    return score(text)


def keep_good(docs: DataFrame, model: Forest, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more, with their columns as they are."""
    return docs.where(quality_score(model, F.col("text")) >= least)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, learnt without a held-out third of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    model = train_quality(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

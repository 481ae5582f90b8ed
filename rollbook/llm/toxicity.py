"""A toxicity score from a linear model over character n-grams.

An n-gram's value in a text is 1 if it occurs there, scaled by the naive Bayes log-count ratio:
how much likelier the n-gram is in toxic texts than in others. A logistic regression over the
scaled values gives the weights. N-grams are hashed into a fixed number of buckets, and only
the buckets that tell the classes apart best take part, so scoring a text is one table lookup
per character and length.

The model learns from distinct texts, and a group of near copies weighs about as much as one
text. Otherwise the n-grams of one text with many copies would take the places of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.labelled import crc_fold, distinct_labelled_sample
from rollbook.llm.near_dedup import BANDS, ROWS, shingles, signatures

SAMPLE_ROWS = 20_000
LENGTHS = (4, 5, 6)
BUCKET_BITS = 20
FEATURES = 1024
SMOOTHING = 1.0
#: Tasks that count n-grams of the sample, each in all buckets.
COUNTING_TASKS = 12
#: Parts of the buckets whose counts are summed up, and whose best features are chosen, apart from each other.
BUCKET_RANGES = 16
#: Features that a step of the fit looks at together.
FEATURES_AT_ONCE = 1 << 17
#: Texts whose similarity keys are computed together.
TEXTS_AT_ONCE = 500
THRESHOLD = 0.3


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of the lower-cased text, with repeats; texts are padded with spaces."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    out, rolled = [], raw
    for n in range(2, max(LENGTHS) + 1):
        if len(rolled) < 2:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + raw[n - 1:]
        if n in LENGTHS:
            out.append(((rolled ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


@dataclass
class NgramModel:
    weight: np.ndarray  # one per bucket, already multiplied by the log-count ratio
    bias: float

    def score(self, text: str) -> float:
        buckets = ngram_buckets(text)
        present = np.unique(buckets[self.weight[buckets] != 0])
        return float(1 / (1 + np.exp(-self.bias - self.weight[present].sum())))


def similarity_keys(texts: list[str]) -> np.ndarray:
    """A row of :data:`BANDS` keys for each text; near copies have some of their keys in common."""
    owner, found, counts, _ = shingles([t.lower().split() for t in texts])
    parts = signatures(len(texts), owner, found, 1 + np.log(counts)).reshape(len(texts), BANDS, ROWS)
    factors = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, ROWS + 1, dtype=np.uint64)
    return (parts * factors).sum(axis=2, dtype=np.uint64)


def text_weights(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One over the most texts of the same label that share one of a text's keys.

    Texts with a key in common thus weigh no more than one text together.
    """
    alike = np.ones(len(keys), int)
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        for column in keys[rows].T:
            _, group, sizes = np.unique(column, return_inverse=True, return_counts=True)
            alike[rows] = np.maximum(alike[rows], sizes[group])
    return 1 / alike


def log_count_ratio(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """How much likelier buckets are in toxic texts, from the texts of each class that have them.

    The last two are the sums over all buckets, of which the arrays may hold only some.
    """
    smoothed = SMOOTHING * (1 << BUCKET_BITS)
    return np.log((toxic + SMOOTHING) / (all_toxic + smoothed)) - np.log((clean + SMOOTHING) / (all_clean + smoothed))


def choose(toxic: np.ndarray, clean: np.ndarray, toxic_texts: float, clean_texts: float) -> np.ndarray:
    """The buckets whose share of texts differs most between the classes, in standard errors."""
    texts = toxic_texts + clean_texts
    share = (toxic + clean) / texts
    error = np.sqrt(share * (1 - share) * (1 / toxic_texts + 1 / clean_texts)) + 1 / texts
    apart = np.abs(toxic / toxic_texts - clean / clean_texts) / error
    return np.sort(np.argsort(-apart, kind="stable")[:FEATURES])


def fit(places: np.ndarray, lengths: np.ndarray, labels: np.ndarray, weights: np.ndarray, scale: np.ndarray,
        steps: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression by Adam over scaled presence, with weighted texts.

    ``places`` holds the features of all texts one after another, two bytes each, and ``lengths``
    how many each text has. Every step goes through the texts in blocks, so memory beyond
    ``places`` does not grow with them.
    """
    ends = np.cumsum(lengths)
    blocks = np.searchsorted(ends, np.arange(0, ends[-1], FEATURES_AT_ONCE), "right")
    blocks = [*np.unique(blocks).tolist(), len(lengths)]
    w, first, second = (np.zeros(len(scale) + 1) for _ in range(3))
    part = weights / weights.sum()
    share = labels @ part
    w[-1] = np.log(share / (1 - share))
    for step in range(1, steps + 1):
        scaled, gradient = scale * w[:-1], penalty * w
        gradient[-1] = 0
        for a, b in zip([0, *blocks], blocks):
            start = ends[a - 1] if a else 0
            found = places[start:ends[b - 1]] if b else places[:0]
            sums = np.append(0, np.cumsum(scaled[found]))
            margin = sums[ends[a:b] - start] - sums[ends[a:b] - lengths[a:b] - start] + w[-1]
            error = (1 / (1 + np.exp(-margin)) - labels[a:b]) * part[a:b]
            gradient[:-1] += scale * np.bincount(found, np.repeat(error, lengths[a:b]), len(scale))
            gradient[-1] += error.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                   rows: int = SAMPLE_ROWS) -> NgramModel:
    """A model of ``labels.toxic`` from at most ``rows`` distinct labelled texts.

    Texts stay on the executors, and so do the counts of most buckets. The driver gets the best
    buckets of each range, and for each text of the sample its similarity keys and the chosen
    buckets it has. Without texts of both classes the score is constant.
    """
    sample = distinct_labelled_sample(docs, labels, "toxic", rows, keep) \
        .repartition(COUNTING_TASKS, "text_id").persist(StorageLevel.MEMORY_AND_DISK)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                block = batch.iloc[at:at + TEXTS_AT_ONCE]
                keys = [k.tobytes() for k in similarity_keys(block["text"].tolist())]
                yield pd.DataFrame({"text_id": block["text_id"], "label": block["label"], "keys": keys})

    texts = sample.mapInPandas(keyed, "text_id long, label int, keys binary").toPandas()
    toxic_share = texts["label"].mean() if len(texts) else 0.0
    if toxic_share in (0, 1):
        sample.unpersist()
        return NgramModel(np.zeros(1 << BUCKET_BITS, np.float32), 20.0 if toxic_share else -20.0)
    keys = np.frombuffer(b"".join(texts["keys"]), np.uint64).reshape(len(texts), BANDS)
    weights = pd.Series(text_weights(keys, texts["label"].to_numpy()), texts["text_id"])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
        for batch in batches:
            for text, label, weight in zip(batch["text"], batch["label"], weights[batch["text_id"]]):
                counts[label, np.unique(ngram_buckets(text))] += weight
        clean, toxic = ([part.tobytes() for part in np.split(c, BUCKET_RANGES)] for c in counts)
        yield pd.DataFrame({"range": range(BUCKET_RANGES), "clean": clean, "toxic": toxic})

    clean_texts, toxic_texts = np.bincount(texts["label"], weights, 2).tolist()

    def best(parts: pd.DataFrame) -> pd.DataFrame:
        clean, toxic = (sum(np.frombuffer(p, np.float32).astype(float) for p in parts[c]) for c in ("clean", "toxic"))
        found = choose(toxic, clean, toxic_texts, clean_texts)
        return pd.DataFrame({"bucket": found + int(parts["range"].iloc[0]) * len(clean), "clean": clean[found],
                             "toxic": toxic[found], "all_clean": clean.sum(), "all_toxic": toxic.sum()})

    buckets = sample.coalesce(COUNTING_TASKS).mapInPandas(counted, "range int, clean binary, toxic binary") \
        .groupBy("range").applyInPandas(best, "bucket int, clean double, toxic double, all_clean double, all_toxic double") \
        .toPandas().sort_values("bucket", ignore_index=True)
    sums = buckets.groupby(buckets["bucket"] // ((1 << BUCKET_BITS) // BUCKET_RANGES)).first().sum()
    buckets = buckets.iloc[choose(buckets["toxic"].to_numpy(), buckets["clean"].to_numpy(), toxic_texts, clean_texts)]
    chosen = buckets["bucket"].to_numpy()
    ratio = log_count_ratio(buckets["toxic"].to_numpy(), buckets["clean"].to_numpy(), sums["all_toxic"], sums["all_clean"])

    place = np.full(1 << BUCKET_BITS, -1, np.int16)
    place[chosen] = np.arange(len(chosen))

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(p[p >= 0]).tobytes() for p in (place[ngram_buckets(t)] for t in batch["text"])]
            yield pd.DataFrame({"found": found, "label": batch["label"], "text_id": batch["text_id"]})

    found = sample.mapInPandas(reduced, "found binary, label int, text_id long").toPandas()
    sample.unpersist()
    lengths = found["found"].str.len().to_numpy(np.int64) // 2
    places = np.frombuffer(b"".join(found.pop("found")), np.int16)
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    fitted, bias = fit(places, lengths, found["label"].to_numpy(float), weights[found["text_id"]].to_numpy(), ratio)
    weight[chosen] = fitted * ratio
    return NgramModel(weight, bias)


def toxicity_score(model: NgramModel, text: Column) -> Column:
    """The probability that a text is marked as toxic; null and empty texts are scored as well."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype=float)

    return score(text)


def keep_clean(docs: DataFrame, model: NgramModel, most: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``most``, with their columns as they are."""
    return docs.where(toxicity_score(model, F.col("text")) < most)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document, learnt without a held-out quarter of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    model = train_toxicity(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

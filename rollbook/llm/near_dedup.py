"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

A shingle is five consecutive words; its weight grows with the logarithm of its count. For each
shingle, a Poisson process with the weight as its rate sends arrivals to random components of
the signature, and each component keeps the shingle that arrived first. Once every component
is taken, arrivals later than the latest one kept cannot change anything, and the process
ends. Two texts agree in a component with the probability Jaccard similarity of their weights.

Bands of the signature give candidates, and each candidate pair is verified by the Jaccard
similarity of its shingle sets. The pairs within a band's bucket are not listed. Three steps
find the links between classes without comparing the shingle sets of a whole group with each other:

1. All members of a bucket are compared with its first one.
2. Where a bucket still holds several classes, the members outside its largest class are
   compared with a few members of that class. This joins up large groups of varied copies.
3. Texts in buckets that are still mixed are compared if they share one of their rarest
   shingles. A text has so many of these that two similar texts cannot differ in all of them
   (prefix filtering), so no link is lost. Texts that only share a common passage do not meet.
   A parity bitmap of the shingles gives a lower bound of how many shingles two texts do not
   share, and rules out most pairs that are just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.sinks.storage import fresh_folder

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 5
_COMPONENTS = BANDS * ROWS
_WORDS_AT_ONCE = 500_000
_DRAWS_AT_ONCE = 4096
_PARITY_WORDS = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sorted_distinct(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sorts the values of each text in place and returns where each distinct one starts."""
    for part in np.split(values, np.flatnonzero(np.diff(owner)) + 1):
        part.sort()
    return np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (values[1:] != values[:-1]))[:len(values)])


def shingles(texts: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct shingle hashes of each text with their counts, and a hash of each word sequence.

    The first array tells which text a shingle belongs to. A text of fewer words than a shingle
    has one shingle, and a text without words has none.
    """
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    words = pa.array(chain.from_iterable(texts), pa.large_string(), size=int(lengths.sum())).dictionary_encode()
    known = [xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.large_binary()).to_pylist()]
    hashed = np.array(known, np.uint64)[words.indices.to_numpy()]
    contents = [xxhash.xxh3_64_intdigest(hashed[end - n:end].tobytes()) for end, n in zip(ends, lengths)]
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = ends[owner] - np.arange(len(hashed))  # words from here to the end of the text
    rolled = hashed.copy()
    for i in range(1, WORDS):
        longer = rolled[:-i] * np.uint64(0x9E3779B97F4A7C15) + hashed[i:]
        rolled[:-i] = np.where(left[:-i] > i, longer, rolled[:-i])
    whole = (left >= WORDS) | (left == lengths[owner])
    owner, rolled = owner[whole], _mixed(rolled[whole])
    new = _sorted_distinct(owner, rolled)
    return owner[new], rolled[new], np.diff(np.append(new, len(rolled))), contents


def signatures(texts: int, owner: np.ndarray, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text and component, the shingle whose process reaches it first."""
    first, winner = np.full(texts * _COMPONENTS, np.inf), np.zeros(texts * _COMPONENTS, np.uint64)
    time, done = np.zeros(len(found)), 0
    while len(found):
        width = max(1, _DRAWS_AT_ONCE // len(found))
        turns = np.arange(done, done + width, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = _mixed(found[:, None] + turns)
        gaps = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        place = (draw & np.uint64(0x7FF)).astype(np.intp) % _COMPONENTS  # bits that the gaps leave unused
        place += owner[:, None] * _COMPONENTS
        np.minimum.at(first, place.ravel(), times.ravel())
        row, column = np.nonzero(times == first[place])
        winner[place[row, column]] = found[row]
        done, time = done + width, times[:, -1]
        going = time < first.reshape(texts, _COMPONENTS).max(axis=1)[owner]
        owner, found, weights, time = owner[going], found[going], weights[going], time[going]
    return winner.reshape(texts, _COMPONENTS)


def _signed(ids: list[int], texts: list[list[str]]) -> pd.DataFrame:
    owner, found, counts, contents = shingles(texts)
    parts = signatures(len(texts), owner, found, 1 + np.log(counts)).reshape(len(texts), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
    for i in range(ROWS):
        keys = _mixed(keys * np.uint64(3) + parts[:, :, i])
    low = found.astype(np.uint32)
    new = _sorted_distinct(owner, low)
    low, cuts = low[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
    return pd.DataFrame({
        "id": ids, "content": np.array(contents, np.uint64).astype(np.int64),
        "bands": [k if words else k[:0] for k, words in zip(keys.astype(np.int64), texts)],
        "shingles": [low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signs texts in blocks of about the same number of words; case is ignored."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for number, text in zip(batch["id"], batch["text"]):
            ids.append(number)
            texts.append((text or "").lower().split())
            size += len(texts[-1]) + _COMPONENTS
            if size >= _WORDS_AT_ONCE:
                yield _signed(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield _signed(ids, texts)


def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / max(1, len(x) + len(y) - both))
    return pd.Series(out, dtype=float)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough, in the shared folder."""
    jaccard = F.pandas_udf(_jaccard, "double")
    return pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b") \
        .where(jaccard("set_a", "set_b") >= similarity).select("a", "b").checkpoint()


def _mixed_buckets(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``class`` of the buckets whose members are in several classes."""
    known = shared.join(classes.toDF("id", "class"), "id", "left") \
        .select("bucket", "id", F.coalesce("class", "id").alias("class")).checkpoint()
    several = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")) \
        .where("low < high").select(_dealt_anew("bucket"))
    return known.join(several, "bucket", "left_semi")


def _dealt_anew(key: str) -> Column:
    """``key`` unchanged, but Spark no longer counts on its partitioning and can split a hot key."""
    return F.col(key).bitwiseXOR(F.lit(0)).alias(key)


def _largest_class_pairs(mixed: DataFrame) -> DataFrame:
    """Members outside their bucket's largest class, each with up to four members of that class."""
    by_hash = F.xxhash64("id")
    chosen = F.array_distinct(F.array(F.min("id"), F.max("id"), F.min_by("id", by_hash), F.max_by("id", by_hash)))
    largest = mixed.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"), chosen.alias("chosen")) \
        .groupBy("bucket").agg(F.max(F.struct("n", "class", "chosen")).alias("main")) \
        .select(_dealt_anew("bucket"), "main")
    return mixed.join(largest, "bucket").where("class <> main.class") \
        .select(F.explode("main.chosen").alias("a"), F.col("id").alias("b")).distinct()


def _unpacked(packed: pd.Series) -> pd.Series:
    return packed.map(lambda p: np.frombuffer(p, np.int32))


def _parity(packed: pd.Series) -> pd.DataFrame:
    """A bitmap per text; each shingle flips one bit, so shared shingles cancel out in a comparison."""
    bits = [np.bincount(np.frombuffer(p, np.uint32) % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS) & 1
            for p in packed]
    words = np.packbits(np.array(bits, np.uint8).reshape(-1, 64 * _PARITY_WORDS), axis=1).view(np.int64)
    return pd.DataFrame(words, columns=[f"w{i}" for i in range(_PARITY_WORDS)])


def _rare_shingle_pairs(mixed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts in different classes that share one of their rarest shingles.

    Of ``size`` shingles, two similar texts share at least ``similarity * size``. So one of the
    first ``size - ceil(similarity * size) + 1``, in an order common to all texts, is shared.
    They also differ in at most ``(1 - similarity) / (1 + similarity)`` of their summed sizes.
    """
    found = mixed.select("id", "class").distinct().join(sets, "id") \
        .select("id", "class", F.pandas_udf(_unpacked, "array<int>")("shingles").alias("found")) \
        .select("id", "class", F.size("found").alias("size"), F.explode("found").alias("shingle")).checkpoint()
    repeated = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(_dealt_anew("shingle"), "n")
    single = F.col("size") - F.size("common")  # shingles of no other text come first
    rarest = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1 - single
    keys = found.join(repeated, "shingle").groupBy("id", "class", "size") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common")) \
        .where(rarest > 0).select("id", "class", "size", F.slice("common", 1, rarest.cast("int")).alias("keys"))
    parity = F.pandas_udf(_parity, ", ".join(f"w{i} long" for i in range(_PARITY_WORDS)))
    keys = keys.join(sets, "id").select("id", "class", "size", "keys", parity("shingles").alias("bits")) \
        .select("id", "class", "size", "bits", F.explode("keys.shingle").alias("shingle")).checkpoint()
    largest = keys.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("shingle").agg(F.max(F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes")) \
        .where("classes > 1").select(_dealt_anew("shingle"), F.col("main.class").alias("main"))
    keys = keys.join(largest, "shingle")
    outside = keys.where("class <> main").select(
        "shingle", F.col("id").alias("a"), F.col("class").alias("class_a"), F.col("size").alias("size_a"),
        F.col("bits").alias("bits_a"))
    apart = sum(F.bit_count(F.col(f"bits.w{i}").bitwiseXOR(F.col(f"bits_a.w{i}"))) for i in range(_PARITY_WORDS))
    close = apart <= (F.col("size") + F.col("size_a")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return outside.join(keys, "shingle").where("class_a <> class AND (class = main OR a < id)").where(close) \
        .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id of its class.

    A class is a connected component of texts that are pairwise linked by a similarity of
    ``similarity`` or more. Null texts count as empty; texts without words are alike. Ids are
    whole numbers that tell documents apart: rows that repeat an id count as one document,
    and rows without an id are classes of their own (null). An empty table gives no rows. Other
    columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "signatures")
    docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .where("id IS NOT NULL") \
        .mapInPandas(_sign, "id long, content long, bands array<long>, shingles binary").write.parquet(folder)
    signed = spark.read.parquet(folder)

    first = signed.groupBy("content").agg(F.min("id").alias("id"))
    members = signed.select("id", "content", "bands").join(first, ["content", "id"], "left_semi") \
        .select("id", F.explode("bands").alias("bucket")).distinct()
    heads = members.groupBy("bucket").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select(_dealt_anew("bucket"), "head")
    shared = members.join(heads, "bucket").checkpoint()
    sets = signed.select("id", "content", "shingles").join(shared.select("id").distinct(), "id", "left_semi") \
        .join(first, ["content", "id"], "left_semi").dropDuplicates(["id", "content"]).select("id", "shingles").checkpoint()

    to_head = shared.where("head <> id").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    classes = connected_components(_verified(to_head, sets, similarity))
    to_largest = _largest_class_pairs(_mixed_buckets(shared, classes))
    classes = connected_components(_verified(to_largest, sets, similarity), classes)
    by_shingle = _rare_shingle_pairs(_mixed_buckets(shared, classes), sets, similarity)
    classes = connected_components(_verified(by_shingle, sets, similarity), classes)

    of_text = first.join(classes.toDF("id", "label"), "id", "left") \
        .select(_dealt_anew("content"), F.coalesce("label", "id").alias("class_id"))
    labelled = signed.select("id", "content").join(of_text, "content").select(F.col("id").alias(id_col), "class_id")
    unnamed = docs.where(F.col(f"`{id_col}`").isNull()) \
        .select(F.lit(None).cast("long").alias(id_col), F.lit(None).cast("long").alias("class_id"))
    return labelled.unionByName(unnamed)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; columns as they are."""
    extra = near_duplicates(docs, id_col, text_col, similarity).where(f"`{id_col}` <> class_id")
    return docs.join(extra.select(F.col(id_col).alias("_copy")).distinct(),
                     F.col(f"`{id_col}`") == F.col("_copy"), "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

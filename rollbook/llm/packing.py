"""Documents packed into token sequences of a fixed length with as little padding as possible.

Only the number of pieces of each length matters for a packing, so the plan is made on a
histogram with one count per length. The longest piece left opens a sequence. Its gap is
looked up among the sums of one, two and three lengths that are still available; a sum that
fills the gap exactly is used as often as the counts allow. If there is none, the longest
piece that fits is added and the lookup repeats with the smaller gap.

Spark then numbers the pieces of each length, and the number decides a piece's place in the
plan. Texts never leave the executors.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.ranks import position_in_group
from rollbook.llm.token_ids import text_encoder

SEQUENCE_LENGTH = 2048
SEPARATOR = bytes(4)


class LengthIndex:
    """The available lengths, searchable by the sum of up to three of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)

    def longest(self, most: int) -> int:
        """The largest available length up to ``most``, or 0."""
        found = np.flatnonzero(self.counts[1:most + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two available lengths with the given sum, the most unequal first."""
        large = np.arange(total - 1, (total - 1) // 2, -1)
        small = total - large
        fits = (self.counts[large] > 0) & (self.counts[small] > (large == small))
        at = int(np.argmax(fits)) if len(fits) else 0
        return (int(large[at]), int(small[at])) if len(fits) and fits[at] else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap``; none if there are none."""
        if gap == 0:
            return ()
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        lengths = np.flatnonzero(self.counts[:gap])
        present = sum(1 << int(n) for n in lengths)
        sums = 0
        for n in lengths:
            sums |= present << int(n)
        for first in lengths[::-1]:
            if sums >> (gap - int(first)) & 1:
                self.counts[first] -= 1
                found = self.pair(gap - int(first))
                self.counts[first] += 1
                if found:
                    return (int(first), *found)
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """``(times, lengths)`` for each kind of sequence; ``counts[n]`` pieces have length n."""
    index, plan = LengthIndex(counts), []
    capacity = len(counts) - 1
    while opening := index.longest(capacity):
        used, gap = Counter([opening]), capacity - opening
        index.counts[opening] -= 1
        while (rest := index.exact(gap)) is None:
            if not (longest := index.longest(gap)):
                rest = ()
                break
            often = int(min(index.counts[longest], gap // longest))
            used[longest] += often
            index.counts[longest] -= often
            gap -= often * longest
        used.update(rest)
        for length in rest:
            index.counts[length] -= 1
        more = min(int(index.counts[length]) // n for length, n in used.items())
        for length, n in used.items():
            index.counts[length] -= n * more
        plan.append((more + 1, used))
    return plan


def _places(plan: list[tuple[int, Counter]]) -> pd.DataFrame:
    """For each length, from which of its pieces on which sequences and offsets are filled."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for times, used in plan:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += length * n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]) \
        .sort_values(["length", "first"], ignore_index=True)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is 1 to ``capacity``.

    The input is read three times, so pass a persisted table. One count per length reaches the
    driver, ``capacity`` numbers at most.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts))
    stride = int(counts.max()) + 1
    keys = (places["length"] * stride + places["first"]).to_numpy()
    first, each, sequence, offset = (places[c].to_numpy() for c in ("first", "each", "sequence", "offset"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("_number").to_numpy()
            at = np.searchsorted(keys, length * stride + number, side="right") - 1
            turn, within = np.divmod(number - first[at], each[at])
            yield batch.assign(sequence_id=sequence[at] + turn, offset=offset[at] + within * length)

    row_hash = F.xxhash64(*[F.col(c) for c, kind in pieces.dtypes if kind != "binary"])
    numbered = position_in_group(pieces, ["length"], row_hash, "_number")
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return numbered.mapInPandas(placed, f"{schema}, sequence_id long, offset long")


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
                  text_col: str = "text", with_ids: bool = True, tokenizer_dir: str | None = None) -> DataFrame:
    """The token pieces of whole documents: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and a closing id 0. One of more than ``capacity`` ids is cut from the
    end, so its first piece may be shorter. ``with_ids`` adds ``ids``, little-endian unsigned
    32-bit numbers.
    """
    id_type = dict(docs.dtypes)[id_col]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + SEPARATOR
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[4 * start:4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), *[part] * with_ids))
            yield pd.DataFrame(rows, columns=columns)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return source.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Null and empty texts are a document of one closing id. Repeated rows are packed once each.
    An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    pieces = cut_documents(docs, capacity, id_col, text_col, with_ids, folder)
    return place_pieces(pieces.persist(StorageLevel.MEMORY_AND_DISK), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)

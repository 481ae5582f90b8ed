"""Alignment of two vocabularies' tokens over the same texts, with counts of linked ids.

To move what a model has learnt from one vocabulary to another, one must know which tokens stand
for the same stretch of text. Both tokenizations of a text cover the same bytes. Byte offsets at
which a token of each ends cut them into groups, and all tokens of a group are linked with one
another. How many documents link a pair of ids, over the whole corpus, tells chance from habit.

**Finding the groups.** Where both vocabularies cut alike, their end offsets agree along a
diagonal: token ``i`` of one ends with token ``i + shift`` of the other. The search compares
stretches of doubling length on the current diagonal, then halves back to the first difference,
so one-to-one stretches are jumped over. At a difference, it steps through both sides up to the
next shared end, which also gives the new shift.

**Counting pairs.** Documents are gathered in blocks of bounded text. A block sends each of its
distinct pairs once, with the number of its documents that hold it, so a pair that every document
holds arrives as one row per block. The totals go back to the blocks, which add up their documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.remembered import COMMON, Remembered
from rollbook.llm.token_files import in_slices
from rollbook.llm.token_ids import END_OF_TEXT, SPLIT_PATTERN
from rollbook.sinks.storage import fresh_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_TEXT = 1 << 24
_TEXT_AT_ONCE = 1 << 19
_WIDE_GROUP = 1 << 16  # groups with more links than this are counted by distinct ids

# White space in any version of Unicode, and characters that some versions count as such.
_SPACE = r"\s\u180e\u200b\ufeff"
_CUT = re.compile(rf"(?<=[^{_SPACE}])(?= [^{_SPACE}])")
_UNEVEN = re.compile(rf"[{_SPACE}] | [{_SPACE}]| \Z")


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoVocabularies:
    """Encodes texts with both vocabularies: a byte-level one, which is given a space before the
    text, and a piece vocabulary, which adds that space itself.

    Neither merges across a single space between two other characters, so texts are cut there.
    """

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.first = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        letters = _byte_of_letter()
        size = self.first.get_vocab_size()
        self.first_bytes = [bytes(letters.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(size)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        ranks = {b: i for i, b in enumerate(self.first_bytes) if i != self.first.token_to_id(END_OF_TEXT)}
        self.quick = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_lengths = np.array([len(b) for b in self.first_bytes])
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        self.cuts_apply = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known = Remembered()

    def _first_ids(self, text: str) -> list[int]:
        if COMMON.fullmatch(text):  # the quicker library splits these texts alike
            return self.quick.encode_ordinary(text)
        return self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_pieces(self, pieces: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Both sides' ids of a space and each piece, or ``None`` where one does not give back its bytes."""
        found = []
        for piece, b in zip(pieces, self.second.encode(pieces)):
            a, whole = self._first_ids(" " + piece), b" " + piece.encode()
            same = b"".join([self.first_bytes[i] for i in a]) == b"".join([self.second_bytes[i] for i in b]) == whole
            found.append((array("i", a).tobytes(), array("i", b).tobytes()) if same else None)
        return found

    def _cut(self, text: str) -> list[str]:
        whole = " " + text
        if not self.cuts_apply:
            return [text]
        if _UNEVEN.search(whole):
            return [p[1:] for p in _CUT.split(whole)]
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both sides' 32-bit ids per text; both empty where a text has no tokens."""
        cut = [self._cut(t) if t else [] for t in texts]
        pieces = set().union(*cut)
        self.known.learn(pieces, self._encode_pieces)
        out = []
        for text, c in zip(texts, cut):
            found = [self.known[p] for p in c] or [None]
            if c and None in found:
                found = self._encode_pieces([text])
            out.append((b"".join([f[0] for f in found]), b"".join([f[1] for f in found])) if found[0] else (b"", b""))
        self.known.forget_long(pieces)
        return out


@lru_cache(maxsize=1)
def two_vocabularies(folder: str) -> TwoVocabularies:
    """This worker's encoders for the vocabulary files in ``folder``."""
    return TwoVocabularies(folder)


# --- groups ------------------------------------------------------------------------------------

def shared_stretches(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Stretches of tokens whose ends both sides share, one to one.

    ``a`` and ``b`` are rising end offsets with the same last one. Returns where each stretch
    starts in ``a``, where it stops there, and where it starts in ``b``.
    """
    n, i, j = len(a), 0, 0
    a, b = [*a, -1], [*b, -2]  # the ends of the lists differ, which stops every comparison
    starts, stops, others = [], [], []
    while i < n:
        x, y = a[i], b[j]
        while x != y:  # an irregular group: up to the next shared end
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        starts.append(i)
        others.append(j)
        i, j, step = i + 1, j + 1, 1
        while a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        stops.append(i)
    return starts, stops, others


def _closing(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` tokens ends a group."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _digits(size: int) -> np.ndarray:
    """The decimal digits of every id below ``size``, to the right, with zero bytes before them."""
    width = len(str(size))
    text = b"".join(str(i).encode().rjust(width, b"\0") for i in range(size))
    return np.frombuffer(text, np.uint8).reshape(size, width)


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, vocabularies: TwoVocabularies):
        self.vocabularies = vocabularies
        self.digits = _digits(max(len(vocabularies.first_bytes), len(vocabularies.second_bytes)))

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Per text ``(n_a, n_b, n_groups, n_links, digest)``; then its distinct linked pairs, as
        text number, pair (first id times 2**15 plus second) and number of links, in order."""
        encoded = self.vocabularies.encode(texts)
        n_a, n_b = (np.array([len(e[k]) // 4 for e in encoded], np.int64) for k in (0, 1))
        a, b = (np.frombuffer(b"".join(e[k] for e in encoded), np.int32) for k in (0, 1))
        none = np.zeros(0, np.int64)
        if len(a) == 0:
            return [(0, 0, 0, 0, "") for _ in texts], none, none, none
        ends_a, ends_b = np.cumsum(self.vocabularies.first_lengths[a]), np.cumsum(self.vocabularies.second_lengths[b])
        starts, stops, others = map(np.array, shared_stretches(ends_a.tolist(), ends_b.tolist()))
        close_a = _closing(starts, stops, len(a))
        close_b = _closing(others, others + stops - starts, len(b))
        group_a, group_b = np.cumsum(close_a) - close_a, np.cumsum(close_b) - close_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        text_of_group = np.repeat(np.arange(len(texts)), n_a)[close_a]
        links = np.bincount(text_of_group, size_a * size_b, len(texts)).astype(np.int64)
        groups = np.bincount(text_of_group, minlength=len(texts))
        digests = self._digests(a, b, group_a, group_b, size_a, size_b, close_a, close_b, n_a + n_b)
        summary = list(zip(n_a.tolist(), n_b.tolist(), groups.tolist(), links.tolist(), digests))
        return summary, *self._pairs(a, b, group_a, size_a, size_b, text_of_group)

    def _digests(self, a, b, group_a, group_b, size_a, size_b, close_a, close_b, tokens) -> list[str]:
        """Checksums of the groups written as ``a1,a2|b1;a3|b2,b3``."""
        width = self.digits.shape[1]
        line = np.empty((len(a) + len(b), width + 1), np.uint8)
        at_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
        at_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
        line[at_a, :width], line[at_b, :width] = self.digits[a], self.digits[b]
        line[at_a, width], line[at_b, width] = np.where(close_a, ord("|"), ord(",")), np.where(close_b, ord(";"), ord(","))
        written = line != 0
        stops = np.cumsum(np.r_[0, written.sum(axis=1)])[np.cumsum(np.r_[0, tokens])].tolist()
        text = line[written].tobytes()
        return [hashlib.sha256(text[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(stops, stops[1:])]

    def _pairs(self, a, b, group_a, size_a, size_b, text_of_group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts_a, starts_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        wide = size_a * size_b > _WIDE_GROUP
        repeats = np.where(wide, 0, size_b)[group_a]
        first = np.repeat(np.arange(len(a)), repeats)
        place = np.arange(len(first)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        group = group_a[first]
        keys = (text_of_group[group] << 31) | (a[first].astype(np.int64) << 15) | b[starts_b[group] + place]
        keys, counts = np.unique(keys, return_counts=True)
        if wide.any():
            more_keys, more = [keys], [counts]
            for g in np.flatnonzero(wide):
                ids_a, times_a = np.unique(a[starts_a[g]:starts_a[g] + size_a[g]], return_counts=True)
                ids_b, times_b = np.unique(b[starts_b[g]:starts_b[g] + size_b[g]], return_counts=True)
                pair = (ids_a.astype(np.int64)[:, None] << 15) | ids_b
                more_keys.append(((text_of_group[g] << 31) | pair).ravel())
                more.append(np.outer(times_a, times_b).ravel())
            keys, place = np.unique(np.concatenate(more_keys), return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, np.concatenate(more))
            counts = total
        return keys >> 31, keys & ((1 << 31) - 1), counts


# --- the corpus --------------------------------------------------------------------------------

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _align_blocks(source: DataFrame, folder: str, block_text: int) -> DataFrame:
    """One row per block of documents (id, text): what each document gave, the block's distinct
    pairs with the number of its documents that hold them, and where each document uses them."""
    id_type = source.schema["id"].dataType.simpleString()
    documents = f"array<struct<doc_id:{id_type},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint," \
                "groups_sha256:string,n_pairs:bigint>>"
    schema = f"block string, documents {documents}, pairs array<int>, holding array<int>, places binary, times binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(two_vocabularies(folder))
        docs, pairs, times, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            distinct, places, holding = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            ids = pa.concat_arrays([d[0] for d in docs])
            columns = [ids, *(pa.array([s[k] for d in docs for s in d[1]]) for k in range(5)),
                       pa.array(np.concatenate([d[2] for d in docs]))]
            rows = pa.StructArray.from_arrays(columns, ["doc_id", *_COUNTS, "groups_sha256", "n_pairs"])
            one = pa.array([0, len(rows)], pa.int32())
            ends = pa.array([0, len(distinct)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(one, rows),
                 pa.ListArray.from_arrays(ends, pa.array(distinct.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(holding.astype(np.int32))),
                 pa.array([places.astype("<u4").tobytes()], pa.binary()),
                 pa.array([np.concatenate(times).astype("<u4").tobytes()], pa.binary())],
                ["block", "documents", "pairs", "holding", "places", "times"])

        for batch in batches:
            for some in in_slices(batch, "text", _TEXT_AT_ONCE):
                summary, text, pair, count = aligner.align(some.column("text").to_pylist())
                docs.append((some.column("id"), summary, np.bincount(text, minlength=len(summary)).astype(np.int64)))
                pairs.append(pair)
                times.append(count)
                held += some.column("text").nbytes
                if held >= block_text:
                    yield block()
                    docs, pairs, times, held = [], [], [], 0
        if docs:
            yield block()

    return source.mapInArrow(blocks, schema)


def _totals(blocks: DataFrame) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``best``: whether no pair of its first id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "holding")).alias("p")) \
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holding").alias("n"))
    pairs = pairs.withColumn("a", F.shiftright("pair", 15))
    highest = pairs.groupBy("a").agg(F.max("n").alias("most"))
    return pairs.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    tokenizer_dir: str | None = None, block_text: int = BLOCK_TEXT) -> DataFrame:
    """One row per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is the most frequent one of its first id in the corpus, ties included), ``count_sum``
    (documents that hold the pair, summed over links) and ``groups_sha256``.

    Null and empty texts, and texts that a vocabulary does not give back byte by byte, have no
    tokens: all numbers are 0 and the checksum is ''. Repeated rows count as documents of their own.
    An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    path = fresh_folder(docs.sparkSession, "aligned")
    _align_blocks(source, folder, block_text).write.option("compression", "zstd").parquet(path)
    blocks = docs.sparkSession.read.parquet(path)
    used = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(_totals(blocks), "pair") \
        .groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("found"))
    known = blocks.select("block", "documents", "places", "times").join(used, "block", "left")

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents, found = batch.column("documents")[row].values, batch.column("found")[row].values
                places, times = (np.frombuffer(batch.column(c)[row].as_py(), "<u4") for c in ("places", "times"))
                n = np.zeros((2, len(found) if found is not None else 0), np.int64)
                if found is not None:
                    at = found.field("place").to_numpy()
                    n[0, at], n[1, at] = found.field("best").to_numpy(zero_copy_only=False), found.field("n").to_numpy()
                stops = np.cumsum(documents.field("n_pairs").to_numpy())
                sums = [np.r_[0, np.cumsum(times * n[k][places])] for k in (0, 1)]
                starts = np.r_[0, stops[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [documents.field("doc_id"), *(documents.field(c) for c in _COUNTS),
                     *(pa.array(s[stops] - s[starts]) for s in sums), documents.field("groups_sha256")],
                    ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])

    id_type = source.schema["id"].dataType.simpleString()
    return known.select("documents", "places", "times", "found").mapInArrow(
        added_up, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, with the corpus's counts."""
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"))

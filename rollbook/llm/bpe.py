"""BPE encoding and decoding of whole texts with word-end vocabularies.

The most frequent words of the corpus are encoded once and compiled into a transducer that all
workers map into memory. Words outside it are merged exactly, pair by pair in rank order.

Texts of common characters are split into words here. Libraries know different versions of Unicode, so
other texts are normalised and split by the vocabulary's own rules, in the library they were written for.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import json
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from rollbook.llm.remembered import COMMON, LATIN, LONGEST
from rollbook.llm.word_lexicon import Lexicon, build
from rollbook.sinks.storage import fresh_folder

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
_CACHED_WORDS = 500_000
_TEXTS_AT_ONCE = 200
#: How finely word counts are told apart when the most frequent words are chosen: steps per doubling.
_COUNT_STEPS = 8
_TOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^\s0-9{LATIN}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEnds:
    """A vocabulary with merges, word ends and special tokens, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        letters = _byte_letters()
        self._inner = [vocabulary[c] for c in letters]
        self._last = [vocabulary[c + content["model"]["end_of_word_suffix"]] for c in letters]
        self._marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._normalizer = Tokenizer.from_file(path).normalizer
        split = content["pre_tokenizer"]["pretokenizers"][0]
        self._split = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        self._remembered: dict[str, tuple[int, ...]] = {}

    def parts(self, text: str) -> list[str]:
        """Special tokens (odd places) and the texts between them."""
        return self._marks.split(text)

    def words(self, text: str) -> list[str]:
        """The words between white space, composed and in lower case."""
        if COMMON.fullmatch(text):
            return text.lower().split()
        return [w for w in self._normalizer.normalize_str(text).split(" ") if w]

    def merge(self, word: str) -> list[int]:
        """The ids of one word by exact merging: always the lowest rank, leftmost first."""
        tokens = _TOKEN.findall(word) if COMMON.fullmatch(word) else [t for t, _ in self._split.pre_tokenize_str(word)]
        out = []
        for token in tokens:
            out += self._remembered.get(token) or self._merge_token(token)
        return out

    def _merge_token(self, token: str) -> Sequence[int]:
        """Merges one letter run, digit or run of signs, and remembers all but long ones."""
        raw = token.encode("utf-8", "replace")
        ids = [self._inner[b] for b in raw]
        ids[-1] = self._last[raw[-1]]
        if len(ids) > LONGEST:
            return self._merge_long(ids)
        if len(self._remembered) >= _CACHED_WORDS:
            self._remembered.clear()
        self._remembered[token] = merged = tuple(self._merge_short(ids))
        return merged

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Looks through all pairs before each step, which is fastest for ordinary words."""
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at] = new = self.merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], new), none)
            if at < len(ranks):
                ranks[at] = rank_of((new, ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Takes n log n steps: waiting pairs in a heap, neighbours linked by place."""
        end, after, before = len(ids), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.ranks[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, at, pair = heapq.heappop(waiting)
            right = after[at]
            if right == end or (ids[at], ids[right]) != pair:  # one of the two was merged meanwhile
                continue
            ids[at], ids[right] = self.merged[rank], None
            after[at] = following = after[right]
            if following < end:
                before[following] = at
            for left, other in ((before[at], at), (at, following)):
                if left >= 0 and other < end and (pair := (ids[left], ids[other])) in self.ranks:
                    heapq.heappush(waiting, (self.ranks[pair], left, pair))
        return [i for i in ids if i is not None]

    def decode(self, ids: Iterator[int]) -> str:
        """The tokens' own strings with a space between them; this vocabulary has no decoder."""
        return " ".join([self.names[i] for i in ids])


@lru_cache(maxsize=2)
def word_ends(tokenizer_dir: str) -> WordEnds:
    return WordEnds(os.path.join(tokenizer_dir, VOCABULARY))


def frequent_words(docs: DataFrame, tokenizer_dir: str, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all rows of ``docs`` (column ``text``), at most ``most`` of them.

    The driver first gets a histogram of the words' counts, then only the words above the count that at
    most ``most`` words reach. Words of over ``LONGEST`` letters are left out.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = word_ends(tokenizer_dir)
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                for part in vocabulary.parts(text or "")[::2]:
                    counts.update(vocabulary.words(part))
            kept = {w: n for w, n in counts.items() if len(w) <= LONGEST}
            yield pd.DataFrame({"word": pd.Series(list(kept), dtype=object), "n": pd.Series(list(kept.values()), dtype="int64")})

    counts = docs.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .select("word", F.floor(F.log2("n") * _COUNT_STEPS).alias("step")).persist(StorageLevel.DISK_ONLY)
    try:
        lowest, taken = None, 0
        for step, words in sorted(counts.groupBy("step").count().collect(), reverse=True):
            taken += words
            if taken > most:
                break
            lowest = step
        return [] if lowest is None else [r["word"] for r in counts.where(F.col("step") >= lowest).collect()]
    finally:
        counts.unpersist()


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: WordEnds) -> str:
    """Compile ``words`` and hand the file to every executor; returns its name there."""
    entries = sorted((w.encode("utf-8", "replace"), vocabulary.merge(w)) for w in set(words) if w)
    data = build([w for w, _ in entries], [ids for _, ids in entries])
    target = fresh_folder(spark, "lexicon") + ".npy"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    file = io.BytesIO()
    np.save(file, data)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(file.getvalue())
    out.close()
    spark.sparkContext.addFile(target)
    return path.getName()


class _Encoded(dict):
    """Ids (little-endian) and token strings of the words met so far by this worker process."""

    def __init__(self, vocabulary: WordEnds, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > _CACHED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for word, ids in zip(new, self.lexicon.ids([w.encode("utf-8", "replace") for w in new])):
            known = self.vocabulary.merge(word) if ids is None else ids.tolist()
            self[word] = np.array(known, "<u4").tobytes(), self.vocabulary.decode(known)

    def forget_long(self, words: set[str]) -> None:
        """Long words hardly return, and a few of them would fill the memory."""
        for word in words:
            if len(word) > LONGEST:
                del self[word]


@lru_cache(maxsize=1)
def _encoded_words(tokenizer_dir: str, lexicon_path: str) -> _Encoded:
    """Kept between the tasks of a worker process, as most new words of one task return in the next."""
    return _Encoded(word_ends(tokenizer_dir), Lexicon(np.load(lexicon_path, mmap_mode="r")))


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None, digests: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` per row.

    With ``digests``, ``ids`` and ``decoded`` are SHA-256 checksums instead. Null texts count as
    empty and have no ids. Repeated rows are encoded alike, an empty table gives no rows, and
    other columns are ignored, whatever their names. A text without spaces is one word of any length,
    which takes n log n steps.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    name = share_lexicon(docs.sparkSession, frequent_words(source.select("text"), folder), word_ends(folder))

    def written(parts: list, known: _Encoded) -> tuple:
        ids, names = [], []
        for place, part in enumerate(parts):
            if place % 2:
                found = [(known.vocabulary.special[part].to_bytes(4, "little"), part)]
            else:
                found = [known[w] for w in part]
            ids += [f[0] for f in found]
            names += [f[1] for f in found if f[1]]
        raw, decoded = b"".join(ids), " ".join(names)
        if digests:
            return len(raw) // 4, hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest()
        return len(raw) // 4, raw, decoded

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _encoded_words(folder, SparkFiles.get(name))
        vocabulary = known.vocabulary
        for batch in batches:
            rows = []
            for first in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = [[part if place % 2 else vocabulary.words(part)
                          for place, part in enumerate(vocabulary.parts(text or ""))]
                         for text in batch["text"].iloc[first:first + _TEXTS_AT_ONCE]]
                met = {w for parts in texts for words in parts[::2] for w in words}
                known.learn(met)
                rows += [written(parts, known) for parts in texts]
                known.forget_long(met)
            out = pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])
            out.insert(0, "doc_id", batch["id"].to_numpy())
            yield out

    id_type = dict(source.dtypes)["id"]
    return source.mapInPandas(encoded, f"doc_id {id_type}, n_tokens long, ids {'string' if digests else 'binary'}, "
                                       "decoded string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), digests=True) \
        .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})

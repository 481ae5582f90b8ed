"""Encoding texts piece by piece, with the ids of each piece remembered.

A vocabulary never merges across some places of a text, such as the spaces between words. Cut
there, a text is a list of pieces that are encoded each on its own, and frequent pieces are
encoded only once per worker process. The tokenizer library still does all of the encoding.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 600_000
LONGEST = 64
TOGETHER = 500
WORD_VOCABULARY = "word_bpe_49k.json"

#: Characters whose class and lower case are the same in every version of Unicode: printable ASCII,
#: Latin letters of European languages and Vietnamese, and common punctuation.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſẠ-ỹ"
COMMON = re.compile(rf"[\t\n\r -@\[-`{{-~{LATIN}–—‘’“”…€¡¿«»°§]*")


class Remembered(dict):
    """What pieces encode to. Long pieces are forgotten after each use, all when there are many."""

    def learn(self, pieces: set[str], encode) -> None:
        """Encode the pieces not known yet; ``encode`` takes a list of them."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [p for p in pieces if p not in self]
        for first in range(0, len(new), TOGETHER):
            some = new[first:first + TOGETHER]
            self.update(zip(some, encode(some)))

    def forget_long(self, pieces: set[str]) -> None:
        for p in pieces:
            if len(p) > LONGEST:
                del self[p]


class WordEncoder:
    """Ids of whole texts under a vocabulary that drops white space and case.

    It splits texts into words, single digits and runs of other characters, and the last token of
    each of them is marked as such. Texts of common characters are split here, and new parts are
    encoded as one text, which the marks take apart again. All other texts, and those that may name
    a special token, are encoded whole.
    """

    PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^\s0-9{LATIN}]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.ends_part = np.array([name.endswith("</w>") for name in names])
        self.known = Remembered()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        ids = self._ids(" ".join(parts))
        raw, stops = ids.tobytes(), (4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist()
        return [raw[s:e] for s, e in zip([0, *stops], stops, strict=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        split = [self.PARTS.findall(t.lower()) if COMMON.fullmatch(t) and "<|" not in t else None
                 for t in (t or "" for t in texts)]
        parts = set().union(*(s for s in split if s))
        self.known.learn(parts, self._encode_parts)
        encoded = [self._ids(t).tobytes() if s is None else b"".join(map(self.known.__getitem__, s))
                   for t, s in zip(texts, split)]
        self.known.forget_long(parts)
        return encoded


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path)

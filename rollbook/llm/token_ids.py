"""Byte-level BPE ids for whole texts, with a vocabulary file that the caller names."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"


class TextEncoder:
    """Encodes texts; the end-of-text string inside a text becomes its own id."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        return self._bpe.encode_to_numpy(text or "", allowed_special="all").astype(np.dtype("<u4")).tobytes()


@lru_cache(maxsize=2)
def text_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """This worker's encoder; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return TextEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))

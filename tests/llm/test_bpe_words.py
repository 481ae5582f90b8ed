"""BPE on words that texts rarely hold, against the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from rollbook.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.word_ends(os.environ["TOKENIZER_DIR"])


def test_rare_characters_are_split_like_the_library(library, vocabulary):
    # Made up for the test: letters, marks, digits and spaces of all scripts, also recent ones.
    pick = random.Random(5)
    planes = [(0x20, 0x7F), (0x80, 0x250), (0x250, 0x2000), (0x2000, 0x3100), (0xA000, 0xD7FF), (0xF900, 0x11FFF), (0x1F000, 0x1FFFF)]
    texts = ["".join(chr(pick.randint(*pick.choice(planes)) if pick.random() < 0.6 else pick.choice(b"ab 's1K"))
                     for _ in range(pick.randint(1, 12))) for _ in range(30_000)]
    texts = [t.encode("utf-8", "ignore").decode() for t in [*texts, "a౜b", "İİ", "ΑΣ Σ", "a\x1cb\x85c", "Å"]]
    for text in texts:
        assert [i for w in vocabulary.words(text) for i in vocabulary.merge(w)] == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_long_words_take_little_time(library, vocabulary):
    pick = random.Random(7)
    word = "".join(pick.choice("etaoinshr") for _ in range(20_000))
    assert vocabulary.merge(word) == library.encode(word, add_special_tokens=False).ids
    for length in range(60, 70):  # both ways of merging
        assert vocabulary.merge(word[:length]) == library.encode(word[:length], add_special_tokens=False).ids
    assert vocabulary.merge("a" * 4_001) == library.encode("a" * 4_001, add_special_tokens=False).ids
    start = time.monotonic()
    vocabulary.merge(word * 50)
    assert time.monotonic() - start < 30


def test_the_driver_gets_a_bounded_number_of_words(spark):
    # word wi is there i times
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(start, 301)),) for start in range(1, 301)] + [("x" * 1000,)] * 400 + [(None,)],
                                 "text string")
    for most in (0, 1, 40, 1000):
        words = bpe.frequent_words(docs, os.environ["TOKENIZER_DIR"], most)
        assert len(words) <= most and sorted(words) == sorted(f"w{i}" for i in range(301 - len(words), 301))
    assert len(words) == 300

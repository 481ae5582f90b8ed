"""Token files, token alignment and whitening, against plain constructions of the same results."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rollbook.llm import token_alignment, token_files, whitening
from rollbook.llm.remembered import COMMON, WORD_VOCABULARY, WordEncoder
from rollbook.sinks.storage import fresh_folder

# Made up for the tests: nulls, blanks, repeated rows, special strings, rare letters, long texts.
ODD_TEXTS = [None, "", " ", "\n", "a", "a  b\n\n c ", " lead and trail ", "it's 2024: 10%  off", "<|endoftext|> x<|startoftext|>y",
             "É ǅ Σας ﬁ ½ 汉字 ไทย 😀👩\u200d👩\u200d👧", "a\u0c5cb \u180e x\u200b y \ufeffz\u00a0w\u2028q", "e\u0301 \u0301x ô", "\x00 \x1c \x1f a",
             "▁ a▁b <0x41> <s> </s> <unk>", "tab\tand\r\nline", "0 00 10 a0b", "word " * 3000, "x" * 20_000, " " * 3_000 + "end"]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def random_texts(n: int) -> list[str]:
    rng = np.random.default_rng(5)
    letters = list("ab cd  e\nf.,'0<|>▁éßΣİ\u0301\u00a0\u2003\u200b\ufeff\u180e汉ไ😀")
    common = [c for c in map(chr, range(0x2100)) if COMMON.fullmatch(c)] + list("   \n'sstmlvedr")
    return ["".join(rng.choice(kind, rng.integers(1, 40))) for kind in (letters, common) for _ in range(n // 2)]


def documents(spark, texts):
    rows = [(i, t, "other", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, pairs int")


# --- token files --------------------------------------------------------------------------------

def test_word_encoder_equals_the_library():
    path = os.path.join(folder(), WORD_VOCABULARY)
    plain, texts = Tokenizer.from_file(path), ODD_TEXTS + random_texts(3000)
    encoder = WordEncoder(path)
    for some in (texts, texts[::-1]):  # the second time with words remembered
        for text, ids in zip(some, encoder.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 40])
def test_planes_give_back_the_ids(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4").tobytes()
    assert token_files.from_planes(*token_files.to_planes(ids, block_ids=8)) == ids


@pytest.mark.parametrize("shards", [1, 3])
def test_token_files_hold_every_id_in_order(spark, shards):
    texts = ODD_TEXTS + random_texts(100)
    docs = documents(spark, texts).orderBy("text")
    path = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, shards=shards)
    plain = Tokenizer.from_file(os.path.join(folder(), WORD_VOCABULARY))
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect())
    assert got == expected
    some = token_files.read_token_files(spark, path, first_id=5, last_id=9)
    assert sorted(r.doc_id for r in some.collect()) == [5, 6, 7, 8, 9]


def test_token_files_of_missing_and_repeated_ids(spark):
    rows = [(None, "last"), (2, "b"), (2, "a"), (2, "a"), (-1, None)]
    path = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, shards=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-1, 2, 2, 2, None]
    assert got[1].ids == got[2].ids != got[3].ids


def test_token_files_of_an_empty_table(spark):
    path = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(documents(spark, ODD_TEXTS).limit(0), path)
    assert token_files.read_token_files(spark, path).count() == 0


# --- alignment ----------------------------------------------------------------------------------

def plain_alignment(texts):
    """The same result from sets of end offsets, text by text."""
    first = Tokenizer.from_file(os.path.join(folder(), token_alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder(), token_alignment.PIECE_VOCABULARY))
    letters = token_alignment._byte_of_letter()
    all_groups = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not (b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode()):
            all_groups.append([])
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            k, m = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        all_groups.append(groups)
    held, best = Counter(), {}
    for groups in all_groups:
        held.update({(x, y) for ga, gb in groups for x in ga for y in gb})
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    out = []
    for i, groups in enumerate(all_groups):
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        line = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        out.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                    hashlib.sha256(line.encode()).hexdigest() if line else ""))
    return out


def test_stretches_cover_all_shared_ends():
    rng = np.random.default_rng(2)
    for _ in range(500):
        n = int(rng.integers(1, 60))
        a, b = ([*np.flatnonzero(rng.random(n) < p).tolist(), n] for p in rng.random(2))
        starts, stops, others = token_alignment.shared_stretches(a, b)
        pairs = [(a[i], b[i - s + o]) for s, e, o in zip(starts, stops, others) for i in range(s, e)]
        assert [x for x, _ in pairs] == [y for _, y in pairs] == sorted(set(a) & set(b))


@pytest.mark.parametrize("block_text", [1, 1 << 24])
def test_alignment_equals_plain_sets(spark, block_text):
    texts = ODD_TEXTS + random_texts(400) + ["the same words again"] * 5
    got = token_alignment.align_documents(documents(spark, texts), block_text=block_text)
    assert sorted(tuple(r) for r in got.collect()) == plain_alignment(texts)


def test_wide_groups_are_counted_by_distinct_ids(monkeypatch):
    aligner = token_alignment.Aligner(token_alignment.two_vocabularies(folder()))
    texts = ODD_TEXTS + random_texts(300)
    plain = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "_WIDE_GROUP", 1)
    for x, y in zip(plain[1:], aligner.align(texts)[1:]):
        assert x.tolist() == y.tolist()


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_documents(documents(spark, ODD_TEXTS).limit(0)).count() == 0


# --- whitening ----------------------------------------------------------------------------------

@pytest.mark.parametrize("kind", ["random", "equal", "clustered", "diagonal", "low rank", "one"])
def test_leading_components_are_eigenvectors(kind):
    rng = np.random.default_rng(3)
    n = 1 if kind == "one" else 24
    q = np.linalg.qr(rng.standard_normal((n, n)))[0]
    values = {"random": rng.random(n), "equal": np.ones(n), "clustered": np.r_[[5, 5, 5 - 1e-13, 5 - 1e-9], np.ones(max(n, 4) - 4)],
              "diagonal": np.arange(1.0, n + 1), "low rank": np.r_[3, 2, np.zeros(max(n, 2) - 2)], "one": np.ones(1)}[kind]
    matrix = np.diag(values[:n]) if kind == "diagonal" else (q * values) @ q.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    expected = np.sort(values)[::-1][:len(found)]
    assert len(found) == (2 if kind == "low rank" else min(4, n))
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * expected[0])
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-13 * max(1, expected[0]) * 10


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    v = (rng.standard_normal((300, 9)) * np.arange(1, 10)).astype(np.float32)
    bad = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0, 2.0]]  # these take no part
    rows = [(i, x, "other") for i, x in enumerate(v.tolist() + [v[0].tolist()] * 200 + bad)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")).collect()
    x = np.floor(256 * v.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(got) == 500 * 4 and {r.vec_id for r in got} == set(range(500))
    for r in got:
        row = x[r.vec_id if r.vec_id < 300 else 0]
        k = -r.component
        plain = (row - fit.mean(axis=0)) @ vectors[:, k] / np.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(plain)) < 1e-9 and r.n == len(fit) and r.identity_error < 1e-9
        assert abs(r.explained - values[k] / values.sum()) < 1e-12
        assert int(r.deviation) == sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(row, fit.sum(axis=0)))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0

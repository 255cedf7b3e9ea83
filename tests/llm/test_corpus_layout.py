"""Shards, token alignment and whitening against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from atlasweave.llm import token_alignment
from atlasweave.llm.balanced_shards import balanced_shards, write_shards
from atlasweave.llm.spectrum import leading_eigenpairs
from atlasweave.llm.token_alignment import TokenizerPair, align_tokens
from atlasweave.llm.whitening import whiten
from tests.llm.samples import by_id, frame, words

ODD = [(None, None), (None, "x"), (7, "twice"), (7, "twice"), (8, None), (9, ""), (2**60 + 1, "far")]


def sizes_by_shard(rows) -> dict:
    total: Counter = Counter()
    for r in rows:
        total[r["shard"]] += r["size"]
    return total


def test_shards_are_balanced_contiguous_and_whole(spark):
    rows = [*ODD, *((k, " ".join(words(k, k % 90))) for k in range(100, 1500)), *((k, "a copy " * 20) for k in range(2000, 2900))]
    got = balanced_shards(frame(spark, rows), 12).collect()
    text_size = lambda t: len((t or "").encode()) + 16
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, text_size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    total = sizes_by_shard(got)
    mean = sum(total.values()) / 12
    assert set(total) == set(range(12)) and all(abs(s - mean) <= 0.11 * mean for s in total.values())
    for shard in range(12):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    again = balanced_shards(frame(spark, rows).repartition(5), 12)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))


def test_shards_keep_small_groups_of_equal_texts_whole(spark):
    rows = [(k, " ".join(words(k // 4, 40))) for k in range(2000)]
    got = balanced_shards(frame(spark, rows), 10).collect()
    shards: dict[int, set] = {}
    for r in got:
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())


def test_shards_of_no_few_and_huge_documents(spark):
    assert balanced_shards(frame(spark, []), 5).count() == 0
    few = balanced_shards(frame(spark, [(1, "a"), (2, "b")]), 5).collect()
    assert len({r["shard"] for r in few}) == 2 and all(r["slot"] == 0 for r in few)
    huge = balanced_shards(frame(spark, [(1, "x" * 300_000), *((k, f"small {k}") for k in range(2, 300))]), 4).collect()
    alone = next(r["shard"] for r in huge if r["doc_id"] == 1)
    assert len(huge) == 299 and all(r["slot"] >= 0 for r in huge) and sum(r["shard"] == alone for r in huge) < 299


def test_written_shards_hold_their_documents_in_order(spark, scratch):
    docs = frame(spark, [(k, " ".join(words(k, 20))) for k in range(200)])
    placed = balanced_shards(docs, 4)
    write_shards(docs, placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert by_id(back.select("doc_id", "shard", "slot")) == by_id(placed.select("doc_id", "shard", "slot"))
    assert by_id(back.select("doc_id", "text", "taken")) == by_id(docs.select("doc_id", "text", "taken"))


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def pair_of_tokenizers() -> TokenizerPair:
    first, second = tokenizer_files()
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        return TokenizerPair(a.read(), b.read())


def groups_one_by_one(pair: TokenizerPair, text: str | None) -> list[tuple[list, list]]:
    """Walk over both token lists and cut where both have covered the same bytes."""
    if not text:
        return []
    a = pair.first.encode(f" {text}", add_special_tokens=False).ids
    b = pair.second.encode(text)
    if any(b"".join(t[i] for i in ids) != f" {text}".encode() for t, ids in ((pair.first_bytes, a), (pair.second_bytes, b))):
        return []
    groups, left, right, size_a, size_b = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if size_a <= size_b:
            left.append(a.pop())
            size_a += len(pair.first_bytes[left[-1]])
        else:
            right.append(b.pop())
            size_b += len(pair.second_bytes[right[-1]])
        if size_a == size_b:
            groups.append((left, right))
            left, right = [], []
    return groups


TEXTS = [
    *(" ".join(words(k, 60)) for k in range(20)),
    *["The quick brown fox, 1234 times: jumps!\n\n\tOver  the lazy dog's <|endoftext|> </s> <unk>"] * 5,
    "naïve Ünïcode 日本語 🙂 \x00 ▁ end ",
    " leading and trailing ",
    "﻿mark \r\n line",
    "a",
    " ",
]


def test_token_alignment_equals_one_by_one(spark, monkeypatch):
    rows = [*ODD, *((100 + k, t) for k, t in enumerate(TEXTS))]
    pair = pair_of_tokenizers()
    found = [(i, groups_one_by_one(pair, t)) for i, t in rows]
    links = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    best: Counter = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    expected: Counter = Counter()
    for i, groups in found:
        own = [(a[-1], b[-1]) for a, b in groups]
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        expected[(i, *sizes, len(groups), len(groups), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own), digest)] += 1
    for most_frequent in (1 << 16, 20):  # looked up, then mostly joined
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", most_frequent)
        assert Counter(map(tuple, align_tokens(frame(spark, rows), *tokenizer_files()).collect())) == expected


def test_long_texts_encode_in_pieces_as_they_do_whole():
    pair = pair_of_tokenizers()
    text = " ".join(words(3, 30_000)) + "  \n two  spaces , " + " ".join(TEXTS[:25]) * 20
    assert len(pair.pieces(f" {text}")) > 2
    (a, b), = pair.encode([text])
    assert a == pair.first.encode(f" {text}", add_special_tokens=False).ids and b == pair.second.encode(text)


def test_ranked_encoding_equals_the_tokenizer():
    pair, pick = pair_of_tokenizers(), random.Random(4)
    letters = [*map(chr, range(0x530)), *map(chr, range(0x2010, 0x2028)), *"etaoin shrdlu '  \n" * 40]
    texts = ["".join(pick.choices(letters, k=60)) for _ in range(20_000)] + TEXTS
    assert pair.ranked is not None
    assert pair.encode_first(texts) == [e.ids for e in pair.first.encode_batch(texts, add_special_tokens=False)]


def test_token_alignment_of_no_rows(spark):
    assert align_tokens(frame(spark, []), *tokenizer_files()).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, n string, x int"


def vector_frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "other", 2) for i, v in rows], VECTORS)


def test_whitening_equals_a_dense_solver(spark):
    pick = np.random.default_rng(5)
    data = (pick.standard_normal((400, 12)) @ pick.standard_normal((12, 12))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(None, data[0].tolist()), (2**60 + 1, data[1].tolist()), (3, data[3].tolist())]
    unusable = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [math.nan] * 12), (904, [math.inf] * 12), (905, [1.0])]
    got = whiten(vector_frame(spark, rows + unusable), components=5).collect()
    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = {(i, int(d)): w for (i, _), d, w in zip(rows, ((n * x - sums) ** 2).sum(axis=1), centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]), strict=True)}
    assert sorted((r["vec_id"] or -1, r["deviation"]) for r in got) == sorted((i or -1, d) for i, d in [(i, int(d)) for (i, _), d in zip(rows, ((n * x - sums) ** 2).sum(axis=1), strict=True)])
    for r in got:
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected[r["vec_id"], r["deviation"]]), atol=1e-9)
        assert np.allclose(r["explained"], values[::-1][:5] / values.sum(), rtol=1e-10) and r["identity_error"] < 1e-9 and r["n"] == n


def test_whitening_without_variance_or_rows(spark):
    assert whiten(vector_frame(spark, [])).count() == 0
    assert whiten(vector_frame(spark, [(1, None)])).count() == 0
    got = whiten(vector_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in got] == [([], [], 0)] * 2


@pytest.mark.parametrize("spectrum", [[3, 3, 2, 0, 0], [1, 1, 1, 1], [5, 4.9999999, 1e-7, 0], [2]])
def test_leading_eigenpairs_of_clustered_and_flat_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum), len(spectrum))))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, len(spectrum))
    assert np.allclose(values, spectrum, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(spectrum)), atol=1e-12)

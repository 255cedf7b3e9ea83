"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes. Where a token of each ends, the text falls into groups;
the last tokens of a group are linked. Most groups are one token on either side, with the
same bytes. An array made once from the two vocabularies gives the second id for every first
id, so such links are known by the first id alone: they are counted in a vector as long as
the vocabulary, and so are they looked up. Only links of irregular groups are counted as
pairs in a shuffle. The few pairs that make up most of them are then looked up like the
regular ones, and no rare pair has enough links to burden a task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.llm.partial_sums import summed_rows
from atlasweave.llm.storage import stored

SLICE = 4096  # counts that travel together
BATCH_CHARS = 1 << 17  # text encoded at once
PIECE_CHARS = 1 << 16  # a longer text is encoded in pieces
# Pairs that each make up more than one in FREQUENT_PAIRS of the irregular links: so many at most.
FREQUENT_PAIRS = 1 << 16
WORD_START = re.compile(r"(?<=\S) (?=\S)")
# How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Beyond these characters, versions of Unicode differ in what is a letter.
UNSETTLED = re.compile("[^\x00-\u052f\u2010-\u2027]")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def ranked_encoding(model: dict, token_bytes: list[bytes]):
    """A quicker encoder for a vocabulary whose ids follow the order of its merges, else None."""
    import tiktoken

    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    ranks = {token_bytes[i]: i for i in model["vocab"].values() if token_bytes[i]}
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """A byte-level BPE tokenizer (JSON) and a piece tokenizer with byte fallback (model file).

    Texts are read with a space in front, which the second tokenizer adds by itself.
    """

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor

        self._first_json, described = first, json.loads(first)
        self.second = SentencePieceProcessor(model_proto=second)
        alphabet = byte_level_alphabet()
        special = {t["id"]: t["content"] for t in described["added_tokens"]}
        names = {i: n for n, i in described["model"]["vocab"].items()} | dict.fromkeys(special, "")
        self.first_bytes = [bytes(alphabet[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.ranked = ranked_encoding(described["model"], self.first_bytes)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        by_bytes: dict[bytes, int] = {}
        for i in sorted(range(len(self.second_bytes)), key=self.second.is_byte):  # written pieces before single bytes
            by_bytes.setdefault(self.second_bytes[i], i)
        #: The second id with the bytes of each first id, -1 where there is none.
        self.same = np.array([by_bytes.get(b, -1) if b else -1 for b in self.first_bytes])
        self.first_size, self.second_size = (np.array([len(b) for b in t]) for t in (self.first_bytes, self.second_bytes))
        tokens = [str(i).encode() for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.written = np.array([t + mark for mark in (b",", b"|", b";") for t in tokens], object).reshape(3, -1)
        # Then no token reaches over the start of a word, and a text may be cut there.
        both = (*self.first_bytes, *self.second_bytes)
        self.words_apart = not any(re.search(r"\S ", b.decode(errors="replace")) for b in both)

    @cached_property
    def first(self):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        tokenizer = Tokenizer.from_str(self._first_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _piece_bytes(self, i: int) -> bytes:
        if self.second.is_byte(i):
            return bytes([int(self.second.id_to_piece(i)[3:-1], 16)])
        if self.second.is_control(i) or self.second.is_unknown(i):
            return b""
        return self.second.id_to_piece(i).replace("▁", " ").encode()

    def pieces(self, text: str) -> list[str]:
        """The text in pieces that each start with a space and encode as they would within it."""
        found, start = [], 0
        while self.words_apart and len(text) - start > PIECE_CHARS:
            cut = WORD_START.search(text, start + PIECE_CHARS)
            if not cut:
                break
            found.append(text[start : cut.start()])
            start = cut.start()
        return [*found, text[start:]]

    def encode_first(self, pieces: list[str]) -> list[list[int]]:
        settled = [self.ranked is not None and not UNSETTLED.search(p) for p in pieces]
        rest = [p for p, s in zip(pieces, settled, strict=True) if not s]
        others = iter(self.first.encode_batch(rest, add_special_tokens=False) if rest else [])
        return [self.ranked.encode_ordinary(p) if s else next(others).ids for p, s in zip(pieces, settled, strict=True)]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids by either tokenizer; none where a text is empty or the bytes don't come back."""
        cut = [self.pieces(f" {t}") if t else [] for t in texts]
        flat = [p for c in cut for p in c]
        first = iter(self.encode_first(flat))
        second = iter(self.second.encode([p[1:] for p in flat], num_threads=1) if flat else [])
        found = []
        for text, parts in zip(texts, cut, strict=True):
            a, b = (list(chain.from_iterable(next(ids) for _ in parts)) for ids in (first, second))
            wanted = f" {text}".encode()
            whole = text and all(b"".join(map(t.__getitem__, ids)) == wanted for t, ids in ((self.first_bytes, a), (self.second_bytes, b)))
            found.append((a, b) if whole else ([], []))
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens by either tokenizer, groups, their SHA-256, regular ids and other pairs."""
        encoded = self.encode(texts)
        # All texts lie end to end: at the end of each, a token of either tokenizer ends.
        a, b = (np.concatenate([np.array(e[side], np.int64) for e in encoded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        regular = alone & (self.same[a[last_a]] == b[last_b])
        pairs = a[last_a] * len(self.second_bytes) + b[last_b]

        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = np.concatenate([self.written[mark_a, a], self.written[mark_b, b]])[order]
        at_a = at_b = at_group = 0
        for ids, others in encoded:
            to_a, to_b = at_a + len(ids), at_b + len(others)
            to_group = int(np.searchsorted(last_a, to_a))
            groups = slice(at_group, to_group)
            line = b"".join(written[at_a + at_b : to_a + to_b].tolist())[:-1]
            digest = hashlib.sha256(line).hexdigest() if line else ""
            yield len(ids), len(others), to_group - at_group, digest, a[last_a[groups]][regular[groups]], pairs[groups][~regular[groups]]
            at_a, at_b, at_group = to_a, to_b, to_group


@lru_cache(maxsize=2)
def tokenizer_pair(first: str, second: bytes) -> TokenizerPair:
    """The pair, made once in each Python process."""
    return TokenizerPair(first, second)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file from wherever Spark can read, or from the driver's own disk."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def smaller_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of about BATCH_CHARS bytes of text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(upto // BATCH_CHARS, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def as_lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays), kind))


def token_groups(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """``id, text`` to one row per document with its groups and links.

    ``regular`` holds the first id of every link whose second id follows from it, ``pairs``
    the other links as ``first id * size of the second vocabulary + second id``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(first, second)
        for batch in batches:
            for part in smaller_batches(batch):
                a, b, groups, digests, regular, pairs = zip(*pair.align(part.column("text").to_pylist()), strict=True)
                ids = [part.column(c) for c in ("id", "row")]
                counts = [pa.array(c, pa.int64()) for c in (a, b, groups)]
                lists = [as_lists(regular, pa.int32()), as_lists(pairs, pa.int64())]
                names = ["id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "regular", "pairs"]
                yield pa.RecordBatch.from_arrays([*ids, *counts, pa.array(digests), *lists], names)

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, row long, n_a long, n_b long, n_groups long, groups_sha256 string, regular array<int>, pairs array<long>"
    return docs.select("id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(rows, schema)


def regular_counts(groups: DataFrame, vocabulary: int) -> np.ndarray:
    """How many regular links each first id has in the corpus."""
    height = vocabulary // SLICE + 1

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=height * SLICE).reshape(height, SLICE)

    found = summed_rows(groups.select("regular"), count, "long")
    return np.zeros(vocabulary, np.int64) if found is None else found.ravel()[:vocabulary]


def pair_counts(groups: DataFrame) -> DataFrame:
    """``pair, links`` of the irregular links, added up within each task before they meet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, links = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair.astype(np.int64), "links": links.astype(np.int64)})

    return groups.select("pairs").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def align_tokens(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every document and weigh their links by the corpus.

    ``first_path`` is a byte-level BPE tokenizer in JSON, ``second_path`` a piece model with
    byte fallback. Returns one row per input row: the id column, ``n_a`` and ``n_b`` (tokens),
    ``n_groups`` and ``n_links``, ``n_best`` (links whose pair is the most frequent one of its
    second id in the corpus, ties included), ``count_sum`` (over the links, how many links of
    the corpus have the same pair) and ``groups_sha256`` (of the groups written as
    ``a1,a2|b1;a3|b2,b3``). Texts that are NULL or empty, or that a tokenizer does not give
    back byte by byte, have no tokens: zeros and an empty string. Rows without an id and rows
    that repeat one count like any other. Long texts are encoded in pieces. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    first, second = read_file(spark, first_path).decode(), read_file(spark, second_path)
    pair = tokenizer_pair(first, second)
    same, width = pair.same, len(pair.second_bytes)
    groups = stored(token_groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), first, second))

    regular = regular_counts(groups, len(same))
    pairs = stored(pair_counts(groups))
    best = np.zeros(width + 1, np.int64)  # the last entry is for first ids without a second one
    np.maximum.at(best, same, regular)
    by_second = pairs.groupBy((F.col("pair") % width).alias("b")).agg(F.max("links").alias("links"), F.sum("links").alias("all"))
    total = 0
    for r in by_second.collect():  # the second vocabulary at most
        best[r["b"]] = max(best[r["b"]], r["links"])
        total += r["all"]
    is_frequent = F.col("links") * FREQUENT_PAIRS > F.lit(total)
    frequent = np.array([tuple(r) for r in pairs.where(is_frequent).orderBy("pair").collect()], np.int64).reshape(-1, 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = (batch.column(c) for c in ("regular", "pairs"))
            ids, wanted = (c.flatten().to_numpy(zero_copy_only=False) for c in (known, others))
            place = np.minimum(np.searchsorted(frequent[:, 0], wanted), max(len(frequent) - 1, 0))
            found = frequent[place, 0] == wanted if len(frequent) else np.zeros(len(wanted), bool)
            links = np.zeros(len(wanted), np.int64)
            links[found] = frequent[place[found], 1]
            owner, of_pair = (np.repeat(np.arange(batch.num_rows), c.value_lengths().to_numpy(zero_copy_only=False)) for c in (known, others))
            is_best = np.bincount(owner, regular[ids] == best[same[ids]], batch.num_rows) + np.bincount(
                of_pair, found & (links == best[wanted % width]), batch.num_rows
            )
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, owner, regular[ids])
            np.add.at(sums, of_pair, links)
            rare = np.split(wanted[~found], np.cumsum(np.bincount(of_pair[~found], minlength=batch.num_rows))[:-1]) if batch.num_rows else []
            if batch.num_rows:
                arrays = [batch.column("row"), pa.array(is_best.astype(np.int64)), pa.array(sums), as_lists(rare, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "n_best", "count_sum", "rare"])

    weighed = stored(groups.select("row", "regular", "pairs").mapInArrow(weigh, "row long, n_best long, count_sum long, rare array<long>"))
    tops = spark.createDataFrame([(k, int(v)) for k, v in enumerate(best[:width])], "b long, top long")
    rare = pairs.where(~is_frequent).withColumn("b", F.col("pair") % width).join(F.broadcast(tops), "b").select("pair", "links", (F.col("links") == F.col("top")).alias("is_best"))
    rest = (
        weighed.select("row", F.explode("rare").alias("pair"))
        .join(rare, "pair")
        .groupBy("row")
        .agg(F.count_if("is_best").alias("more_best"), F.sum("links").alias("more_sum"))
    )
    whole = groups.drop("regular", "pairs").join(weighed.drop("rare"), "row").join(rest, "row", "left")
    return whole.select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )

"""Scoring documents by a class-factored maximum-entropy language model.

The probability of a word is that of its class, given the words before, times that of the
word within its class, given the same words. Classes are a fixed function of a word's
ending. Both factors are softmaxes over hashed features of the preceding words: the word
before, the one before that (a skip), both together, the class before, both classes, and
none. The classes speak where the words are rare.

Within a class, a word's energy is the logarithm of its frequency plus the weights of its
group, one of GROUPS given by its hash. The softmax over all words of the class then needs
only the groups' summed frequencies, however many words the class has.

The texts are read once, in batches of about BATCH_WORDS words, and stored as positions in
the batch's list of distinct words. The lists, not the texts, meet the counts: they are cut
into buckets of hashes, each bucket adds up its words over all batches and answers every
batch. A frequent word costs one entry per batch, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.partial_sums import summed_rows
from atlasweave.llm.storage import stored
from atlasweave.llm.words import ODD, hash_words, mix, split_words

CLASSES = 64
GROUPS = 64  # of the words of a class; as many as classes, so both factors share a table
END = np.uint64(1)
END_CLASS = CLASSES - 1
BATCH_WORDS = 1_000_000
ARROW_BYTES = 4_000_000  # a stored batch of texts is about as large, so each travels alone
CHARS_PER_BUCKET = 16_000_000
FACTORS = 1 + CLASSES  # the class, and the word within each class
WEIGHT_ROWS = 16_384
ROUNDS = 6
CHUNK = 2048  # words whose weights are added up at a time
BLOCK = 8  # outcomes that are added up together when one is drawn
THROUGH_BLOCK = np.repeat(np.tri(CLASSES // BLOCK, dtype=np.float32), BLOCK, axis=1)
LARGEST = 14  # weight; the sum of six has an exponential in single precision
SMOOTHING = 0.1
CAUTION = 5  # occurrences that a feature needs before it counts for much


def word_classes(words: list[bytes]) -> np.ndarray:
    """Class of each word by its last two bytes other than punctuation."""
    endings = [w.rstrip(b".,;:!?")[-2:] for w in words]
    return (mix(np.array([int.from_bytes(e) for e in endings], np.uint64)) % np.uint64(END_CLASS)).astype(np.uint8)


def word_groups(hashes: np.ndarray) -> np.ndarray:
    """Group of each word within its class."""
    return (mix(hashes) % np.uint64(GROUPS)).astype(np.uint8)


def preceding(values: np.ndarray, sizes: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the value of the word before it in its text, and of the one before that."""
    starts = np.cumsum(sizes) - sizes
    one, two = (np.concatenate([np.full(k, none, values.dtype), values[:-k]])[: len(values)] for k in (1, 2))
    one[starts] = none
    two[starts] = none
    two[starts[sizes > 1] + 1] = none
    return one, two


def contexts(one: np.ndarray, two: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """For each word a hash per feature: the word before, the one before that, both, the class before, both classes."""
    near, far = near.astype(np.uint64), far.astype(np.uint64)
    features = (one, two, mix(one * ODD) + two, near, CLASSES + CLASSES * near + far)
    return np.stack([mix(f * ODD + np.uint64(k)) for k, f in enumerate(features)])


def feature_rows(context: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """Weight rows of each context: none, then one per hash.

    ``factor`` is 0 for the choice of the class, and 1 plus the class for that of the word.
    """
    hashed, shared = mix(context + np.asarray(factor).astype(np.uint64) * ODD), np.uint64(WEIGHT_ROWS - FACTORS)
    rows = np.empty((1 + len(context), context.shape[1]), np.int64)
    rows[0] = factor
    rows[1:] = hashed - hashed // shared * shared  # the remainder, for which numpy's own operator takes twice as long
    rows[1:] += FACTORS
    return rows


def parsed_texts(docs: DataFrame, buckets: int) -> DataFrame:
    """``id, text, train`` to two kinds of rows.

    Per batch one ``text`` row (ids, words per text, whether it trains, each word's place in
    the batch's sorted list of distinct words, hashes and classes of the list) and a
    ``words`` row per bucket (its part of the list, with counts over training texts).
    """
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"""kind string, batch string, ids array<{kind}>, sizes array<long>, trains binary, places binary, classes binary,
        bucket long, first long, hashes binary, counts binary"""
    columns = ["kind", "batch", "ids", "sizes", "trains", "places", "classes", "bucket", "first", "hashes", "counts"]

    def frame_of(*rows: dict) -> pd.DataFrame:
        return pd.DataFrame([dict.fromkeys(columns) | row for row in rows])

    def batch_rows(name: str, ids: list, words: list[list[bytes]], train: list[bool]) -> Iterator[pd.DataFrame]:
        sizes = np.array([len(w) + 1 for w in words])
        flat = [w for text in words for w in text]
        hashes = np.full(sizes.sum(), END)
        inside = np.ones(len(hashes), bool)
        inside[np.cumsum(sizes) - 1] = False
        hashes[inside] = hash_words(flat)
        distinct, at, places = np.unique(hashes, return_index=True, return_inverse=True)
        position = np.cumsum(inside) - 1  # among the words without the ends
        of_list = np.full(len(distinct), END_CLASS, np.uint8)
        real = inside[at]
        if real.any():
            of_list[real] = word_classes([flat[p] for p in position[at[real]]])
        learned = np.repeat(np.array(train, bool), sizes)
        counts = np.bincount(places[learned], minlength=len(distinct))
        yield frame_of({
            "kind": "text", "batch": name, "ids": ids, "sizes": sizes, "trains": np.array(train, bool).tobytes(),
            "places": places.astype(np.uint32).tobytes(), "hashes": distinct.tobytes(), "classes": of_list.tobytes(),
        })
        bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)  # in the order of the hashes
        parts = []
        for b, first, n in zip(*np.unique(bucket, return_index=True, return_counts=True), strict=True):
            part = slice(first, first + n)
            parts.append({
                "kind": "words", "batch": name, "bucket": int(b), "first": int(first), "hashes": distinct[part].tobytes(),
                "counts": counts[part].tobytes(), "classes": of_list[part].tobytes(),
            })
        yield frame_of(*parts)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n, held = TaskContext.get().partitionId(), 0, ([], [], [])
        total = 0
        for frame in frames:
            for ident, text, train in zip(frame["id"], frame["text"], frame["train"], strict=True):
                words = split_words(text)
                for values, value in zip(held, (ident, words, train), strict=True):
                    values.append(value)
                total += len(words) + 1
                if total >= BATCH_WORDS:
                    yield from batch_rows(f"{task}-{n}", *held)
                    n, held, total = n + 1, ([], [], []), 0
        if total:
            yield from batch_rows(f"{task}-{n}", *held)

    return docs.mapInPandas(rows, schema)


def counted_words(parsed: DataFrame) -> DataFrame:
    """Answer every batch with the corpus counts of its distinct words.

    The first answer of a bucket also carries its words and distinct words per class and group.
    """

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = np.array([len(h) // 8 for h in frame["hashes"]])
        distinct, at, places = np.unique(np.frombuffer(b"".join(frame["hashes"]), np.uint64), return_index=True, return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, places, np.frombuffer(b"".join(frame["counts"]), np.int64))
        cells = np.frombuffer(b"".join(frame["classes"]), np.uint8)[at].astype(np.int64) * GROUPS + word_groups(distinct)
        answers = np.split(counts[places], np.cumsum(lengths)[:-1])
        out = pd.DataFrame({"batch": frame["batch"], "first": frame["first"], "counts": [a.tobytes() for a in answers]})
        out["group_words"] = [np.bincount(cells, counts, CLASSES * GROUPS).astype(np.int64)] + [None] * (len(out) - 1)
        out["group_distinct"] = [np.bincount(cells[counts > 0], minlength=CLASSES * GROUPS)] + [None] * (len(out) - 1)
        return out

    words = parsed.where("kind = 'words'").select("batch", "bucket", "first", "hashes", "counts", "classes")
    return words.groupBy("bucket").applyInPandas(
        count, "batch string, first long, counts binary, group_words array<long>, group_distinct array<long>"
    )


def sum_arrays(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Element-wise sum of an array column whose arrays have ``length`` entries."""
    parts = df.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    total = np.zeros(length)
    for at, n in parts.where("n <> 0").toPandas().itertuples(index=False):  # ``length`` rows at most
        total[at] = n
    return total


def odds_room() -> np.ndarray:
    """Memory for :func:`odds`, made once: fresh memory for every chunk takes longer than the arithmetic."""
    return np.empty((2, CHUNK, CLASSES), np.float32)


def odds(factors: np.ndarray, rows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Every outcome's probability but for a constant, for each set of weight rows; valid until ``room`` is used again.

    ``factors`` are the exponentials of the weights.
    """
    total, more = room[:, : rows.shape[1]]
    factors.take(rows[0], axis=0, out=total, mode="clip")  # "clip" writes to ``out`` directly; no row lies outside
    for r in rows[1:]:
        total *= factors.take(r, axis=0, out=more, mode="clip")
    return total


def log_probabilities(factors: np.ndarray, rows: np.ndarray, outcome: np.ndarray, room: np.ndarray) -> np.ndarray:
    reached = odds(factors, rows, room)
    return np.log(reached[np.arange(len(outcome)), outcome]) - np.log(reached @ np.ones(CLASSES, np.float32))


def drawn_outcomes(factors: np.ndarray, rows: np.ndarray, draws: np.random.Generator, room: np.ndarray) -> np.ndarray:
    """An outcome for each set of weight rows, drawn by the model's probabilities.

    The running sum of the odds is followed by blocks of outcomes first, then within the block.
    """
    reached = odds(factors, rows, room)
    up_to = THROUGH_BLOCK @ reached.T
    goal = draws.random(len(reached), np.float32) * up_to[-1]
    passed = up_to[:-1] <= goal
    block = passed.view(np.uint8).sum(axis=0, dtype=np.uint8).astype(np.int64)
    inside = reached.reshape(-1, BLOCK).take(np.arange(len(goal)) * (CLASSES // BLOCK) + block, axis=0).T.copy()
    inside[0] += (up_to[:-1] * passed).max(axis=0)
    for k in range(1, BLOCK - 1):
        inside[k] += inside[k - 1]
    return block * BLOCK + (inside[:-1] <= goal).view(np.uint8).sum(axis=0, dtype=np.uint8)


def choices(hashes: np.ndarray, classes: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Both choices behind every word, the class and the group, in chunks: words, weight rows and outcomes."""
    before = *preceding(hashes, sizes, END), *preceding(classes, sizes, END_CLASS)
    for start in range(0, len(classes), CHUNK):
        part = slice(start, start + CHUNK)
        context = contexts(*(b[part] for b in before))
        yield part, feature_rows(context, 0), classes[part]
        yield part, feature_rows(context, 1 + classes[part].astype(np.int64)), groups[part]


def train_weights(parsed: DataFrame) -> np.ndarray:
    """Fit both softmaxes to the training texts; returns the weights, a row per feature.

    The first pass counts how often each outcome follows each feature. How far that is from
    what the outcome's overall share lets expect gives the weights to start from. Every
    further round corrects them by the gradient over its part of the texts, so that each
    text corrects them once. The gradient is what follows each feature in the texts less
    what the model lets follow, for which one outcome per word is drawn from it.
    """
    spark = parsed.sparkSession
    texts = parsed.where("kind = 'text'").select("sizes", "trains", "places", "hashes", "classes")
    texts = texts.coalesce(spark.sparkContext.defaultParallelism)  # each task sends a table of weights
    shape = (WEIGHT_ROWS, CLASSES)

    def training_words(batch: pa.RecordBatch, turn: int | None) -> Iterator[tuple[np.ndarray, ...]]:
        for sizes, trains, places, hashes, classes in zip(*(batch.column(k) for k in range(5)), strict=True):
            sizes = sizes.values.to_numpy()
            chosen = np.frombuffer(trains.as_py(), bool).copy()
            if turn is not None:
                chosen &= np.arange(len(sizes)) % ROUNDS == turn
            places = np.frombuffer(places.as_py(), np.uint32)[np.repeat(chosen, sizes)]
            if len(places):
                hashes = np.frombuffer(hashes.as_py(), np.uint64)
                classes = np.frombuffer(classes.as_py(), np.uint8)
                yield hashes[places], classes[places], word_groups(hashes)[places], sizes[chosen]

    def count(batch: pa.RecordBatch) -> np.ndarray:
        width = CLASSES + FACTORS
        total = np.zeros(WEIGHT_ROWS * width, np.int64)
        for words in training_words(batch, None):
            for _, rows, outcome in choices(*words):
                np.add.at(total, (rows * width + outcome).reshape(-1), 1)
                np.add.at(total, (rows * width + (CLASSES + rows[0])).reshape(-1), 1)
        return total.reshape(CLASSES, -1)

    def gradient(batch: pa.RecordBatch, factors: np.ndarray, turn: int) -> np.ndarray:
        total, draws, room = np.zeros(WEIGHT_ROWS * CLASSES, np.int64), np.random.default_rng(turn), odds_room()
        for words in training_words(batch, turn):
            for _, rows, outcome in choices(*words):
                drawn = drawn_outcomes(factors, rows, draws, room)
                np.add.at(total, (rows * CLASSES + outcome).reshape(-1), 1)
                np.add.at(total, (rows * CLASSES + drawn).reshape(-1), -1)
        return total.reshape(CLASSES, -1)

    counts = summed_rows(texts, count, "long", ARROW_BYTES)
    if counts is None:
        return np.zeros(shape, np.float32)
    seen, factors = np.split(counts.reshape(WEIGHT_ROWS, -1).astype(np.float64), [CLASSES], axis=1)
    usual = seen[:FACTORS] + SMOOTHING
    usual /= usual.sum(axis=1, keepdims=True)
    expected = factors @ usual
    weights = np.log((seen + CAUTION) / (expected + CAUTION)) / 4  # the features of a word overlap
    weights[:FACTORS] = np.log(usual)
    np.clip(weights, -LARGEST, LARGEST, out=weights)
    for turn in range(ROUNDS):
        step = summed_rows(texts, partial(gradient, factors=np.exp(weights.astype(np.float32)), turn=turn), "long", ARROW_BYTES)
        weights += step.reshape(shape) / (np.maximum(seen, expected) / ROUNDS + CAUTION) / 4
        np.clip(weights, -LARGEST, LARGEST, out=weights)
    return weights.astype(np.float32)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``train`` holds.

    Words are runs of characters other than ASCII blanks with A-Z lower-cased; each text
    ends with one more word, its end. Returns one row per input row: the id column,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed word frequencies alone) and ``score`` (the model). A NULL text is empty, and
    a NULL ``train`` does not train. Rows that repeat an id are scored each on its own.
    Other columns are ignored.
    """
    # Ids travel as text: pandas would change large whole numbers that stand beside a NULL.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parsed = stored(parsed_texts(texts, chars // CHARS_PER_BUCKET + 1))
    answers = stored(counted_words(parsed))
    words, distinct = (sum_arrays(answers, c, CLASSES * GROUPS) for c in ("group_words", "group_distinct"))
    factors = np.exp(train_weights(parsed))
    within = np.log10(words + SMOOTHING * (distinct + 1))
    tokens, base = int(words.sum()), np.log10(words.sum() + SMOOTHING * (distinct.sum() + 1))

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        text = frame[frame["places"].notna()].iloc[0]
        parts = frame[frame["places"].isna()].sort_values("first")
        counts = np.frombuffer(b"".join(parts["counts"]), np.int64)
        places, sizes = np.frombuffer(text["places"], np.uint32), np.asarray(text["sizes"])
        starts = np.cumsum(sizes) - sizes
        hashes, classes = np.frombuffer(text["hashes"], np.uint64), np.frombuffer(text["classes"], np.uint8)[places]
        groups = word_groups(hashes)[places]
        known = counts[places]
        frequency = np.log10(known + SMOOTHING)
        model = frequency - within[classes.astype(np.int64) * GROUPS + groups]
        room = odds_room()
        for part, rows, outcome in choices(hashes[places], classes, groups, sizes):
            model[part] += log_probabilities(factors, rows, outcome, room) / np.log(10)
        return pd.DataFrame(
            {
                "id": text["ids"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(frequency - base, starts),
                "score": np.add.reduceat(model, starts),
            }
        )

    stream = parsed.where("kind = 'text'").select("batch", "ids", "sizes", "places", "hashes", "classes")
    joined = stream.unionByName(answers.select("batch", "first", "counts"), allowMissingColumns=True)
    scored = joined.groupBy("batch").applyInPandas(
        score, "id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)

"""Language identification by cross-parsing with suffix automata.

For every language a sample of labelled text is turned into the automaton of its
substrings. An unknown text is cut greedily into phrases, each the longest match found in
the sample; text in the sample's language needs few, long phrases. Phrase counts are set
against what held-back text of the same language needs, and the language with the fewest
normalised phrases wins.

Texts are read as letters with single blanks between words, in pieces of PIECE symbols
that are parsed side by side: one step looks up the next state of every piece at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.llm.row_map import map_rows
from atlasweave.llm.sampling import drawn
from atlasweave.session import ship_package

UNKNOWN = "und"
PIECE = 512
BATCH_PIECES = 8192
BLANK = 1
PAD = 0
ENDS_PHRASE = np.int32(1 << 30)
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def substring_states(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``: row per state, -1 for none."""
    next_state = np.full((2 * len(text) + 2, symbols), -1, np.int32)
    length, link = [0], [-1]
    last = 0
    for c in text.tolist():
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and next_state[p, c] == -1:
            next_state[p, c] = new
            p = link[p]
        if p != -1:
            q = int(next_state[p, c])
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(length)
                length.append(length[p] + 1)
                link.append(link[q])
                next_state[copy] = next_state[q]
                while p != -1 and next_state[p, c] == q:
                    next_state[p, c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return next_state[: len(length)]


def phrase_steps(states: np.ndarray) -> np.ndarray:
    """Transitions that never fail: a symbol that breaks the match begins a new phrase.

    Such steps carry the ENDS_PHRASE bit. A symbol absent from the sample is a phrase of
    its own, and padding changes nothing.
    """
    steps = np.where(states >= 0, states, np.maximum(states[0], 0) | ENDS_PHRASE)
    steps[:, PAD] = np.arange(len(states))
    return np.ascontiguousarray(steps, np.int32)


@dataclass
class LanguageModel:
    """Languages, the symbol of each code point, and per language its steps and usual rate."""

    languages: list[str]
    symbol: np.ndarray
    steps: list[np.ndarray]
    usual: np.ndarray

    def encode(self, text: str | None) -> np.ndarray:
        """Letters as symbols, every run of other characters as one blank."""
        codes = self.symbol[code_points(text)]
        return codes[(codes != BLANK) | np.append(codes[1:] != BLANK, False)] if len(codes) else codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each encoded text needs, one column per language."""
        pieces = [-(-len(t) // PIECE) for t in texts]
        owner = np.repeat(np.arange(len(texts)), pieces)
        total = np.zeros((len(texts), len(self.steps)))
        padded = np.full((sum(pieces), PIECE), PAD, np.uint8)
        row = 0
        for t, n in zip(texts, pieces, strict=True):
            padded[row : row + n].reshape(-1)[: len(t)] = t
            row += n
        for start in range(0, len(padded), BATCH_PIECES):
            columns = np.ascontiguousarray(padded[start : start + BATCH_PIECES].T)
            owners = owner[start : start + BATCH_PIECES]
            for k, steps in enumerate(self.steps):
                flat, symbols = steps.ravel(), steps.shape[1]
                state = np.zeros(len(owners), np.int32)
                count = np.ones(len(owners), np.int32)
                for codes in columns:
                    state = flat.take(state * symbols + codes)
                    count += state >> 30
                    state &= ENDS_PHRASE - 1
                np.add.at(total[:, k], owners, count)
        return total

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``unlikeness`` of each text."""
        encoded = [self.encode(t) for t in texts]
        size = np.array([len(t) for t in encoded])
        spoken = np.array([bool((t > BLANK).any()) for t in encoded], bool) & bool(self.languages)
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "unlikeness": np.nan})
        if spoken.any():
            needed = self.phrases(encoded)[spoken] / self.usual
            least = needed.min(axis=1)
            out.loc[spoken, "lang_pred"] = np.array(self.languages, object)[needed.argmin(axis=1)]
            out.loc[spoken, "score"] = 1 / np.exp((least[:, None] - needed) * self.usual.mean()).sum(axis=1)
            out.loc[spoken, "unlikeness"] = least / size[spoken]
        return out


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_chars: int = 20_000, sample_docs: int = 400) -> LanguageModel:
    """Learn from a bounded sample: ``sample_docs`` texts per language, cut to size.

    Different texts with the lowest hashes are taken. Half of them, up to ``sample_chars``
    symbols, become the automaton; the other half tells how many phrases are usual.
    """
    text = F.substring(text_col, 1, 8 * sample_chars // sample_docs)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled.select(F.col(lang_col).alias("lang"), text.alias("text")).withColumn("place", F.xxhash64("text"))
    totals = F.broadcast(labelled.groupBy("lang").agg(F.count_distinct("place").cast("double").alias("total")))  # one row per language
    labelled = labelled.join(totals, "lang").where(drawn(F.col("place"), sample_docs, F.col("total"))).dropDuplicates(["lang", "text"])
    first = Window.partitionBy("lang").orderBy("place", "text")
    picked = labelled.withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample_docs)
    samples: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "n").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return build_model(samples, sample_chars)


def build_model(samples: dict[str, list[str]], sample_chars: int) -> LanguageModel:
    seen = pd.Series(np.concatenate([code_points(" ".join(t)) for t in samples.values()] or [np.empty(0, np.uint32)]))
    letters = seen[LETTERS[seen.to_numpy()]].value_counts()
    known = np.sort(letters.index.to_numpy()[:250])
    other = len(known) + 2
    symbol = np.where(LETTERS, np.uint8(other), np.uint8(BLANK))
    symbol[known] = np.arange(2, other)
    model = LanguageModel(sorted(samples), symbol, [], np.empty(0))
    usual = []
    for lang in model.languages:
        texts = samples[lang]
        learn, check = (model.encode(" ".join(texts[half::2]))[:sample_chars] for half in (0, 1))
        model.steps.append(phrase_steps(substring_states(learn, other + 1)))
        alone = LanguageModel([lang], symbol, model.steps[-1:], np.ones(1))
        usual.append(alone.phrases([check])[0, 0] / len(check) if len(check) else 1.0)
    model.usual = np.array(usual)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns one row per input row: the id column, ``lang_pred``, ``score`` (0 to 1, how
    sure: each phrase more makes a language e times less likely) and ``unlikeness``, the
    phrases needed over those usual for the language (1 for ordinary text). A text that is
    NULL or has no letter, and any text when no language was learned, is "und" with score
    0. Ties go to the first language by name. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = model.predict(frame["text"].tolist())
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_rows(texts, rows, "lang_pred string, score double, unlikeness double")
    return found.withColumnRenamed("id", id_col)


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns unchanged, whose text is in some language."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predict(batch.column(text_col).to_pylist())["lang_pred"]
            yield batch.filter(pa.array((found != UNKNOWN).to_numpy(bool)))

    return docs.mapInArrow(rows, docs.schema)

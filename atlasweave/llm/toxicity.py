"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are predicted one after the other. Each classifier sees which telling words
occur in the text and how probable the earlier categories are. In training, those earlier
probabilities come from classifiers that have not seen the text (out of fold), so a later
one learns how far to trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.linear import best_threshold, fit_logistic, predict_logistic
from atlasweave.llm.row_map import map_rows
from atlasweave.llm.sampling import bounded_sample
from atlasweave.llm.words import NO_HASHES, hash_words
from atlasweave.session import ship_package

TOKEN = re.compile(r"\w+|[^\w\s]+")
TELLING_TOKENS = 64
LEAST_TEXTS = 5
FOLDS = 5
BEGINNINGS = (5, 6, 7)


def token_set(text: str | None) -> set[str]:
    """The words and punctuation runs without case, and how the longer words begin."""
    tokens = set(TOKEN.findall((text or "").lower()))
    return tokens.union(*({t[:n] + "*" for t in tokens if len(t) > n} for n in BEGINNINGS))


@dataclass
class ToxicityChain:
    categories: list[str]
    tokens: list[str]
    weights: list[np.ndarray]
    thresholds: list[float]

    def features(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.tokens)))
        column = {t: k for k, t in enumerate(self.tokens)}
        for row, text in enumerate(texts):
            found[row, [column[t] for t in column.keys() & token_set(text)]] = 1
        return found

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """A column per category."""
        x = self.features(texts)
        for weights in self.weights:
            x = np.column_stack([x, predict_logistic(x, weights)])
        return x[:, len(self.tokens) :]


def telling_tokens(texts: list[str | None], labels: np.ndarray) -> list[str]:
    """For each category the tokens whose presence differs most between its classes."""
    sets = [hash_words(list(token_set(t))) for t in texts]
    tokens, at = np.unique(np.concatenate([*sets, NO_HASHES]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    holders = np.bincount(at, minlength=len(tokens))
    chosen = set()
    for label in labels.T:
        share = label.mean() if len(label) else 0.0
        expected = holders * share
        surprise = (np.bincount(at, label[owner], len(tokens)) - expected) ** 2 / (expected * (1 - share) + 1e-9)
        surprise[holders < LEAST_TEXTS] = 0
        chosen.update(tokens[np.argsort(-surprise, kind="stable")[:TELLING_TOKENS]].tolist())
    names = set()
    for text in texts:
        found = list(token_set(text))
        names.update(t for t, h in zip(found, hash_words(found).tolist(), strict=True) if h in chosen)
    return sorted(names)


def build_chain(texts: list[str | None], labels: np.ndarray, categories: list[str]) -> ToxicityChain:
    """Fit the classifiers in the order of the categories; ``labels`` has 0 or 1 for each."""
    chain = ToxicityChain(categories, telling_tokens(texts, labels), [], [])
    x = chain.features(texts)
    fold = np.arange(len(texts)) % FOLDS
    for label in labels.T:
        chain.weights.append(fit_logistic(x, label))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            unseen[fold == k] = predict_logistic(x[fold == k], fit_logistic(x[fold != k], label[fold != k]))
        chain.thresholds.append(best_threshold(unseen, label))
        x = np.column_stack([x, unseen])
    return chain


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id", text_col: str = "text", sample: int = 8000, sample_chars: int = 20_000
) -> ToxicityChain:
    """Learn from the first ``sample_chars`` characters of at most ``sample`` labelled texts.

    ``categories`` maps each category, in chain order, to the SQL condition over ``labels``
    under which it holds. Labels for which a condition is NULL are not used.
    """
    known = labels.select(F.col(id_col).alias("id"), *[F.expr(condition).cast("int").alias(f"c{k}") for k, condition in enumerate(categories.values())])
    known = bounded_sample(known.dropna().dropDuplicates(["id"]), sample, "id")
    texts = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, sample_chars).alias("text")).join(F.broadcast(known), "id")
    rows = texts.orderBy(F.xxhash64("id"), "id", "text").toPandas()
    return build_chain(rows["text"].tolist(), rows[[f"c{k}" for k in range(len(categories))]].to_numpy(float), list(categories))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of every category for every text, and whether it holds.

    Returns one row per input row: the id column, then ``<category>_probability`` and the
    boolean ``<category>`` for each category. The threshold is the one that served best on
    training texts that a classifier had not seen. A NULL text is an empty one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = [f"{c}_probability" for c in chain.categories]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame(chain.probabilities(frame["text"].tolist()), columns=names)
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_rows(texts, rows, ", ".join(f"{n} double" for n in names))
    for category, threshold in zip(chain.categories, chain.thresholds, strict=True):
        found = found.withColumn(category, F.col(f"{category}_probability") >= threshold)
    return found.withColumnRenamed("id", id_col)

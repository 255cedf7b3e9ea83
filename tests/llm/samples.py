"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id long, kept string, taken int, name string"
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "re", "tu", "sa") for b in ("n", "lo", "rit", "ve", "x", "gu", "ma")]


def frame(spark, rows, schema=SCHEMA):
    """Documents from ``(doc_id, text)`` or longer tuples; the columns after ``source`` only clash by name."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 7, "other", 9, "x") for r in rows], schema)


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def edited(seed: int, text: list[str], changes: int) -> list[str]:
    pick = random.Random(seed)
    text = list(text)
    for _ in range(changes):
        text[pick.randrange(len(text))] = pick.choice(VOCABULARY)
    return text


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}

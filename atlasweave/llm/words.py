"""Words of a text as 64-bit hashes, and the word shingles built from them.

A word is a run of characters other than the ASCII blanks (space, tab, line feed, vertical
tab, form feed, carriage return), with A-Z lower-cased. Hashes do not depend on the
machine or the session, so they may be stored and joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NO_HASHES = np.empty(0, np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order; none for NULL or a text of blanks."""
    return (text or "").encode().lower().split()


def hash_words(words: list[bytes] | list[str]) -> np.ndarray:
    if not words:
        return NO_HASHES
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in text order."""
    return hash_words(split_words(text))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in text order; a shorter text is one run."""
    if not len(words):
        return NO_HASHES
    size = min(size, len(words))
    last = len(words) - size + 1
    runs = words[:last]
    for k in range(1, size):
        runs = mix(runs * ODD + words[k : k + last])
    return runs


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    return np.unique(shingles(words, size))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted distinct hash arrays; 0 when either is empty."""
    if not len(a) or not len(b):
        return 0.0
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)

"""Benchmark passages in documents, found also when words were changed, added or lost.

An item leaks when some stretch of a document turns into it by editing at most a fifth of
its words; one under eight words leaks unchanged only. Letters and digits make up the
words; case and punctuation do not count.

1. Windows. So few edits leave many of the item's three-word runs intact. A window the size
   of the item is looked at only where the least possible number of such runs stand about
   as the item has them. No leak is lost here, and nearly all text is ruled out.
2. The exact edit distance decides for every such window and its item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.row_map import map_rows
from atlasweave.llm.words import hash_words, shingles
from atlasweave.session import ship_package

WORD = re.compile(r"\w+")
RUN = 3
EDITED_SHARE = 0.2
LEAST_WORDS = 5  # shorter ones are common phrases
LEAST_EDITED = 8  # from here on an edited leak keeps at least one run of three words
ITEMS_PER_PASS = 20_000


def passage_words(text: str | None) -> np.ndarray:
    return hash_words(WORD.findall((text or "").lower()))


def edits_allowed(size):
    size = np.asarray(size)
    return np.where(size < LEAST_EDITED, 0, np.floor(size * EDITED_SHARE)).astype(np.int64)


def best_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits from ``item`` to a stretch of ``text``: edits, start and end."""

    def distances(wanted: np.ndarray, given: np.ndarray, anywhere: bool) -> np.ndarray:
        place = np.arange(len(given) + 1)
        row = np.zeros(len(given) + 1, np.int64) if anywhere else place.copy()
        for n, word in enumerate(wanted, 1):
            step = np.minimum(row[1:] + 1, row[:-1] + (given != word))
            row = np.minimum.accumulate(np.append(n, step) - place) + place
        return row

    by_end = distances(item, text, anywhere=True)
    end = int(by_end.argmin())
    by_length = distances(item[::-1], text[:end][::-1], anywhere=False)
    return int(by_end[end]), end - int(by_length.argmin()), end


class BenchmarkItems:
    """A block of items with what is needed to look for them."""

    def __init__(self, items: list[tuple[object, str | None]]):
        named = [(i, passage_words(t)) for i, t in items]
        self.items = [(i, w) for i, w in named if i is not None and len(w) >= LEAST_WORDS]
        runs = [shingles(w, RUN) for _, w in self.items]
        run = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(run, kind="stable")
        self.run = run[order]
        self.offset = np.concatenate([np.arange(len(r)) for r in runs])[order] if runs else order
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order] if runs else order
        self.size = np.array([len(w) for _, w in self.items], np.int64)
        self.least_runs = self.size - (RUN - 1) - RUN * edits_allowed(self.size)
        self.known = np.zeros(1 << 22, bool)
        self.known[run & np.uint64((1 << 22) - 1)] = True

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Item and start of the windows that hold enough runs of one item in their places.

        A run found at some place puts the item's start there less the run's offset. Runs
        that survive the edits agree on the start up to the number of edits, so they fall
        into three neighbouring bins of that width. A start is negative where a document
        begins within the item.
        """
        runs = shingles(words, RUN)
        at = np.flatnonzero(self.known[runs & np.uint64((1 << 22) - 1)])
        if len(at) < self.least_runs.min(initial=len(runs) + 1):
            return np.empty((0, 2), np.int64)
        first, last = (np.searchsorted(self.run, runs[at], side) for side in ("left", "right"))
        times = last - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        likely = (np.bincount(self.item[entry], minlength=len(self.items)) >= self.least_runs)[self.item[entry]]
        if not likely.any():
            return np.empty((0, 2), np.int64)
        item, offset = self.item[entry][likely], self.offset[entry][likely]
        start = np.repeat(at, times)[likely] - offset
        allowed = edits_allowed(self.size[item])
        longest = int(self.size.max())
        bins = (start + longest) // (allowed + 1) + 1
        place = item * (len(words) + longest + 3) + bins
        by_start = np.lexsort([start, place])
        places, first, seeds = np.unique(place[by_start], return_index=True, return_counts=True)
        held = np.unique(place * longest + offset) // longest  # each run of the item counts once
        around = np.searchsorted(held, places + 1, "right") - np.searchsorted(held, places - 1, "left")
        middle = by_start[first + seeds // 2]
        enough = around >= self.least_runs[item[middle]]
        return np.stack([item[middle], start[middle]], axis=1)[enough]

    def find(self, ids: list, texts: list[str | None]) -> Iterator[tuple]:
        """``id, item_id, edits, item_words, start, end`` per text and item, best place only."""
        best: dict[tuple[int, int], tuple] = {}
        for owner, text in enumerate(texts):
            words = passage_words(text)
            for item, start in self.windows(words).tolist():
                item_id, wanted = self.items[item]
                allowed = int(edits_allowed(len(wanted)))
                begin = max(0, start - 2 * allowed)
                edits, first, last = best_stretch(wanted, words[begin : start + len(wanted) + 2 * allowed])
                if edits <= allowed and edits < best.get((owner, item), (len(wanted),))[0]:
                    best[owner, item] = (edits, item_id, len(wanted), begin + first, begin + last)
        for (owner, _), (edits, item_id, size, first, last) in best.items():
            spans = [m.span() for m in WORD.finditer(texts[owner].lower())][first:last]
            yield ids[owner], item_id, edits, size, spans[0][0], spans[-1][1]


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Find the benchmark items that documents contain, nearly or word for word.

    Returns one row per document and item: the two id columns, ``edits`` (words changed,
    added or lost), ``item_words``, and ``start`` and ``end`` of the passage in the
    lower-cased text, in characters. Items under five words are not looked for, and
    neither are texts or items that are NULL; an item without an id is ignored. Rows that
    repeat an item give its row once per distinct id. The benchmark is taken in blocks of
    about ITEMS_PER_PASS items with a pass over the documents for each, so it may be of any
    size. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    wanted = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    schema = f"item_id {wanted.schema['item_id'].dataType.simpleString()}"
    passes = wanted.count() // ITEMS_PER_PASS + 1
    found = None
    for k in range(passes):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text")
        items = BenchmarkItems([(r["item_id"], r["text"]) for r in block.collect()])

        def search(frames: Iterator[pd.DataFrame], items: BenchmarkItems = items) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = list(items.find(frame["id"].tolist(), frame["text"].tolist()))
                yield pd.DataFrame(rows, columns=["id", "item_id", "edits", "item_words", "start", "end"])

        hits = map_rows(texts, search, f"{schema}, edits long, item_words long, start long, end long")
        found = hits if found is None else found.union(hits)
    return found.withColumnsRenamed({"id": id_col, "item_id": item_id_col})

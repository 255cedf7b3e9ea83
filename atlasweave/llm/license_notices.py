"""Licence notices in documents, by a trained classifier and a comparison with templates.

A text is read line by line and in paragraphs, which end at lines without words, so a
notice may be wrapped over lines; long ones are read in overlapping windows. Word and
word-pair features of a window go through a softmax regression over licence families, a
class of notices that name no family, and ordinary text. It is trained here on the notice
templates below, cut, thinned out and set between words of the corpus. Its temperature is
fitted on examples it has not seen, so that a probability means what it says. A family is
reported when it is probable and most word pairs of one of its templates stand in the
window. Where the family is unsure or only part of the wording is there, and for notices
that name no licence, the report says "unknown".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.row_map import map_rows
from atlasweave.llm.sampling import bounded_sample
from atlasweave.llm.words import NO_HASHES, hash_words, shingles
from atlasweave.session import ship_package

# Usual wordings of notices, by SPDX name of the licence.
TEMPLATES = {
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY-4.0": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the Mozilla Public License 2.0"],
}
UNNAMED = [
    "All rights reserved",
    "use is governed by the license agreement that comes with it",
    "licensed under the terms stated in the license file",
    "released under a free license",
    "may not be copied or distributed without written permission",
]
UNKNOWN = "unknown"
FAMILIES = [*TEMPLATES, UNKNOWN]
TEXT_CLASS = len(FAMILIES)

TOKEN = re.compile(r"\w+|\n")
LINE_END = hash_words(["\n"])[0]
WINDOW = 32
EXAMPLES = 300
LEAST_PROBABILITY = 0.5
LEAST_SHARED = 0.6
PARTLY_SHARED = 0.5


def words_and_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The words of a text and the number of the line that each stands in."""
    found = hash_words(TOKEN.findall((text or "").lower()))
    breaks = found == LINE_END
    return found[~breaks], np.cumsum(breaks)[~breaks]


def tokens(text: str | None) -> np.ndarray:
    return words_and_lines(text)[0]


def windows(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the windows over all lines and paragraphs, given each word's line."""
    step = np.diff(line, prepend=-2)
    both = np.concatenate([np.stack(pieces_between(np.flatnonzero(step > gap), len(line)), axis=1) for gap in (0, 1)])
    return tuple(np.unique(both, axis=0).T)


def pieces_between(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of overlapping pieces of the stretches that begin at ``starts``."""
    ends = np.append(starts[1:], size)
    pieces = np.maximum(1, -(-(ends - starts - WINDOW // 2) // (WINDOW // 2)))
    owner = np.repeat(np.arange(len(starts)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = starts[owner] + place * (WINDOW // 2)
    return first, np.minimum(first + WINDOW, ends[owner])


WORDINGS = [tokens(t) for wordings in [*TEMPLATES.values(), UNNAMED] for t in wordings]
KNOWN_WORDS = np.unique(np.concatenate(WORDINGS))
KNOWN_PAIRS = np.unique(np.concatenate([shingles(w, 2) for w in WORDINGS]))
FEATURES = len(KNOWN_WORDS) + len(KNOWN_PAIRS) + 2


def feature_rows(words: np.ndarray) -> np.ndarray:
    """Weight rows of each word alone and of each word with the next.

    The words and pairs of the notices have a row each; all others share one.
    """

    def among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, values)
        return np.where(known[np.minimum(at, len(known) - 1)] == values, at, len(known))

    pairs = shingles(np.append(words, LINE_END), 2) if len(words) else NO_HASHES
    return np.stack([among(KNOWN_WORDS, words), len(KNOWN_WORDS) + 1 + among(KNOWN_PAIRS, pairs)], axis=1)


def softmax(energy: np.ndarray) -> np.ndarray:
    odds = np.exp(energy - energy.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass
class NoticeClassifier:
    weights: np.ndarray
    constant: np.ndarray
    temperature: float = 1.0

    def energies(self, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        each = self.weights[feature_rows(words)].sum(axis=1)
        upto = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0, dtype=float)])
        return upto[end] - upto[first] + self.constant


def examples(corpus: list[np.ndarray], random: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
    """Made-up paragraphs with their class: notices among corpus words, and corpus text."""
    corpus = [c for c in corpus if len(c)] or [hash_words(["-"])]

    def snippet(size: int) -> np.ndarray:
        text = corpus[random.integers(len(corpus))]
        at = random.integers(max(1, len(text) - size + 1))
        return text[at : at + size]

    texts, classes = [], []
    for k, family in enumerate(FAMILIES):
        wordings = [tokens(t) for t in TEMPLATES.get(family, UNNAMED)]
        for n in range(EXAMPLES):
            notice = wordings[n % len(wordings)]
            notice = notice[random.random(len(notice)) > 0.05 * (n % 3)]
            around = snippet(int(random.integers(0, WINDOW - min(len(notice), WINDOW) + 1)))
            cut = random.integers(len(around) + 1)
            texts.append(np.concatenate([around[:cut], notice, around[cut:]]))
            classes.append(k)
    for _ in range(EXAMPLES * len(FAMILIES)):
        texts.append(snippet(int(random.integers(1, WINDOW + 1))))
        classes.append(TEXT_CLASS)
    return texts, np.array(classes)


def train_classifier(corpus: list[str | None], rounds: int = 150) -> NoticeClassifier:
    """Fit weights on four fifths of the examples and the temperature on the rest."""
    notice = re.compile(r"licen[cs]|copyright|rights reserved", re.I)
    lines = [line for text in corpus for line in (text or "").split("\n") if not notice.search(line)]
    texts, classes = examples([tokens(line) for line in lines], np.random.default_rng(5))
    rows = [feature_rows(t).ravel() for t in texts]
    owner, row = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    wanted = np.eye(TEXT_CLASS + 1)[classes]
    held = np.random.default_rng(6).random(len(texts)) < 0.2
    used = ~held[owner]

    model = NoticeClassifier(np.zeros((FEATURES, TEXT_CLASS + 1), np.float32), np.zeros(TEXT_CLASS + 1))
    scale = np.full(model.weights.shape, 1e-3)

    def energies() -> np.ndarray:
        by_row = model.weights[row]
        return np.add.reduceat(by_row, np.flatnonzero(np.diff(owner, prepend=-1))) + model.constant

    for _ in range(rounds):
        miss = (wanted - softmax(energies())) * ~held[:, None]
        slope = np.stack([np.bincount(row[used], miss[owner[used], c], FEATURES) for c in range(TEXT_CLASS + 1)], axis=1) - 0.01 * model.weights
        scale += slope**2
        model.weights += (0.3 * slope / np.sqrt(scale)).astype(np.float32)
        model.constant += miss.sum(axis=0) / len(texts)
    unseen = energies()[held]
    choices = np.geomspace(0.25, 8, 31)
    loss = [-np.log(softmax(unseen / t)[np.arange(len(unseen)), classes[held]] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    return model


PAIRS = {family: [np.unique(shingles(tokens(t), 2)) for t in TEMPLATES.get(family, UNNAMED)] for family in FAMILIES}


def shared_with_template(words: np.ndarray, family: str) -> tuple[float, int]:
    """Largest share of a template's word pairs that the window has, and where they begin."""
    found = shingles(words, 2)
    share, best = max(((float(np.isin(pairs, found).mean()), k) for k, pairs in enumerate(PAIRS[family])), key=lambda s: s[0])
    return share, int(np.isin(found, PAIRS[family][best]).argmax())


def notices(text: str | None, model: NoticeClassifier) -> list[tuple[str, int, float, float]]:
    """Family, line, probability and share of the template; the best place of each family.

    A notice that names no family counts unless its window overlaps that of one that does.
    """
    words, line = words_and_lines(text)
    if not len(words):
        return []
    first, end = windows(line)
    chance = softmax(model.energies(words, first, end) / model.temperature)
    found = []
    for p in np.flatnonzero(1 - chance[:, TEXT_CLASS] >= LEAST_PROBABILITY):
        k = int(chance[p, :TEXT_CLASS].argmax())
        family, sure = FAMILIES[k], float(chance[p, k])
        shared, at = shared_with_template(words[first[p] : end[p]], family)
        if shared <= PARTLY_SHARED:
            continue
        if sure < LEAST_PROBABILITY or shared < LEAST_SHARED:
            family, sure = UNKNOWN, float(1 - chance[p, TEXT_CLASS])
        found.append((p, (family, int(line[first[p] + at]), sure, shared)))
    named = np.array([p for p, notice in found if notice[0] != UNKNOWN], int)
    best: dict[str, tuple[str, int, float, float]] = {}
    for p, notice in found:
        family, _, sure, shared = notice
        if family == UNKNOWN and ((first[named] < end[p]) & (end[named] > first[p])).any():
            continue
        if family not in best or (shared, sure) > (best[family][3], best[family][2]):
            best[family] = notice
    return [best[f] for f in sorted(best)]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 500, sample_chars: int = 2000) -> DataFrame:
    """Find the licence notices in every document.

    Ordinary text is learned from ``sample_chars`` characters, drawn from anywhere in the
    text, of at most ``sample`` texts.
    Returns one row per document and licence family found: the id column, ``license`` (an
    SPDX name or "unknown"), ``line`` (where its wording begins, from 0), ``probability`` and ``template_share``. A
    document without a notice, or with a NULL text, has no row. Repeated rows are judged each
    on its own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    start = F.pmod(F.xxhash64("id", "text"), F.greatest(F.char_length("text") - sample_chars, F.lit(0)) + 1) + 1
    piece = F.substring("text", start.cast("int"), F.lit(sample_chars))
    ordinary = bounded_sample(texts.select("id", piece.alias("text")), sample, "id").orderBy("id", "text")
    model = train_classifier([r["text"] for r in ordinary.collect()])

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, *n) for i, t in zip(frame["id"], frame["text"], strict=True) for n in notices(t, model)]
            yield pd.DataFrame(found, columns=["id", "license", "line", "probability", "template_share"])

    return map_rows(texts, rows, "license string, line long, probability double, template_share double").withColumnRenamed("id", id_col)

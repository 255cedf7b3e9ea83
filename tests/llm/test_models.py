"""Trained operators: exact parts against brute force, the rest by held-out results."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from atlasweave.llm.benchmark_leaks import benchmark_leaks, best_stretch, passage_words
from atlasweave.llm.language_model import score_texts
from atlasweave.llm.languages import fit_languages, identify_languages, in_known_language, substring_states
from atlasweave.llm.license_notices import license_notices
from atlasweave.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import VOCABULARY, by_id, edited, frame, words

ENDINGS = {"aa": ["o", "os", "ar"], "bb": ["heit", "ung", "en"], "cc": ["eau", "eux", "ier"]}


def speech(lang: str, seed: int, n: int = 40) -> str:
    return " ".join(w + ENDINGS[lang][k % 3] for k, w in enumerate(words(seed, n)))


def test_automaton_accepts_exactly_the_substrings():
    text = np.array([1, 2, 1, 1, 2, 2, 1])
    states = substring_states(text, 3)

    def accepted(part):
        state = 0
        for c in part:
            state = states[state, c] if state >= 0 else -1
        return state >= 0

    parts = {tuple(text[a:b]) for a in range(8) for b in range(a + 1, 8)}
    tried = [tuple(int(d) + 1 for d in np.binary_repr(k, n)) for n in range(1, 8) for k in range(2**n)]
    assert {t for t in tried if accepted(t)} == parts


def test_languages_of_unseen_texts(spark):
    known = [(k, speech(lang, k), lang) for k, lang in enumerate(list(ENDINGS) * 30)]
    model = fit_languages(frame(spark, [*known, (900, "x", None), (901, None, "aa")]))
    asked = [(k, speech(lang, k, 12), lang) for k, lang in enumerate(list(ENDINGS) * 20, 1000)]
    got = by_id(identify_languages(frame(spark, [*asked, (1, None), (2, ""), (3, "12 %% 7"), (4, speech("bb", 5, 20_000))]), model))
    assert {i: r[0] for i, r in got.items()} == {i: lang for i, _, lang in asked} | {1: "und", 2: "und", 3: "und", 4: "bb"}
    assert all(0 <= r[1] <= 1 for r in got.values())
    nothing = fit_languages(frame(spark, []))
    assert by_id(identify_languages(frame(spark, [(1, "some text")]), nothing))[1][0] == "und"


def test_language_of_many_copies_is_learned(spark):
    openings = F.array(*[F.lit(speech("aa", k)) for k in range(10)])
    copies = spark.range(1_000_000).select(F.get(openings, (F.col("id") % 10).cast("int")).alias("text"), F.lit("aa").alias("lang"))
    others = frame(spark, [(k, speech("bb", k), "bb") for k in range(30)]).select("text", "lang")
    assert fit_languages(copies.union(others)).languages == ["aa", "bb"]


def test_edited_benchmark_items_are_found_and_others_are_not(spark):
    items = [(k, " ".join(words(500 + k, 20 + k))) for k in range(30)] + [(40, "too short an item"), (41, None), (0, " ".join(words(500, 20)))]
    docs = [(1, None), (2, ""), (3, "ban ban ban " * 3000), *((100 + k, " ".join(words(k, 300))) for k in range(50))]
    for k in range(30):
        item = words(500 + k, 20 + k)
        docs.append((200 + k, " ".join([*words(k, 50), *edited(k, item, len(item) // 5), *words(k + 1, 50)])))
        docs.append((300 + k, "!! ".join(w.upper() for w in [*words(k, 9), *item])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks(frame(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(n + k, k) for n in (200, 300) for k in range(30)}
    text = dict(docs)
    exact = next(r for r in got if r["doc_id"] == 307)
    assert exact["edits"] == 0 and text[307][exact["start"] : exact["end"]].lower().replace("!!", "") == dict(items)[7]
    assert benchmark_leaks(frame(spark, []), benchmark).count() == 0
    assert benchmark_leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_benchmark_items_cut_off_at_the_edge_of_a_document_are_found(spark):
    items = {k: words(700 + k, 50) for k in range(40)}
    docs = [(k, " ".join([*words(k, 60), *item[:40]])) for k, item in items.items()]
    docs += [(100 + k, " ".join([*item[10:], *words(k, 60)])) for k, item in items.items()]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(n + k, k) for n in (0, 100) for k in items}


def test_short_benchmark_items_are_found_unchanged_only(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France"), (2, "the capital of France")], "item_id long, text string")
    docs = [(1, "Asked: what is the capital of France?"), (2, "What is the capital of Spain?"), (3, "the capital of France"), (1, "Asked: what is the capital of France?")]
    got = [(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_leaks(frame(spark, docs), benchmark).collect()]
    assert got == [(1, 1, 0), (1, 1, 0)]


def test_best_stretch_counts_word_edits():
    item, text = (passage_words(t) for t in ("a b c d e f", "x y a b q d f z"))
    assert best_stretch(item, text) == (2, 2, 7)


def test_language_model_scores(spark):
    rows = [(k, speech(list(ENDINGS)[k % 3], k)) for k in range(300)] + [(900, None), (901, " \n"), (902, "Unseen")]
    got = by_id(score_texts(frame(spark, rows), F.col("doc_id") % 5 != 0))
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    count = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = count.total()
    for i, ws in tokens.items():
        n, known, trained, base, score = got[i]
        assert (n, known, trained) == (len(ws), sum(count[w] > 0 for w in ws), total)
        assert math.isclose(base, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws), rel_tol=1e-9)
        assert score < 0
    unseen = [got[i] for i in range(0, 300, 5)]
    assert sum(r[4] for r in unseen) > sum(r[3] for r in unseen)  # the words before tell the language
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_language_model_learns_which_word_follows(spark):
    pairs = [("bolan", "miran"), ("teran", "kusan"), ("sovan", "ludan")]  # made up; one class, as their endings agree
    pick = random.Random(5)
    rows = [(k, " ".join(w for _ in range(20) for w in pick.choice(pairs))) for k in range(300)]
    rows += [(900, " ".join(w for p in pairs for w in p)), (901, "bolan kusan teran ludan sovan miran")]
    got = by_id(score_texts(frame(spark, rows), F.col("doc_id") < 900))
    assert math.isclose(got[900][3], got[901][3], rel_tol=1e-9)  # the same words
    assert got[900][4] > got[901][4] + 1


def test_license_notices(spark):
    plain = [(k, " ".join(words(k, 60))) for k in range(200)]
    rows = [
        (901, "first line\n" + " ".join(words(1, 400)) + " RELEASED!! UNDER!! THE!! MIT!! LICENSE!! " + " ".join(words(2, 30))),
        (902, "a\nb\nLicensed under the Apache License, Version 2.0.\nAll rights reserved."),
        (903, "All rights reserved."),
        (904, "He was released under the bridge and got a driving license."),
        (905, None),
        (906, ""),
        (907, "a b c\n\nunder the terms of the GNU General Public\nLicense as published by the Free Software Foundation"),
        (908, "Released under the MIT License\n\n" + "\n\n".join(["some other words"] * 5) + "\n\nAll rights reserved."),
        (908, "Released under the MIT License\n\n" + "\n\n".join(["some other words"] * 5) + "\n\nAll rights reserved."),
    ]
    found = {(r["doc_id"], r["license"], r["line"]) for r in license_notices(frame(spark, plain + rows)).collect()}
    assert found == {(901, "MIT", 1), (902, "Apache-2.0", 2), (903, "unknown", 0), (907, "GPL-3.0", 2), (908, "MIT", 0), (908, "unknown", 12)}
    assert license_notices(frame(spark, [])).count() == 0


def test_toxicity_of_unseen_texts(spark):
    def text(k: int) -> str:  # made-up insults and noise marks
        marks = ["grumble"] * (k % 3 == 0) + ["%%%"] * (k % 4 == 0)
        return " ".join([*words(k, 30), *marks])

    docs = frame(spark, [(k, text(k)) for k in range(600)] + [(900, None), (901, ""), (902, " ".join(VOCABULARY) * 500)])
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 4 != 0)) for k in range(400)] + [(900, None, 1)], "doc_id long, toxic int, quality int")
    chain = fit_toxicity(docs, labels, {"noisy": "quality = 0", "toxic": "toxic = 1"})
    got = {r["doc_id"]: (r["noisy"], r["toxic"]) for r in score_toxicity(docs, chain).collect()}
    assert {k: got[k] for k in range(400, 600)} == {k: (k % 4 == 0, k % 3 == 0) for k in range(400, 600)}
    assert got[900] == got[901] == got[902] == (False, False)
    blank = fit_toxicity(docs, labels.limit(0), {"toxic": "toxic = 1"})
    assert score_toxicity(docs, blank).where("toxic").count() == 0


def test_rows_in_a_known_language_keep_large_numbers_beside_nulls(spark):
    rows = [(2**60 + 1, "plain words in a row", "xx", None), (None, "more plain words", "xx", None), (3, "12 34", "xx", None), (2**53 + 1, None, None, None)]
    docs = frame(spark, rows)
    kept = in_known_language(docs, fit_languages(docs))
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {2**60 + 1, None}

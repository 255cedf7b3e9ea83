"""Exact and near duplicates against brute force on made-up documents."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pytest

from atlasweave.llm.exact_duplicates import exact_duplicates
from atlasweave.llm.near_duplicates import near_duplicates
from atlasweave.operators.components import connected_components
from tests.llm.samples import by_id, edited, frame, words

ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "Alone"), (905, "alone"), (906, "x " * 30_000)]


def shingle_set(text: str | None, size: int) -> set:
    w = (text or "").lower().split()
    return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def smallest_linked(rows, size: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = list(ODD)
    for base in range(12):
        text = words(base, 150)
        rows += [(base * 20 + k, " ".join(edited(base * 20 + k, text, 3 * k))) for k in range(8)]
    crowd = words(99, 200)  # many copies of one text, at every distance from each other
    rows += [(1000 + k, " ".join(edited(k, crowd, k % 25))) for k in range(120)]
    got = by_id(near_duplicates(frame(spark, rows), shingle=size))
    group = smallest_linked(rows, size)
    assert got == {i: (len(shingle_set(t, size)), group[i], group[i] == i) for i, t in rows}


def test_copies_linked_only_through_their_original(spark):
    original = [f"w{k}" for k in range(600)]
    rows = [(0, " ".join(original))]
    for k in range(1, 3001):  # about 0.85 like the original and 0.72 like each other
        changed = set(random.Random(k).sample(range(600), 10))
        rows.append((k, " ".join(f"x{k}" if at in changed else w for at, w in enumerate(original))))
    found = near_duplicates(frame(spark, rows))
    assert found.where("component_id = 0").count() == len(rows)
    assert found.where("kept").count() == 1


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = [(None, "one two three"), (5, "one two three"), (5, "one two three")]
    got = near_duplicates(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (5, 5, True), (5, 5, True)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_equal_brute_force(spark, keep):
    rows = [*ODD, *((k, f"text {k % 7}") for k in range(100)), (3, "text 3"), (7, "Text 0")]
    choose = {"smallest": min, "largest": max}[keep]
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    expected = sorted((i, choose(g), len(g), i == choose(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(tuple(r) for r in exact_duplicates(frame(spark, rows), keep=keep).collect()) == expected


def test_exact_duplicates_without_rows_or_ids(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0
    got = exact_duplicates(frame(spark, [(None, "a"), (4, "a"), (None, "b")])).collect()
    assert sorted((r["text_sha256"][:2], r["doc_id"] or 0, r["kept"]) for r in got) == [("3e", 0, True), ("ca", 0, False), ("ca", 4, True)]


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(k + 1, k) for k in range(100, 160)] + [(500, 500 + k) for k in range(1, 50)] + [(7, 7), (None, 3), (8, 9), (9, 8)]
    got = by_id(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert got == {k: (100,) for k in range(100, 161)} | {500 + k: (500,) for k in range(50)} | {8: (8,), 9: (8,)}

"""Relation areas from hand-worked member lines."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from atlasweave.operators.rings import assemble, rings_cross


def built(*lines, missing=False):
    frame = pd.DataFrame(
        {"rel_id": 1, "xs": [[float(x) for x, _ in ln] for ln in lines], "ys": [[float(y) for _, y in ln] for ln in lines], "missing": missing}
    )
    row = assemble(frame).iloc[0]
    return (row["n_parts"], row["n_holes"], row["area"]) if row["ok"] else None


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


@pytest.mark.parametrize("order", list(permutations(range(4))))
def test_triangles_touching_in_a_vertex_are_two_parts(order):
    lines = [[(0, 0), (-4, 0)], [(-4, 0), (-4, 4), (0, 0)], [(0, 0), (4, 0)], [(0, 0), (4, 4), (4, 0)]]
    assert built(*[lines[k] for k in order]) == (2, 0, 16.0)


def test_nested_rings_alternate_between_shells_and_holes():
    assert built(square(0, 0, 10), square(1, 1, 8), square(2, 2, 6), square(20, 0, 1)) == (3, 1, 100 - 64 + 36 + 1)


def turned(ring, start):
    return [*ring[start:-1], *ring[:start], ring[start]]


@pytest.mark.parametrize(
    "inner,expected",
    [
        ([(2, 0), (3, 2), (2, 4), (1, 2), (2, 0)], (1, 1, 12.0)),  # a hole touching two sides in their middles
        ([(0, 0), (2, 1), (1, 2), (0, 0)], (1, 1, 14.5)),  # a hole touching a corner
        ([(4, 2), (8, 0), (8, 4), (4, 2)], (2, 0, 24.0)),  # a neighbour touching a side in its middle
        ([(4, 4), (8, 4), (8, 8), (4, 8), (4, 4)], (2, 0, 32.0)),  # a neighbour touching a corner
    ],
)
def test_touching_rings_nest_alike_from_every_starting_vertex(inner, expected):
    outer = square(0, 0, 4)
    for a in range(len(outer) - 1):
        for b in range(len(inner) - 1):
            for one, two in ((turned(outer, a), turned(inner, b)), (turned(outer, a)[::-1], turned(inner, b))):
                assert built(one, two) == expected
                assert built(two, one) == expected


def test_open_rings_and_missing_members_give_nothing():
    assert built([(0, 0), (4, 0), (4, 4)]) is None
    assert built(square(0, 0, 4), [(9, 9), (8, 8)]) is None
    assert built(square(0, 0, 4), missing=True) is None


@pytest.mark.parametrize(
    "one,two,cross",
    [
        (square(0, 0, 4), square(2, 2, 4), True),
        (square(0, 0, 4), [(0, 0), (4, 4), (8, 0), (0, 0)], True),
        # crossing in shared vertices only
        ([(0, 0), (2, 0), (4, 0), (4, 4), (2, 4), (0, 4), (0, 0)], [(2, 0), (6, -2), (6, 6), (2, 4), (1, 2), (2, 0)], True),
        (square(0, 0, 4), square(4, 4, 4), False),
        (square(0, 0, 4), [(4, 2), (8, 0), (8, 4), (4, 2)], False),
        (square(0, 0, 4), [(2, 0), (3, 2), (2, 4), (1, 2), (2, 0)], False),
        (square(0, 0, 4), square(4, 0, 4), True),
        (square(0, 0, 4), square(10, 0, 4), False),
        ([(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)], square(10, 10, 1), True),
    ],
)
def test_crossing_and_touching(one, two, cross):
    assert rings_cross([np.array(r, float) for r in (one, two)]) is cross
    assert rings_cross([np.array(r, float) for r in (two[::-1], one)]) is cross


def test_one_long_border_beside_many_short_ones():
    steps = np.linspace(0, 1e6, 20_001)
    wave = np.column_stack([steps, 50_000 + steps + 20 * np.sin(steps)])
    ring = np.vstack([wave, [[1e6, 0.0], [0.0, -1e6], [0.0, 50_000.0]]])
    assert not rings_cross([ring])

"""Merged outlines against a count of small squares on random grids."""

import random
from collections import deque

from talentgrid.plans.outline import merge_regions

REGIONS = "outline int, geometry array<array<array<array<double>>>>"
SIDE = 1000.0


def ring(x0, y0, x1, y1, steps=1):
    """A rectangle in grid units whose lower and upper sides have ``steps`` edges; not closed."""
    lower = [[x0 + (x1 - x0) * i / steps, y0] for i in range(steps + 1)]
    upper = [[x1 - (x1 - x0) * i / steps, y1] for i in range(steps + 1)]
    return [[x * SIDE, y * SIDE, 7.0] for x, y in lower + upper]


def pieces_of(cells):
    """Sorted (area, holes) of the connected pieces of unit squares; squares that share a corner only are apart."""
    def flood(inside):
        left, found = set(inside), []
        while left:
            todo, piece = deque([left.pop()]), set()
            while todo:
                x, y = todo.popleft()
                piece.add((x, y))
                for n in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                    if n in left:
                        left.remove(n)
                        todo.append(n)
            found.append(piece)
        return found

    everywhere = {(x, y) for x in range(-1, 9) for y in range(-1, 9)}
    return sorted((len(p), len(flood(everywhere - p)) - 1) for p in flood(cells))


def test_random_overlapping_rectangles(spark):
    rng, rows, want = random.Random(6), [], {}
    for outline in range(25):
        cells = set()
        for _ in range(rng.randrange(1, 12)):
            x0, y0 = rng.randrange(7), rng.randrange(7)
            x1, y1 = min(x0 + rng.randrange(1, 5), 8), min(y0 + rng.randrange(1, 3), 8)
            rows.append((outline, [[ring(x0, y0, x1, y1, rng.randrange(1, 4))]]))
            cells |= {(x, y) for x in range(x0, x1) for y in range(y0, y1)}
        want[outline] = pieces_of(cells)
    got = {}
    for r in merge_regions(spark.createDataFrame(rows, REGIONS)).collect():
        assert all(part[0] == part[-1] for part in r.rings) and len(r.rings) == 1 + r.n_holes
        got.setdefault(r.outline, []).append((round(r.area / SIDE ** 2, 6), r.n_holes))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_slanted_borders_crossings_and_odd_rings(spark):
    # Two triangles that make a star, one long slanted edge beside two short ones, a ring with a hole, and a bow tie.
    star = [[[0.0, 0.0], [6e4, 0.0], [3e4, 6e4]]], [[[0.0, 4e4], [3e4, -2e4], [6e4, 4e4], [0.0, 4e4]]]
    slanted = [[[0.0, 0.0], [9e4, 3e4], [0.0, 3e4]]], [[[0.0, 0.0], [9e4, 0.0], [9e4, 3e4], [3e4, 1e4]]]
    hole = [ring(0, 0, 4, 4), ring(1, 1, 2, 2), ring(3, 3, 3, 3)]
    bow = [[[0.0, 0.0], [2e3, 2e3], [2e3, 0.0], [0.0, 2e3]]]
    rows = [(1, [p]) for p in star] + [(2, [p]) for p in slanted] + [(3, [hole]), (4, [bow]), (5, []), (6, None)]
    got = {}
    for r in merge_regions(spark.createDataFrame(rows, REGIONS)).orderBy("part").collect():
        got.setdefault(r.outline, []).append((round(r.area / 1e6, 3), r.n_holes, len(r.rings[0]) - 1))
    assert got[1] == [(2400.0, 0, 12)]
    assert got[2] == [(2700.0, 0, 4)]
    assert got[3] == [(15.0, 1, 4)]
    assert got[4] == [(1.0, 0, 3), (1.0, 0, 3)]
    assert set(got) == {1, 2, 3, 4}

"""Boundary geometry: projection control points, ring cleaning and outlines vs brute force."""

import random

from talentgrid.functions.geo import albers_forward, albers_inverse
from talentgrid.plans import geometry

SHAPES = "cz20 int, geometry array<array<array<array<double>>>>"


def test_projection_origin_and_round_trip(spark):
    pts = [(-96.0, 23.0), (-120.5, 47.25), (-70.1, 25.3), (-150.0, 61.2), (-66.0, 18.4)]
    df = spark.createDataFrame([(lo, la) + albers_forward(lo, la) for lo, la in pts],
                               "lon0 double, lat0 double, x double, y double")
    for r in albers_inverse(df, "x", "y").collect():
        assert abs(r.lon - r.lon0) < 1e-9 and abs(r.lat - r.lat0) < 1e-9
    origin = albers_inverse(spark.createDataFrame([(0.0, 0.0)], "x double, y double"), "x", "y").first()
    assert abs(origin.lon + 96) < 1e-12 and abs(origin.lat - 23) < 1e-12


def test_reproject_keeps_every_stored_vertex_and_drops_z(spark):
    shapes = spark.createDataFrame([(1, [[[[0.0, 0.0, 9.0], [0.0, 0.0, 1.0], [10.0, 0.0]]]])], SHAPES)
    out = geometry.reproject_boundaries(shapes).orderBy("vertex_index").collect()
    assert [r.vertex_index for r in out] == [0, 1, 2]
    assert abs(out[0].lon + 96) < 1e-12


def test_unclosed_square_and_bow_tie(spark):
    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]  # open, with a repeat
    bow = [[0.0, 0.0], [1.0, 1.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    hole_ccw = [[0.2, 0.2], [0.4, 0.2], [0.4, 0.4], [0.2, 0.2]]
    degenerate = [[5.0, 5.0], [6.0, 6.0], [5.0, 5.0]]
    shapes = spark.createDataFrame([(1, [[square, hole_ccw, degenerate]]), (2, [[bow]])], SHAPES)
    got = {(r.cz20, r.ring_index): r for r in geometry.clean_rings(shapes).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0)}
    sq = got[(1, 0)]
    assert sq.n_vertices == 5 and sq.ring[0] == sq.ring[-1] == [0.0, 0.0] and sq.area == 1.0
    assert not sq.self_crossing
    hole = got[(1, 1)]
    assert hole.ring == [[0.2, 0.2], [0.4, 0.4], [0.4, 0.2], [0.2, 0.2]]  # reversed to clockwise
    assert got[(2, 0)].self_crossing


def _touch(a, b):
    def orient(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    def on(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    d1, d2, d3, d4 = orient(*b, a[0]), orient(*b, a[1]), orient(*a, b[0]), orient(*a, b[1])
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return ((d1 == 0 and on(*b, a[0])) or (d2 == 0 and on(*b, a[1]))
            or (d3 == 0 and on(*a, b[0])) or (d4 == 0 and on(*a, b[1])))


def _brute_crossing(ring):
    m = len(ring) - 1
    edges = [(ring[i], ring[i + 1]) for i in range(m)]
    for i in range(m):
        for j in range(i + 2, m):
            if i == 0 and j == m - 1:
                continue
            if _touch(edges[i], edges[j]):
                return True
    return False


def test_self_crossing_grid_matches_all_pairs_on_random_rings(spark):
    random.seed(11)
    shapes = []
    for z in range(40):
        n = random.randint(4, 30)
        pts = [[float(random.randint(0, 20)), float(random.randint(0, 20))] for _ in range(n)]
        shapes.append((z, [[pts]]))
    df = spark.createDataFrame(shapes, SHAPES)
    got = {r.cz20: (r.self_crossing, r.ring) for r in geometry.clean_rings(df).collect()}
    assert got
    for z, (flag, ring) in got.items():
        assert flag == _brute_crossing(ring), (z, ring)


def test_outline_of_two_squares_sharing_a_side(spark):
    a = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    b = [[1.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 0.0]]
    shapes = spark.createDataFrame([(1, [[a]]), (2, [[b]])], SHAPES)
    edges = geometry.outline_edges(geometry.clean_rings(shapes)).collect()
    assert len(edges) == 6
    assert (1.0, 0.0, 1.0, 1.0) not in [tuple(e) for e in edges]


def test_layer_geometry_is_cleaned_lonlat_in_input_order(spark):
    sq = [[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0]]
    tiny = [[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    shapes = spark.createDataFrame([(1, [[tiny], [sq]])], SHAPES)
    geom = geometry.lonlat_geometry(geometry.clean_rings(shapes)).first().geometry
    assert len(geom) == 1 and len(geom[0]) == 1 and len(geom[0][0]) == 5
    assert abs(geom[0][0][0][0] + 96) < 1e-9

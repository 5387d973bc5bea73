"""Points in zone shapes against a brute-force ray count, and waits by load across blocks."""

import random

from talentgrid.functions.geo import albers_forward
from talentgrid.plans import eventlog, geometry
from talentgrid.sources.tables import GEOMETRY

SQUARE = [[0.0, 0.0], [90_000.0, 0.0], [90_000.0, 90_000.0], [0.0, 90_000.0], [0.0, 0.0]]
HOLE = [[30_000.0, 30_000.0], [60_000.0, 30_000.0, 5.0], [60_000.0, 60_000.0], [30_000.0, 60_000.0]]
TRIANGLE = [[-50_000.0, 10_000.0], [40_000.0, 20_000.0], [-20_000.0, 80_000.0]]


def inside(x, y, polygon):
    odd = False
    for ring in polygon:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if (a[0] > x) != (b[0] > x) and y < a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]):
                odd = not odd
    return odd


def test_points_are_located_as_by_brute_force(spark):
    rng = random.Random(1)
    shapes = {7: [[SQUARE, HOLE]], 3: [[TRIANGLE], [[]]]}
    table = spark.createDataFrame(list(shapes.items()), f"cz20 int, geometry {GEOMETRY.simpleString()}")
    points = [(rng.uniform(22.8, 24.2), rng.uniform(-96.8, -94.8)) for _ in range(400)]
    odd = [(float("nan"), -96.0), (95.0, -96.0), (23.5, 200.0)]
    df = spark.createDataFrame(points + points[:50] + odd, "latitude double, longitud double")
    got = {(r.latitude, r.longitud): r.location_zone for r in geometry.locate_points(df, table).collect()}
    want = {}
    for lat, lon in points:
        x, y = albers_forward(lon, lat)
        zones = [cz for cz, shape in shapes.items() if any(inside(x, y, polygon) for polygon in shape)]
        if zones:
            want[lat, lon] = min(zones)
    assert got == want and set(want.values()) == {3, 7}


def test_waits_by_load_count_sessions_across_blocks(spark):
    rng = random.Random(2)
    sessions = [(s, s + rng.randint(0, 400)) for s in (rng.randint(0, 1000) for _ in range(40))]
    waits = [("WS_RECV", 40, s, rng.randint(0, 90)) for s, _ in sessions for _ in range(3)]
    got = eventlog.latency_by_load(
        spark.createDataFrame(waits, "kind string, input_line_number int, start_ms long, duration_ms long"),
        spark.createDataFrame(sessions, "start_ms long, end_ms long"), block_ms=70).collect()
    want = {}
    for *_, start, duration in waits:
        want.setdefault(sum(a <= start <= b for a, b in sessions), []).append(duration)
    assert {r.active_sessions: (r.n, r.max_ms) for r in got} == {k: (len(v), max(v)) for k, v in want.items()}

"""Nearest competitors against a comparison of all pairs, and neighbouring zones of small made-up shapes."""

import math
import random

from talentgrid.plans import competitors, geometry, supply
from talentgrid.sources.tables import GEOMETRY

AWARDS = "unitid long, cip int, completions long, latitude double, longitud double"


def distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[3:], *b[3:]))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(half))), 3)


def test_competitors_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    crowd = [(40 + rng.gauss(0, .01), -80 + rng.gauss(0, .01)) for _ in range(150)]
    odd = [(90.0, 0.0), (90.0, 170.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.9)] + [(40.0, -80.0)] * 12
    places = spread + crowd + odd
    rows = [(i, cip, i + 1, *place) for i, place in enumerate(places) for cip in (1, 2) if cip == 1 or i % 3 == 0]
    rows += [(i, 3, 1, *places[i]) for i in (0, 70, 90)] + [(5, 4, 1, *places[5])]
    rng.shuffle(rows)
    got = {(r.unitid, r.cip, r.rank): (r.competitor_id, r.distance_km, r.competitor_completions)
           for r in competitors.programme_competitors(spark.createDataFrame(rows, AWARDS)).collect()}
    want = {}
    for a in rows:
        near = sorted((distance(a, b), b[0], b[2]) for b in rows if b[1] == a[1] and b[0] != a[0])[:5]
        want |= {(a[0], a[1], i): (b, km, n) for i, (km, b, n) in enumerate(near, 1)}
    assert got.keys() == want.keys()
    # Python and Java may round a distance in the middle of two metres differently.
    assert all(got[k] == want[k] or abs(got[k][1] - want[k][1]) < .0011 for k in want)
    assert sum(got[k] != want[k] for k in want) <= 2


def test_awards_take_the_latest_year_and_a_valid_place(spark):
    nan = float("nan")
    rows = [(1, 10, 2020, 5, 40.0, -80.0), (1, 10, 2021, 2, 41.0, -80.0), (1, 10, 2021, 2, 40.5, -81.0),
            (1, 11, 2021, None, 40.5, -81.0), (2, 10, 2021, 3, nan, -80.0), (2, 10, 2021, 3, None, 7.0),
            (3, 10, 2021, 1, 95.0, 1.0), (4, 12, 2021, 1, -1.0, 180.0)]
    table = spark.createDataFrame(rows, "unitid long, cip int, year int, cmplt_tot int, latitude double, longitud double")
    got = competitors.programme_awards(table).select("unitid", "cip", "completions", "latitude", "longitud")
    assert sorted(map(tuple, got.collect())) == [(1, 10, 4, 40.5, -81.0), (4, 12, 1, -1.0, 180.0)]
    assert competitors.programme_competitors(competitors.programme_awards(table.limit(0))).collect() == []


def square(x, y, size=1.0):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size]]


def test_regions_join_zones_with_a_common_edge_only(spark):
    # Zones 1 and 2 share an edge, 3 touches 2 in a point, 4 has no label, 5 no shape.
    shapes = {1: square(0.0, 0.0), 2: square(1.0, 0.0)[::-1], 3: square(2.0, 1.0), 4: square(0.0, 1.0)}
    table = spark.createDataFrame([(k, [[[[*v, 7.0] for v in ring]]]) for k, ring in shapes.items()],
                                  f"cz20 int, geometry {GEOMETRY.simpleString()}")
    borders = geometry.bordering_zones(geometry.clean_rings(table))
    assert sorted(map(tuple, borders.collect())) == [(1, 2), (1, 4), (2, 1), (4, 1)]
    labels = spark.createDataFrame([(10, 1, "a"), (11, 1, "a"), (20, 2, "b"), (30, 3, "c"), (50, 5, "e")],
                                   "county int, cz int, cz_label string")
    comparison = spark.createDataFrame(
        [("a", 2020, 0, 10, None), ("a", 2021, 2, 4, 2.0), ("b", 2020, 5, 20, 4.0), ("e", 2020, 0, 3, None)],
        "cz_label string, year int, target_completions long, target_postings long, postings_per_completion double")
    got = supply.regional_supply_demand(comparison, borders, labels).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("a", 2020, 1, 5, 30, 6.0, None), ("a", 2021, 1, 2, 4, 2.0, 2.0), ("b", 2020, 1, 5, 30, 6.0, 4.0),
        ("e", 2020, 0, 0, 3, None, None)]

"""Jobs without reference SQL, checked by round trips and brute-force recomputation."""

import json
from collections import Counter
from pathlib import Path

from compare import assert_same_rows
from talentgrid.jobs import demand, maps
from talentgrid.jobs.context import Inputs
from talentgrid.plans import demand as demand_plans
from talentgrid.plans import geometry
from talentgrid.sinks.geojson import write_feature_collections


def test_published_demand_table_round_trips_build_demand(spark, small_root):
    published = demand.publish_demand_table(spark, small_root)
    assert published.columns == demand_plans.DEMAND_COLUMNS + ["filename"]
    rows = published.collect()
    assert all(r.filename for r in rows)
    assert_same_rows([tuple(r)[:-1] for r in rows],
                     [tuple(r) for r in Inputs(spark, small_root).demand.collect()], "publish")


def test_industry_pivot_matches_python(spark, small_root):
    inputs = Inputs(spark, small_root)
    industries = {}
    for r in inputs.table("occupation_industries").collect():
        industries.setdefault(r.soc, set()).add(r.industry)
    codes = {r.soc for r in inputs.table("occupations").collect()} - {None}
    pivot = {r.soc: r.asDict() for r in demand.industry_indicator_pivot(spark, small_root).collect()}
    assert set(pivot) == codes
    for soc in codes:
        want = {"industry_" + demand_plans.snake_name(i) for i in industries.get(soc, set()) if i}
        assert {k for k, v in pivot[soc].items() if k != "soc" and v == 1} == want


def test_outline_edges_match_python_count(spark, small_root):
    shapes = Inputs(spark, small_root).table("zone_shapes")
    rings = geometry.clean_rings(shapes).collect()
    counts = Counter()
    for r in rings:
        for a, b in zip(r.ring, r.ring[1:]):
            counts[tuple(sorted([tuple(a), tuple(b)]))] += 1
    want = sorted((a[0], a[1], b[0], b[1]) for (a, b), n in counts.items() if n == 1)
    got = sorted(tuple(r) for r in geometry.outline_edges(geometry.clean_rings(shapes)).collect())
    assert got == want


def test_zone_layer_files_are_feature_collections_per_year(spark, small_root, tmp_path):
    layer = maps.zone_layer(spark, small_root)
    rows = layer.collect()
    per_year = Counter(r.year for r in rows)
    for r in rows:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["id"] == r.feature_id and f["properties"]["YEAR"] == r.year
        assert f["geometry"]["type"] == "MultiPolygon"
    out = str(tmp_path / "layers")
    write_feature_collections(layer, out, "year", order="feature_id")
    for folder in Path(out).glob("year=*"):
        year = int(folder.name.split("=")[1])
        doc = json.loads("".join(p.read_text() for p in folder.rglob("*.txt")))
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == per_year[year]
        assert [f["id"] for f in doc["features"]] == list(range(1, per_year[year] + 1))
    assert len(list(Path(out).glob("year=*"))) == len(per_year)

"""Results do not depend on how a table or a boundary file is laid out in storage."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from talentgrid.jobs import maps, supply, zones
from talentgrid.operators.table_ops import smart_search
from talentgrid.plans import geometry
from talentgrid.plans.supply import share_bands
from talentgrid.sources.geojson import read_boundaries


@pytest.fixture(scope="module")
def split_root(small_root, tmp_path_factory):
    """The small tables, with the order-sensitive ones in several files below a path with a space."""
    root = tmp_path_factory.mktemp("split tables")
    for name in os.listdir(small_root):
        table = pq.read_table(os.path.join(small_root, name))
        if name not in ("county_zones.parquet", "cities.parquet", "completions.parquet"):
            os.symlink(os.path.join(small_root, name), root / name)
            continue
        (root / name).mkdir()
        size = -(-table.num_rows // 3)
        for part in range(3):
            pq.write_table(table.slice(part * size, size), root / name / f"part {part}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [zones.county_crosswalk, zones.label_zones, supply.institution_year_summary,
                                 supply.supply_table])
def test_first_rows_are_the_same_from_several_files(spark, small_root, split_root, job):
    one, several = (sorted(map(str, job(spark, root).collect())) for root in (small_root, split_root))
    assert one == several


def test_award_levels_scan_only_the_columns_they_need(spark, small_root):
    plan = supply.award_level_frequency(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "completions.parquet" in line]
    assert scans and all("ciptitle" not in line and "webaddr" not in line for line in scans)


def test_geojson_with_any_spacing(spark, tmp_path):
    square = [[0, 0], [1, 0], [1, 1], [0, 0]]
    features = [{"type": "Feature", "properties": {"cz20": i}, "geometry": {"type": "Polygon", "coordinates": [square]}}
                for i in (1, 2)]
    (tmp_path / "a.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=2))
    assert sorted(r.cz20 for r in read_boundaries(spark, str(tmp_path)).collect()) == [1, 2]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "b.geojson").write_text('{"type": "FeatureCollection", "features": [\n'
                                     + ",\n".join(map(json.dumps, features)) + "\n]}")
    assert sorted(r.cz20 for r in read_boundaries(spark, str(lines), one_feature_per_line=True).collect()) == [1, 2]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "c.geojson").write_text("{}")
    with pytest.raises(ValueError):
        read_boundaries(spark, str(tmp_path / "none"))


def test_empty_and_degenerate_rings(spark):
    shape = "cz20 int, geometry array<array<array<array<double>>>>"
    shapes = spark.createDataFrame([(1, [[[]]]), (2, [[[[0.0, 0.0], [1.0, 1.0]]]]),
                                    (3, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]]])], shape)
    got = {r.cz20: r.geometry for r in geometry.zone_geometry(shapes).collect()}
    assert got[1] == got[2] == [] and len(got[3][0][0]) == 4


def test_regular_expressions_keep_their_case(spark):
    df = spark.createDataFrame([("abc",), ("123",), (None,)], "t string")
    assert [r.t for r in smart_search(df, r"^\D+$", ["t"], regex=True).collect()] == ["abc"]
    assert [r.t for r in smart_search(df, "ABC", ["t"], regex=True).collect()] == ["abc"]


def test_share_bands(spark):
    points = spark.createDataFrame([(2020, 1, 1, 0.0, 0.0, s) for s in (0.0, 0.25, 0.6, 0.75, None)],
                                   "year int, unitid long, county int, lon double, lat double, inst_perc_green_tot double")
    got = [(r.share_band, r.band_label) for r in share_bands(points).collect()]
    assert got == [(0, "Low < 25%"), (1, "25% – 50%"), (2, "50% – 75%"), (3, "≥ 75%"), (None, None)]


def test_every_point_has_a_band(spark, small_root):
    assert maps.institution_share_bands(spark, small_root).count() == maps.institution_layer(spark, small_root).count()

"""Sources and sinks: round trips, lenient typed ingest, failure reports, partition pruning."""

import json
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from talentgrid.sinks.geojson import feature_json, write_feature_collections
from talentgrid.sinks.writers import publish_table, read_partition, write_csv, write_partitioned
from talentgrid.sources.geojson import read_boundaries
from talentgrid.sources.session_logs import read_session_logs


def fresh() -> str:
    return tempfile.mkdtemp(prefix="talentgrid-test-")


def test_csv_round_trip_keeps_spaces_and_na(spark):
    df = spark.createDataFrame([(" 27-1", None, 1.5), ("a,b \"q\"", "x", None)], "s string, t string, d double")
    back = write_csv(df, f"{fresh()}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_partitioned_keys_survive_long_and_odd_values(spark):
    long_label = "Counties: " + ", ".join(f"Name{i} Co., SC" for i in range(40))
    keys = ["A, TN & B/C: x", long_label, "", None, "50% 'q'"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "cz_label string, n int")
    path = f"{fresh()}/ds"
    back = write_partitioned(df, path, "cz_label")
    got = {r.n: r.cz_label for r in back.collect()}
    assert got == dict(enumerate(keys))
    one = read_partition(spark, path, df.schema, "cz_label", long_label)
    assert [r.n for r in one.collect()] == [1]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_key" in plan


def test_publish_table_clusters_and_analyzes(spark):
    df = spark.range(100).select(F.col("id").cast("int").alias("year"), (F.col("id") % 7).alias("k"))
    name = "t_publish_test"
    out = publish_table(df, name, f"{fresh()}/tbl", ["k", "year"])
    assert out.count() == 100
    stats = spark.sql(f"DESCRIBE EXTENDED {name}").filter(F.col("col_name") == "Statistics").first()
    assert stats is not None and "rows" in stats.data_type


def test_geojson_round_trip_and_polygon_depth(spark):
    geom = [[[[0.0, 0.0, 5.0], [1.0, 0.0], [1.0, 1.0]]], [[[3.0, 3.0], [4.0, 3.0], [4.0, 4.0], [3.0, 3.0]]]]
    shapes = spark.createDataFrame([(1, geom), (2, [[[[9.0, 9.0], [9.5, 9.0], [9.0, 9.5]]]])],
                                   "cz20 int, geometry array<array<array<array<double>>>>")
    path = f"{fresh()}/gj"
    feats = shapes.select(F.lit(1).alias("c"), "cz20",
                          feature_json("MultiPolygon", F.col("geometry"), ["cz20"]).alias("feature"))
    write_feature_collections(feats, path, "c", order="cz20")
    doc = json.loads("".join(p.read_text() for p in Path(path).rglob("*.txt")))
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == 2
    back = sorted(map(tuple, read_boundaries(spark, path).collect()))
    assert back == sorted(map(tuple, shapes.collect()))
    poly = Path(fresh()) / "poly.json"
    poly.write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"cz20": 5},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]}))
    one = read_boundaries(spark, str(poly), one_feature_per_line=False).first()
    assert one.cz20 == 5 and one.geometry == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]


def test_session_logs_skip_comment_lines(spark):
    root = Path(fresh())
    # Made-up session logs in the load generator's file layout.
    for sid in (1, 2):
        (root / f"{sid}_0_0.csv").write_text(
            "# made-up load test log\n# second comment\n"
            "session_id,worker_id,iteration,event,timestamp,input_line_number,comment\n"
            f"{sid},0,0,REQ_HOME_START,10,4,\n{sid},0,0,REQ_HOME_END,20,4,\"HTTP 502, retrying\"\n")
    df = read_session_logs(spark, str(root))
    got = sorted(tuple(r) for r in df.collect())
    comments = {(r[0], r[3]): r[6] for r in got}
    assert len(got) == 4 and comments[(1, "REQ_HOME_START")] is None
    assert comments[(2, "REQ_HOME_END")] == "HTTP 502, retrying"


def test_csv_input_reads_na_and_empty_as_missing(spark):
    from talentgrid.sources.csv import read_csv_table

    path = Path(fresh()) / "cities.csv"
    path.write_text('city,state_name,county_fips,population\n"Oak, North",Tennessee,47001,100\n'
                    "Elm,NA,,NA\nAsh,,1001,\n")
    got = sorted(tuple(r) for r in read_csv_table(spark, str(path), "cities").collect())
    assert got == [("Ash", None, "1001", None), ("Elm", None, None, None), ("Oak, North", "Tennessee", "47001", 100)]


def test_years_with_many_features_get_several_collections(spark):
    points = spark.range(50).select((F.col("id") % 3).alias("year"), F.col("id").alias("n"))
    features = points.select("year", feature_json("Point", F.array(F.lit(1.5), F.lit(2.5)), ["n"]).alias("feature"))
    path = Path(write_feature_collections(features, f"{fresh()}/points", "year", most=6))
    found = []
    for folder in path.glob("year=*/part=*"):
        collection = json.loads("".join(f.read_text() for f in folder.glob("*.txt")))
        assert collection["type"] == "FeatureCollection" and len(list(folder.glob("*.txt"))) == 1
        found += [(int(folder.parent.name[5:]), f["properties"]["n"]) for f in collection["features"]]
    assert sorted(found) == sorted((i % 3, i) for i in range(50)) and len(list(path.glob("year=*/part=*"))) > 3


def test_one_long_line_of_features_is_read_by_several_tasks(spark):
    def feature(i):
        square = [[[i, 0.5], [i + 1.0, 0.5], [i + 1.0, 2], [i, 0.5]]]
        return {"type": "Feature", "properties": {"cz20": i, "name": f"A {{Feature}} é {i}"}, "id": i,
                "geometry": {"type": "Polygon", "coordinates": square}}

    folder = Path(fresh())
    (folder / "one.json").write_text(json.dumps({"type": "FeatureCollection", "features": [feature(i) for i in range(3000)]}))
    (folder / "two.json").write_text(json.dumps({"type": "FeatureCollection", "features": [feature(3000)]}, indent=2))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        cut = read_boundaries(spark, str(folder), type_first=True)
        assert cut.rdd.getNumPartitions() > 4
        got = {r.cz20: r.geometry for r in cut.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == 3001 and got == {r.cz20: r.geometry for r in read_boundaries(spark, str(folder)).collect()}
    last = folder / "type_last"
    last.mkdir()
    (last / "a.json").write_text('{"features":[{"properties":{"cz20":1},"geometry":null,"type":"Feature"}],"type":"FeatureCollection"}')
    with pytest.raises(Exception, match="does not begin with its type"):
        read_boundaries(spark, str(last), type_first=True).collect()

"""Data sets at fixed places: replaced as a whole or in part, never half."""

import pytest
from pyspark.sql import functions as F

from talentgrid.jobs import demand
from talentgrid.jobs.context import Inputs
from talentgrid.sinks.versions import (current_version, new_folder, publish, publish_csv, publish_parquet, read_published,
                                       replace_parts, superseded_folders)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_second_publication_replaces_the_first(spark, tmp_path):
    place = str(tmp_path / "place")
    with pytest.raises(FileNotFoundError):
        read_published(spark, place)
    publish_parquet(spark.range(5).withColumn("text", F.lit("NA")), place)
    old = read_published(spark, place)
    assert superseded_folders(spark, place).isEmpty()
    publish_csv(spark.createDataFrame([(1, None), (2, "")], "id int, text string"), place)
    assert rows(read_published(spark, place)) == [(1, None), (2, "")] or rows(read_published(spark, place).na.fill("")) == [(1, ""), (2, "")]
    # Whoever still reads the old version can go on.
    assert old.count() == 5 and superseded_folders(spark, place).count() == 1
    assert current_version(spark, place).number == 2


def test_a_run_that_fails_leaves_the_old_data(spark, tmp_path):
    place = str(tmp_path / "place")
    publish_parquet(spark.range(3), place)

    def half(df, folder):
        df.write.parquet(folder)
        raise OSError("made-up failure before the switch")

    with pytest.raises(OSError):
        publish(spark.range(9), place, half)
    spark.range(9).write.parquet(new_folder(place))
    assert rows(read_published(spark, place)) == [(0,), (1,), (2,)]


def test_replaced_parts_leave_the_others_alone(spark, tmp_path):
    place, schema = str(tmp_path / "place"), "year int, n int"
    replace_parts(spark.createDataFrame([(2020, 1), (2021, 2), (2021, 3), (None, 4)], schema), place, "year", [2020, 2021, None])
    before = current_version(spark, place).parts
    replace_parts(spark.createDataFrame([(2021, 9)], schema), place, "year", [2021, None])
    assert rows(read_published(spark, place)) == [(2020, 1), (2021, 9)]
    assert current_version(spark, place).parts["2020"] == before["2020"]
    # A delivered year without usable rows is left empty.
    assert rows(replace_parts(spark.createDataFrame([], schema), place, "year", [2021])) == [(2020, 1)]
    with pytest.raises(ValueError):
        replace_parts(spark.createDataFrame([(2019, 0)], schema), place, "year", [2021])
    assert rows(read_published(spark, place)) == [(2020, 1)]


def test_lookups_read_what_an_earlier_run_published(spark, small_root, monkeypatch):
    want = rows(demand.zone_trend_for_label(spark, small_root))
    monkeypatch.setattr("talentgrid.jobs.context.replace", None)
    assert want and rows(demand.zone_trend_for_label(spark, small_root)) == want


def test_delivery_replaces_its_years(spark, small_root, tmp_path):
    inputs, place = Inputs(spark, small_root), str(tmp_path / "demand")
    postings = inputs.table("postings")
    demand.apply_delivery(inputs, postings.filter("year < 2025 OR county % 2 = 0"), place)
    latest = postings.filter("year = 2025")
    for _ in range(2):
        assert rows(demand.apply_delivery(inputs, latest, place).fillna(0).fillna("")) == rows(inputs.demand.fillna(0).fillna(""))
    unusable = latest.limit(3).withColumn("county_name", F.lit(None).cast("string"))
    assert demand.apply_delivery(inputs, unusable, place).agg(F.max("year")).first()[0] == 2024

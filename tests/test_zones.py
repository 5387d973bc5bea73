"""Zone crosswalk and label rules on small hand-built tables."""

from talentgrid.plans import population, zones

ZONES = "geoid string, cz20 int, ord long"
CITIES = "city string, state_name string, county_fips string, population long, ord long"
STATES = "state_code string, state string, state_name string"
NAMES = "geoid string, name string, statefp string"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_crosswalk_drops_alaska_and_casts(spark):
    cz = spark.createDataFrame([("02013", 1, 0), ("20001", 2, 1), ("01001", 3, 2), ("x1", 4, 3)], ZONES)
    assert rows(zones.county_crosswalk(cz), "county", "cz") == [(1001, 3), (20001, 2)]
    assert rows(zones.county_crosswalk_plain(cz), "county", "cz") == [(1001, 3), (20001, 2)]


def test_connecticut_codes_follow_earliest_row(spark):
    cz = spark.createDataFrame([("09003", 8, 5), ("09001", 7, 1), ("01001", 3, 0)], ZONES)
    out = dict(rows(zones.county_crosswalk(cz), "county", "cz"))
    assert out.pop(1001) == 3
    assert sorted(out) == zones.CONNECTICUT_CODES and set(out.values()) == {7}
    plain = dict(rows(zones.county_crosswalk_plain(cz), "county", "cz"))
    assert plain == {1001: 3, 9001: 7, 9003: 8}


def test_no_connecticut_rows_adds_nothing(spark):
    cz = spark.createDataFrame([("01001", 3, 0)], ZONES)
    assert rows(zones.county_crosswalk(cz), "county", "cz") == [(1001, 3)]


def _city_labels(spark, cities, crosswalk=((47001, 1),), **kw):
    cw = spark.createDataFrame(list(crosswalk), "county int, cz int")
    states = spark.createDataFrame([("47", "TN", "Tennessee")] * 3, STATES)
    df = spark.createDataFrame(cities, CITIES)
    return dict(rows(zones.zone_city_labels(df, states, cw, **kw), "cz", "city_label"))


def test_dominant_city_alone(spark):
    assert _city_labels(spark, [("A", "Tennessee", "47001", 200, 0), ("B", "Tennessee", "47001", 100, 1)]) == {
        1: "A, TN"}


def test_near_equal_cities_joined_largest_first(spark):
    got = _city_labels(spark, [("C", "Tennessee", "47001", 79, 0), ("A", "Tennessee", "47001", 100, 1),
                               ("B", "Tennessee", "47001", 80, 2)])
    assert got == {1: "A, TN & B, TN"}


def test_share_parameter_isolates_dominance(spark):
    got = _city_labels(spark, [("A", "Tennessee", "47001", 200, 0), ("B", "Tennessee", "47001", 100, 1)],
                       share=(2, 5))
    assert got == {1: "A, TN"}


def test_unknown_state_bare_name_unpadded_fips_repeats_and_null_population(spark):
    got = _city_labels(spark, [("A", "Westmark Territory", "1001", 50, 0),
                               ("A", "Westmark Territory", "1001", 50, 1),
                               ("Z", None, "01001", None, 2)], crosswalk=((1001, 4),))
    assert got == {4: "A"}


def test_tied_population_keeps_stored_order(spark):
    got = _city_labels(spark, [("B", "Tennessee", "47001", 100, 0), ("A", "Tennessee", "47001", 100, 1)])
    assert got == {1: "B, TN & A, TN"}


def _county_labels(spark, names, crosswalk, map_variant=False):
    cw = spark.createDataFrame(crosswalk, "county int, cz int")
    states = spark.createDataFrame([("47", "TN", "Tennessee"), ("09", "CT", "Connecticut")], STATES)
    display = zones.county_display_names(spark.createDataFrame(names, NAMES), states,
                                         fallback_codes=None if map_variant else zones.CONNECTICUT_CODES)
    return dict(rows(zones.zone_county_labels(cw, display, count_missing=map_variant), "cz", "county_label"))


def test_county_list_sorted_and_suffix_stripped(spark):
    names = [("47001", "Oak County", "47"), ("47003", "Elm County", "47")]
    got = _county_labels(spark, names, [(47001, 1), (47003, 1)])
    assert got == {1: "Counties: Elm Co., TN, Oak Co., TN"}


def test_unnamed_county_counts_only_in_map_variant(spark):
    names = [("47001", "Elm County", "47"), ("47003", None, "47")]
    cw = [(47001, 1), (47003, 1)]
    assert _county_labels(spark, names, cw) == {1: "County: Elm Co., TN"}
    assert _county_labels(spark, names, cw, map_variant=True) == {1: "Counties: Elm Co., TN"}


def test_only_last_county_suffix_removed_and_other_suffixes_kept(spark):
    names = [("47001", "County County", "47"), ("47003", "Ash Parish", "47"), ("47005", "Fir County ", None)]
    got = _county_labels(spark, names, [(47001, 1), (47003, 2), (47005, 3)])
    assert got == {1: "County: County Co., TN", 2: "County: Ash Parish Co., TN", 3: "County: Fir County "}


def test_connecticut_region_fallback(spark):
    got = _county_labels(spark, [("09001", "Kel County", "09")], [(9001, 5), (9110, 5)])
    assert got == {5: "Counties: Kel Co., CT, Region 9110, CT"}


def test_label_fallbacks_and_shared_labels_get_zone_suffix(spark):
    cw = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "county int, cz int")
    city = spark.createDataFrame([(1, "A, TN"), (2, "A, TN")], "cz int, city_label string")
    county = spark.createDataFrame([], "cz int, county_label string")
    got = rows(zones.label_zones(cw, city, county), "county", "cz", "cz_label")
    assert got == [(1, 1, "A, TN (CZ 1)"), (2, 2, "A, TN (CZ 2)"), (3, 9, "CZ 9")]
    base = zones.zone_base_labels(cw, city, county)
    assert rows(zones.zone_label_collisions(base), "cz", "n_zones") == [(1, 2), (2, 2)]


def test_population_largest_estimate_and_zone_sums(spark):
    pop = spark.createDataFrame([("01001", 2020, 10, 1.0), ("01001", 2020, 12, 1.0), ("01003", 2020, None, None),
                                 ("01003", 2024, 5, None)], "geoid string, year int, estimate long, moe double")
    clean = population.county_population_clean(pop)
    assert rows(clean, "county", "year", "population") == [(1001, 2020, 12), (1003, 2020, None), (1003, 2024, 5)]
    cw = spark.createDataFrame([(1001, 7), (1003, 7)], "county int, cz int")
    assert rows(population.zone_population(clean, cw), "cz", "year", "pop") == [(7, 2020, 12)]


def test_label_resolution_prefers_population_then_smaller_zone(spark):
    zp = spark.createDataFrame([(1, 2020, 10), (2, 2020, 10), (3, 2020, 5), (3, 2021, 50)],
                               "cz int, year int, pop long")
    labels = spark.createDataFrame([(11, 1, "X"), (12, 2, "X"), (13, 3, "Y")], "county int, cz int, cz_label string")
    assert rows(population.zone_label_resolution(zp, labels), "cz_label", "cz") == [("X", 1), ("Y", 3)]


def test_label_collision_check_fails_job(spark):
    import pytest

    from talentgrid.operators.checks import require_single_value

    df = spark.createDataFrame([("A", 1), ("A", 2)], "cz_label string, cz int")
    with pytest.raises(Exception):
        require_single_value(df, "cz_label", "cz", "cz_label", "labels").collect()

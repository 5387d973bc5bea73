"""Demand and supply rollups on small hand-built tables."""

from pyspark.sql import functions as F

from talentgrid.functions.expressions import soc_major_group, trim_unicode
from talentgrid.plans import demand, geometry, supply

POSTINGS = "county int, county_name string, year int, soc_code string, job_posting_count long"
OCC = "soc string, soc2018title string, entryedlevel string"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_unknown_counties_dropped_case_sensitively(spark):
    p = spark.createDataFrame([(1, "Unknown, TN", 2020, "a", 1), (1, "unknown", 2020, "a", 2),
                               (1, None, 2020, "a", 4), (1, "County Unknown", 2020, "a", 8)], POSTINGS)
    assert rows(demand.known_county_postings(p), "job_posting_count") == [(2,)]


def test_build_demand_means_nulls_and_repeated_codes(spark):
    p = spark.createDataFrame([
        (1, "A, TN", 2020, "11-1111", 5), (1, "A, TN", 2020, "11-1111", None), (2, "B, TN", 2020, "11-1111", 15),
        (1, "A, TN", 2020, None, 3), (3, "C, TN", 2020, "11-1111", 7), (1, "A, TN", 2020, " 11-1111", 1),
    ], POSTINGS)
    labels = spark.createDataFrame([(1, 9, "Z"), (2, 9, "Z")], "county int, cz int, cz_label string")
    pop = spark.createDataFrame([(1, 2020, 1000), (2, 2020, None)], "county int, year int, population long")
    occ = spark.createDataFrame([("11-1111", "T2", None), ("11-1111", "T1", "Bachelor's"),
                                 ("11-1111", None, None)], OCC)
    got = rows(demand.build_demand(p, labels, occ, pop), *demand.DEMAND_COLUMNS)
    assert got == sorted([
        ("Z", 2020, "11-1111", 1000.0, 20, "T1", "Bachelor's", 1),
        ("Z", 2020, None, 1000.0, 3, None, None, 0),
        ("Z", 2020, " 11-1111", 1000.0, 1, None, None, 0),
    ], key=repr)


def test_three_rates_from_two_counties(spark):
    # Two counties of 1,000 and 3,000 people, each with 5 target and 15 other postings.
    d = spark.createDataFrame([("Z", 2020, "t", 1000.0, 5, "T", "E", 1), ("Z", 2020, "o", 1000.0, 15, None, None, 0),
                               ("Z", 2020, "t2", 3000.0, 5, "T", "E", 1), ("Z", 2020, "o2", 3000.0, 15, None, None, 0)],
                              "cz_label string, year int, soc string, mean_population double, "
                              "total_job_postings long, soc_title string, ed_req string, target int")
    res = spark.createDataFrame([("Z", 7)], "cz_label string, cz int")
    zp = spark.createDataFrame([(7, 2020, 4000)], "cz int, year int, pop long")
    m = demand.zone_year_metrics(d, res, zp).first()
    assert (m.pct_green, m.per1000) == (25.0, 10.0)
    t = demand.demand_table(d).first()
    assert t.posts_per_1000 == 20.0 and t.target_pct_posts == 0.25
    z = demand.zone_trend(d).first()
    assert z.target_per_1000 == 5.0


def test_rates_without_population_are_null(spark):
    d = spark.createDataFrame([("Z", 2024, "t", None, 5, "T", "E", 1)],
                              "cz_label string, year int, soc string, mean_population double, "
                              "total_job_postings long, soc_title string, ed_req string, target int")
    t = demand.demand_table(d).first()
    assert (t.posts_total, t.cz_pop_year, t.posts_per_1000) == (5, None, None)


def test_soc_major_group(spark):
    df = spark.createDataFrame([("47-2111",), ("47-2111.00",), ("1234",), ("55-1011",)], "s string")
    assert [r[0] for r in df.select(soc_major_group("s")).collect()] == ["47", "47", "00", "55"]


def test_top_occupations_cut_keeps_rows(spark):
    # Seven occupations with distinct totals and three education rows each.
    data = [("Z", 2020, f"s{o}", None, (o + 1) * 10 + e, f"T{o}", f"E{e}", 1) for o in range(7) for e in range(3)]
    d = spark.createDataFrame(data, "cz_label string, year int, soc string, mean_population double, "
                              "total_job_postings long, soc_title string, ed_req string, target int")
    top = demand.top_occupations(d).collect()
    assert len(top) == 20
    assert sum(1 for r in top if r.soc_title == "T0") == 2
    assert [r["rank"] for r in sorted(top, key=lambda r: r["rank"])] == list(range(1, 21))


def test_canonical_name_latest_year_ties_to_first_name(spark):
    c = spark.createDataFrame([(1, "Old", 2020)] * 5 + [(1, "Beta", 2021)] * 2 + [(1, "Alpha", 2021)] * 2,
                              "unitid long, instnm string, year int")
    assert rows(supply.canonical_institution_names(c), "unitid", "instnm") == [(1, "Alpha")]
    assert rows(supply.name_conflicts(c), "unitid", "n_names") == [(1, 3)]


COMPLETIONS = ("unitid long, instnm string, year int, state string, countycd int, target_ind short, "
               "target_relevant short, tribal short, rural short, cip int, ciptitle string, awlevel short, "
               "cmplt_tot int, eftotlt1 int, eftotlt21 int, webaddr string, latitude double, longitud double, "
               "ord long")


def _completions(spark, rows_):
    return spark.createDataFrame(rows_, COMPLETIONS)


def test_all_null_completions_give_zero_totals_and_shares(spark):
    c = _completions(spark, [
        (1, "U", 2020, "TN", 47001, 1, 1, 0, 1, 1, " \tTitle ", 1, None, None, 9, None, None, 5.0, 0),
        (1, "U", 2020, "TN", -2, 1, 0, 1, 0, 2, "X", 2, None, 40, 9, None, 35.0, 6.0, 1),
        (1, "U", 2020, "TN", None, 1, 0, None, 2, 3, "X", None, None, 50, 9, None, 36.0, None, 2),
    ])
    names = supply.canonical_institution_names(c)
    labels = spark.createDataFrame([(47001, 1, "Z")], "county int, cz int, cz_label string")
    year = supply.institution_year_summary(c, names, labels).first()
    assert (year.inst_cmplt_tot, year.inst_target_cmplt_tot, year.inst_pct_target_tot) == (0, 0, None)
    assert (year.cz_label, year.latitude, year.longitud) == ("Z", 35.0, 5.0)
    loc = supply.institution_location_summary(c, names, labels).collect()
    assert [(r.county, r.inst_pct_target_tot, r.cz_label) for r in loc] == [(47001, 0.0, "Z")]
    rows_ = supply.build_supply(c, names, labels, keep=("ord", "countycd"))
    assert rows_.count() == 3
    assert rows(rows_, "ciptitle") == [("Title",), ("X",), ("X",)]
    table = supply.supply_table(rows_, labels).first()
    assert (table.tot_completions, table.pct_target_completions, table.first_students_enrolled,
            table.rural, table.tribal, table.cz_label) == (0, None, None, "Rural", "Non-tribal", "Z")


def test_flag_recoding_keeps_null(spark):
    from talentgrid.functions.expressions import flag_label

    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "r short")
    assert [r[0] for r in df.select(flag_label("r", "Rural", "Non-rural")).collect()] == [
        "Rural", "Non-rural", "Non-rural", None]


def test_national_average_is_ratio_of_means(spark):
    s = spark.createDataFrame([("A", 2020, 10, 1), ("B", 2020, 90, 45)],
                              "instnm string, year int, total_completions int, target_completions int")
    r = supply.supply_national_average(s).first()
    assert (r.mean_target_completions, round(r.pct_target_completions, 12)) == (23.0, 0.46)


def test_programme_mix_labels_shares_and_ranks(spark):
    s = spark.createDataFrame([
        ("A", 2020, "T1", 1, 3), ("A", 2020, "T1", 20, 1), ("A", 2020, "T2", None, 1), ("A", 2020, "T3", 1, 0),
    ], "instnm string, year int, ciptitle string, award_level short, target_completions int")
    labels = spark.createDataFrame([("awlevel", 1, "One")], "variable string, code int, label string")
    got = rows(supply.programme_mix(s, labels), "ciptitle", "award_level", "award_label", "share", "title_rank")
    assert got == sorted([("T1", 1, "One", 0.75, 2), ("T1", 20, "20", 0.25, 2), ("T2", None, "Missing", 1.0, 1)],
                         key=repr)


def test_trim_unicode_whitespace(spark):
    df = spark.createDataFrame([("\t a b  ",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_unicode("s")).collect()] == ["a b", None]


def test_map_classes_and_symbol_sizes(spark):
    df = spark.createDataFrame([(19.9,), (20.0,), (35.0,), (None,)], "v double")
    got = df.select(geometry.class_of(F.col("v"), [20, 25, 30, 35]).alias("c")).collect()
    assert [r.c for r in got] == [0, 1, 4, None]
    assert geometry.class_labels([1000, 5000, 20000, 50000]) == [
        "< 1000", "1000 – 5000", "5000 – 20000", "20000 – 50000", "≥ 50000"]
    pts = spark.createDataFrame([(0.0,), (0.5,), (1.2,), (None,)], "inst_pct_target_tot double")
    pts = pts.select(F.lit(2020).alias("year"), F.lit(1).cast("long").alias("unitid"), F.lit(1).alias("county"),
                     F.lit("U").alias("instnm"), F.lit("Z").alias("cz_label"), F.lit(1.0).alias("latitude"),
                     F.lit(2.0).alias("longitud"), F.lit(10).cast("long").alias("inst_cmplt_tot"),
                     F.lit(5).cast("long").alias("inst_target_cmplt_tot"), "inst_pct_target_tot")
    sizes = [r.symbol_size for r in supply.institution_points(pts).collect()]
    assert sizes == [2.0, 6.0, 10.0, None]


def test_popup_text(spark):
    pts = spark.createDataFrame([(2020, 1, 1, 0.0, 0.0, 12345, 0, 0.375), (2020, 2, 1, 0.0, 0.0, 0, 0, None)],
                                "year int, unitid long, county int, lon double, lat double, inst_cmplt_tot long, "
                                "inst_green_cmplt_tot long, inst_perc_green_tot double")
    got = rows(supply.popup_fields(pts), "unitid", "completions_text", "target_text", "share_text")
    assert got == [(1, "12,345", "0", "37.5%"), (2, "0", "0", None)]


def test_comparison_side_without_rows_counts_zero(spark):
    s = spark.createDataFrame([("Z", 2011, 70, 18), ("Y", 2011, 5, 0)],
                              "cz_label string, year int, total_completions int, target_completions int")
    d = spark.createDataFrame([("Y", 2011, 9, 1), ("X", 2012, 4, 1)],
                              "cz_label string, year int, total_job_postings long, target int")
    got = rows(supply.zone_supply_demand_comparison(s, d), "cz_label", "year", "total_completions",
               "target_completions", "total_postings", "target_postings", "postings_per_completion")
    assert got == sorted([("Z", 2011, 70, 18, 0, 0, 0.0), ("Y", 2011, 5, 0, 9, 9, None),
                          ("X", 2012, 0, 0, 4, 4, None)], key=repr)

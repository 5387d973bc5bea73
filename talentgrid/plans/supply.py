"""Education supply: completions with canonical institution names and zone labels.

Institutions change names over time and a few rows carry variants, so every
row takes the commonest name of its institution's latest year. Names are
decided in two aggregations (per id-year-name, then per id), each partially
combined on the map side, so an institution with a large share of rows is
reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import (
    first_by_order,
    first_non_null_by_order,
    flag_label,
    ratio_if_positive,
    sum0,
    trim_unicode,
)

SUPPLY_COLUMNS = [
    "instnm", "unitid", "target_ind", "year", "state", "tribal", "rural", "cip", "ciptitle",
    "award_level", "total_completions", "target_completions", "total_students_enrolled",
    "total_ft_students_enrolled", "webaddr", "latitude", "longitud", "cz_label",
]


def name_conflicts(df: DataFrame, id_col: str = "unitid", name_col: str = "instnm") -> DataFrame:
    """Ids carrying two or more distinct names: (id, n_names), worst first."""
    return (
        df.select(id_col, name_col).distinct()
        .groupBy(id_col).agg(F.count(F.lit(1)).alias("n_names"))
        .filter(F.col("n_names") > 1)
        .orderBy(F.desc("n_names"), id_col)
    )


def canonical_institution_names(completions: DataFrame, id_col: str = "unitid",
                                name_col: str = "instnm", year_col: str = "year") -> DataFrame:
    """One name per id: the name on most rows in the id's latest year.

    Ties go to the name first in binary order. Result: (id, name).
    """
    counts = completions.groupBy(id_col, year_col, name_col).agg(F.count(F.lit(1)).alias("n"))
    # Smallest key wins: latest year, then most rows, then the smallest name.
    key = F.struct((-F.col(year_col)).alias("y"), (-F.col("n")).alias("n"), F.col(name_col).alias("s"))
    return counts.groupBy(id_col).agg(F.min(key)["s"].alias(name_col))


def build_supply(completions: DataFrame, canonical: DataFrame, labels: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every completions row with canonical name, target completions, trimmed title and label.

    Row count is unchanged. ``keep`` names extra input columns to carry along
    (such as ``ord`` for order-sensitive rollups).
    """
    names = canonical.select("unitid", F.col("instnm").alias("_canonical"))
    zone_labels = labels.select(F.col("county").alias("countycd"), "cz_label")
    joined = (
        completions.join(names, "unitid", "left")
        .join(zone_labels, "countycd", "left")
    )
    out = [
        F.col("_canonical").alias("instnm"), "unitid", "target_ind", "year", "state", "tribal",
        "rural", "cip", trim_unicode("ciptitle").alias("ciptitle"),
        F.col("awlevel").alias("award_level"), F.col("cmplt_tot").alias("total_completions"),
        (F.col("cmplt_tot") * F.col("target_relevant")).cast("int").alias("target_completions"),
        F.col("eftotlt1").alias("total_students_enrolled"),
        F.col("eftotlt21").alias("total_ft_students_enrolled"),
        "webaddr", "latitude", "longitud", "cz_label",
    ]
    return joined.select(*out, *keep)


def _with_canonical_and_label(completions: DataFrame, canonical: DataFrame, labels: DataFrame) -> DataFrame:
    names = canonical.select("unitid", F.col("instnm").alias("_canonical"))
    zone_labels = labels.select(F.col("county").alias("countycd"), "cz_label")
    return (completions.join(names, "unitid", "left")
            .drop("instnm").withColumnRenamed("_canonical", "instnm")
            .join(zone_labels, "countycd", "left"))


def institution_year_summary(completions: DataFrame, canonical: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (year, unitid, canonical name): first non-null label and coordinates, totals, share.

    ``completions`` must carry ``ord``. The label is chosen through the
    county code (a number) and attached after aggregation, which keeps the
    aggregation hash-based.
    """
    rows = _with_canonical_and_label(completions, canonical, labels)
    target = F.col("cmplt_tot") * F.col("target_relevant")
    agg = rows.groupBy("year", "unitid", "instnm").agg(
        F.min_by("countycd", F.when(F.col("cz_label").isNotNull(), F.col("ord"))).alias("_county"),
        first_non_null_by_order("latitude", "ord").alias("latitude"),
        first_non_null_by_order("longitud", "ord").alias("longitud"),
        sum0("cmplt_tot").alias("inst_cmplt_tot"),
        sum0(target).alias("inst_target_cmplt_tot"),
    )
    zone_labels = labels.select(F.col("county").alias("_county"), "cz_label")
    return agg.join(zone_labels, "_county", "left").select(
        "year", "unitid", "instnm", "cz_label", "latitude", "longitud", "inst_cmplt_tot",
        "inst_target_cmplt_tot",
        ratio_if_positive("inst_target_cmplt_tot", "inst_cmplt_tot").alias("inst_pct_target_tot"))


def institution_location_summary(completions: DataFrame, canonical: DataFrame, labels: DataFrame,
                                 sentinel_county: int = -2) -> DataFrame:
    """Per (year, unitid, name, county, latitude, longitude): totals, share (0 if no total), label.

    Rows with the sentinel or a NULL county code are dropped first.
    """
    names = canonical.select("unitid", F.col("instnm").alias("_canonical"))
    rows = (completions.filter(F.col("countycd") != sentinel_county)
            .join(names, "unitid", "left"))
    target = F.col("cmplt_tot") * F.col("target_relevant")
    agg = rows.groupBy("year", "unitid", F.col("_canonical").alias("instnm"),
                       F.col("countycd").alias("county"), "latitude", "longitud").agg(
        sum0("cmplt_tot").alias("inst_cmplt_tot"),
        sum0(target).alias("inst_target_cmplt_tot"),
    )
    zone_labels = labels.select("county", "cz_label")
    return agg.join(zone_labels, "county", "left").select(
        "year", "unitid", "instnm", "county", "latitude", "longitud", "inst_cmplt_tot",
        "inst_target_cmplt_tot",
        ratio_if_positive("inst_target_cmplt_tot", "inst_cmplt_tot", default=F.lit(0.0))
        .alias("inst_pct_target_tot"),
        "cz_label")


def unmatched_institutions(location_summary: DataFrame) -> DataFrame:
    """Institution rows whose county has no zone label, by name then year."""
    return (location_summary.filter(F.col("cz_label").isNull())
            .select("instnm", "year", "unitid", "county", "latitude", "longitud", "inst_cmplt_tot")
            .orderBy(F.asc_nulls_last("instnm"), F.asc_nulls_last("year")))


def supply_national_average(supply: DataFrame) -> DataFrame:
    """Yearly mean target completions per name and the ratio of mean target to mean total."""
    per_name = supply.groupBy("instnm", "year").agg(
        sum0("total_completions").alias("tot"), sum0("target_completions").alias("tot_target"))
    return (
        per_name.groupBy("year")
        .agg(F.avg("tot_target").alias("mean_target_completions"), F.avg("tot").alias("_mean_tot"))
        .select("year", "mean_target_completions",
                ratio_if_positive("mean_target_completions", "_mean_tot").alias("pct_target_completions"))
    )


def supply_table(supply_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (instnm, year): totals, values of the earliest stored row, recoded flags, share.

    ``supply_rows`` are build_supply rows with ``ord`` and ``countycd``; the
    earliest row's label is found through its county code.
    """
    agg = supply_rows.groupBy("instnm", "year").agg(
        sum0("total_completions").alias("tot_completions"),
        sum0("target_completions").alias("tot_target_completions"),
        first_by_order("total_students_enrolled", "ord").alias("first_students_enrolled"),
        first_by_order("rural", "ord").alias("_rural"),
        first_by_order("tribal", "ord").alias("_tribal"),
        first_by_order("countycd", "ord").alias("_county"),
    )
    zone_labels = labels.select(F.col("county").alias("_county"), "cz_label")
    return agg.join(zone_labels, "_county", "left").select(
        "instnm", "year", "tot_completions", "tot_target_completions", "first_students_enrolled",
        flag_label("_rural", "Rural", "Non-rural").alias("rural"),
        flag_label("_tribal", "Tribal", "Non-tribal").alias("tribal"),
        "cz_label",
        ratio_if_positive("tot_target_completions", "tot_completions").alias("pct_target_completions"))


def institution_trend(supply: DataFrame, name: str | None = None) -> DataFrame:
    """Yearly completions, summed enrolment and target completions per name."""
    rows = supply if name is None else supply.filter(F.col("instnm") == name)
    return rows.groupBy("instnm", "year").agg(
        sum0("total_completions").alias("total_completions"),
        sum0("total_students_enrolled").alias("total_students_enrolled"),
        sum0("target_completions").alias("total_target_completions"))


def programme_mix(supply: DataFrame, value_labels: DataFrame, name: str | None = None,
                  year: int | None = None, variable: str = "awlevel") -> DataFrame:
    """Target completions by programme title and award level, with labels, shares and ranks."""
    rows = supply
    if name is not None:
        rows = rows.filter(F.col("instnm") == name)
    if year is not None:
        rows = rows.filter(F.col("year") == year)
    groups = (
        rows.groupBy("instnm", "year", "ciptitle", "award_level")
        .agg(sum0("target_completions").alias("total_target_completions"))
        .filter(F.col("total_target_completions") > 0)
    )
    award_labels = value_labels.filter(F.col("variable") == variable).select(
        F.col("code").alias("award_level"), F.col("label").alias("_label")).distinct()
    labelled = groups.join(F.broadcast(award_labels),
                           groups["award_level"] == award_labels["award_level"].cast("smallint"),
                           "left").drop(award_labels["award_level"])
    by_title = Window.partitionBy("instnm", "year", "ciptitle")
    with_share = (
        labelled.withColumn("award_label", F.when(F.col("award_level").isNull(), F.lit("Missing"))
                            .otherwise(F.coalesce(F.col("_label"), F.col("award_level").cast("string"))))
        .withColumn("share", F.col("total_target_completions")
                    / F.sum("total_target_completions").over(by_title))
        .withColumn("_title_mean", F.avg("total_target_completions").over(by_title))
    )
    rank_w = Window.partitionBy("instnm", "year").orderBy("_title_mean", F.asc_nulls_last("ciptitle"))
    return with_share.withColumn("title_rank", F.dense_rank().over(rank_w)).select(
        "instnm", "year", "ciptitle", "award_level", "award_label", "total_target_completions",
        "share", "title_rank")


def institution_leaderboard(table: DataFrame) -> DataFrame:
    """Per name: yearly means, share, and zone/rural/tribal of its earliest year."""
    return (
        table.groupBy("instnm")
        .agg(F.avg("tot_completions").alias("mean_completions"),
             F.avg("tot_target_completions").alias("mean_target_completions"),
             F.avg("first_students_enrolled").alias("mean_students_enrolled"),
             F.min_by("cz_label", "year").alias("cz_label"),
             F.min_by("rural", "year").alias("rural"),
             F.min_by("tribal", "year").alias("tribal"))
        .select("instnm", "mean_completions", "mean_target_completions", "mean_students_enrolled",
                ratio_if_positive("mean_target_completions", "mean_completions").alias("pct_target"),
                "cz_label", "rural", "tribal")
    )


def award_level_frequency(supply: DataFrame) -> DataFrame:
    """Rows per award level, NULL as its own value."""
    return supply.groupBy("award_level").agg(F.count(F.lit(1)).alias("n"))


def flag_frequency(table: DataFrame, variables=("rural", "tribal")) -> DataFrame:
    """Rows per value of each flag column: (variable, value, n)."""
    stacked = table.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value")) for v in variables
    ])).alias("s")).select("s.*")
    return stacked.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def zone_supply_demand_comparison(supply: DataFrame, demand: DataFrame, first_year: int = 2010,
                                  last_year: int = 2023) -> DataFrame:
    """Per (cz_label, year): completions beside postings, and target postings per completion."""
    def window(df):
        return df.filter(F.col("year").between(first_year, last_year) & F.col("cz_label").isNotNull())

    s = window(supply).groupBy("cz_label", "year").agg(
        sum0("total_completions").alias("total_completions"),
        sum0("target_completions").alias("target_completions"))
    d = window(demand).groupBy("cz_label", "year").agg(
        sum0("total_job_postings").alias("total_postings"),
        sum0(F.when(F.col("target") == 1, F.col("total_job_postings"))).alias("target_postings"))
    both = s.join(d, ["cz_label", "year"], "full")
    zero = F.lit(0).cast("bigint")
    filled = both.select(
        "cz_label", "year",
        *[F.coalesce(c, zero).alias(c) for c in
          ("total_completions", "target_completions", "total_postings", "target_postings")])
    return filled.withColumn("postings_per_completion",
                             ratio_if_positive("target_postings", "target_completions"))


def regional_supply_demand(comparison: DataFrame, borders: DataFrame, labels: DataFrame) -> DataFrame:
    """Target postings per target completion of each zone's region: the zone and those bordering it.

    ``comparison`` has the rows of :func:`zone_supply_demand_comparison` and
    ``borders`` (cz20, neighbour) both ways round. Neighbours without a label
    are left out; one without a row in a year adds nothing to that year.
    """
    zones = labels.select("cz", "cz_label").distinct()
    near = (borders.join(zones.withColumnRenamed("cz", "cz20"), "cz20")
            .join(zones.select(F.col("cz").alias("neighbour"), F.col("cz_label").alias("near_label")), "neighbour")
            .select("cz_label", "near_label"))
    counts = near.groupBy("cz_label").agg(F.count("*").cast("int").alias("n"))
    around = (near.join(comparison.withColumnRenamed("cz_label", "near_label"), "near_label").groupBy("cz_label", "year")
              .agg(F.sum("target_completions").alias("completions"), F.sum("target_postings").alias("postings")))
    region = (comparison.join(counts, "cz_label", "left").join(around, ["cz_label", "year"], "left")
              .select("cz_label", "year", F.coalesce("n", F.lit(0)).alias("n_neighbours"),
                      (F.col("target_completions") + F.coalesce("completions", F.lit(0))).alias("region_completions"),
                      (F.col("target_postings") + F.coalesce("postings", F.lit(0))).alias("region_postings"),
                      F.col("postings_per_completion").alias("zone_ratio")))
    return region.select("cz_label", "year", "n_neighbours", "region_completions", "region_postings",
                         ratio_if_positive("region_postings", "region_completions").alias("region_ratio"), "zone_ratio")


def institution_points(location_summary: DataFrame) -> DataFrame:
    """Institution point layer rows: coordinates present, share-scaled symbol size (2 to 10)."""
    share = F.col("inst_pct_target_tot")
    return location_summary.filter(F.col("latitude").isNotNull() & F.col("longitud").isNotNull()).select(
        "year", "unitid", "county", "instnm", "cz_label",
        F.col("longitud").alias("lon"), F.col("latitude").alias("lat"), "inst_cmplt_tot",
        F.col("inst_target_cmplt_tot").alias("inst_green_cmplt_tot"),
        share.alias("inst_perc_green_tot"),
        F.when(share.isNotNull(), F.lit(2.0) + F.lit(8.0) * F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))
        .alias("symbol_size"))


def popup_fields(points: DataFrame) -> DataFrame:
    """Thousands-separated counts and a one-decimal percentage for map pop-ups."""
    pct = F.round(F.col("inst_perc_green_tot") * 100, 1)
    return points.select(
        "year", "unitid", "county", "lon", "lat", "inst_cmplt_tot",
        F.format_number("inst_cmplt_tot", 0).alias("completions_text"),
        F.format_number("inst_green_cmplt_tot", 0).alias("target_text"),
        F.when(pct.isNotNull(), F.format_string("%.1f%%", pct)).alias("share_text"))


SHARE_BREAKS = (0.25, 0.5, 0.75)
SHARE_LABELS = ("Low < 25%", "25% – 50%", "50% – 75%", "≥ 75%")


def share_bands(points: DataFrame) -> DataFrame:
    """Legend band (0 to 3) and its text for every institution point; a share on a break is in the higher band."""
    share = F.col("inst_perc_green_tot")
    band = sum((share >= b).cast("int") for b in SHARE_BREAKS)
    return points.select(
        "year", "unitid", "county", "lon", "lat", "inst_perc_green_tot", band.alias("share_band"),
        F.get(F.array(*map(F.lit, SHARE_LABELS)), band).alias("band_label"))

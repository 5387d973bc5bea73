"""Labour demand: job postings rolled up to zone labels, years and occupations.

The postings fact is the largest input. It is filtered and joined to the
bounded county dimensions (zone labels and county-year population) with
broadcast joins on the map side, partially aggregated before the only
shuffle, and joined to the occupation list after aggregation, so a county
holding a large share of the rows never reaches a single task un-combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import ratio_if_positive, soc_major_group, sum0, sum0_when
from talentgrid.operators.checks import materialize_table, require_unique

DEMAND_COLUMNS = ["cz_label", "year", "soc", "mean_population", "total_job_postings",
                  "soc_title", "ed_req", "target"]


def known_county_postings(postings: DataFrame, unknown_marker: str = "Unknown") -> DataFrame:
    """Drop rows whose county name is NULL or contains ``unknown_marker`` (case-sensitive)."""
    return postings.filter(F.col("county_name").isNotNull()
                           & ~F.col("county_name").contains(unknown_marker))


def occupation_attributes(occupations: DataFrame) -> DataFrame:
    """One row per listed code: smallest non-null title and education, target = 1.

    Collapsing repeated list entries here keeps a repeated code from
    multiplying postings in the join.
    """
    return occupations.groupBy("soc").agg(
        F.min("soc2018title").alias("soc_title"),
        F.min("entryedlevel").alias("ed_req"),
    ).withColumn("target", F.lit(1))


def occupation_list_audit(occupations: DataFrame) -> DataFrame:
    """Codes listed on two or more rows: (soc, n_rows, n_variants).

    n_variants counts distinct (title, education) pairs, NULL counting as a value.
    """
    return (
        occupations.groupBy("soc")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(F.struct("soc2018title", "entryedlevel")).alias("n_variants"))
        .filter(F.col("n_rows") >= 2)
    )


def build_demand(postings: DataFrame, labels: DataFrame, occupations: DataFrame,
                 population: DataFrame) -> DataFrame:
    """Postings per (cz_label, year, soc) with mean county population and occupation attributes.

    ``labels`` is (county, cz, cz_label) with one label per zone and one zone
    per label; ``population`` is (county, year, population). Rows of unknown
    counties and of counties without a label are dropped. mean_population
    averages the non-null population of the posting rows (each row weighing
    once); total_job_postings sums counts, NULL as 0.

    The rollup groups by the integer zone id, which stands one-to-one for
    the label, so the shuffle carries small fixed-width keys; labels and
    occupation attributes are attached to the aggregated rows.
    """
    facts = known_county_postings(postings).select(
        "county", "year", F.col("soc_code").alias("soc"), "job_posting_count")
    county_zone = labels.select("county", "cz")
    county_pop = population.select("county", "year", "population")
    rolled = (
        facts.join(county_zone, "county", "inner")
        .join(county_pop, ["county", "year"], "left")
        .groupBy("cz", "year", "soc")
        .agg(F.avg("population").alias("mean_population"),
             sum0("job_posting_count").alias("total_job_postings"))
    )
    zone_label = labels.select("cz", "cz_label").distinct()
    attrs = occupation_attributes(occupations)
    return (
        rolled.join(zone_label, "cz", "inner")
        .join(attrs, "soc", "left")
        .withColumn("target", F.coalesce(F.col("target"), F.lit(0)))
        .select(*DEMAND_COLUMNS)
    )


def zone_year_metrics(demand: DataFrame, resolution: DataFrame, zone_pop: DataFrame,
                      max_year: int | None = 2023) -> DataFrame:
    """Per zone and year: total and target postings, summed population, percentage and rate.

    pct_green is on a 0-100 scale; per1000 divides total postings by the
    zone's summed population. Fails if (cz20, year) repeats.
    """
    rows = demand if max_year is None else demand.filter(F.col("year") <= max_year)
    per_label = rows.groupBy("cz_label", "year").agg(
        sum0("total_job_postings").alias("total_postings"),
        sum0_when(F.col("target") == 1, "total_job_postings").alias("target_job_posting"),
    )
    out = (
        per_label.join(F.broadcast(resolution.select("cz_label", F.col("cz").alias("cz20"))),
                       "cz_label", "inner")
        .join(zone_pop.select(F.col("cz").alias("cz20"), "year", "pop"), ["cz20", "year"], "left")
        .select("cz20", "cz_label", "year", "total_postings", "target_job_posting", "pop",
                ratio_if_positive("target_job_posting", "total_postings", 100.0).alias("pct_green"),
                ratio_if_positive("total_postings", "pop", 1000.0).alias("per1000"))
    )
    return require_unique(out, ["cz20", "year"], "total_postings", "zone_year_metrics")


def demand_table(demand: DataFrame) -> DataFrame:
    """Per (cz_label, year), all years: totals, mean population, 0-1 share and rate."""
    return (
        demand.groupBy("cz_label", "year")
        .agg(sum0("total_job_postings").alias("posts_total"),
             sum0_when(F.col("target") == 1, "total_job_postings").alias("posts_target"),
             F.avg("mean_population").alias("cz_pop_year"))
        .select("cz_label", "year", "posts_total", "posts_target", "cz_pop_year",
                ratio_if_positive("posts_target", "posts_total").alias("target_pct_posts"),
                ratio_if_positive("posts_total", "cz_pop_year", 1000.0).alias("posts_per_1000"))
    )


def demand_national_average(table: DataFrame) -> DataFrame:
    """Yearly means over the zones present; share and rate are ratios of the means."""
    return (
        table.groupBy("year")
        .agg(F.avg("posts_total").alias("mean_job_posts"),
             F.avg("posts_target").alias("mean_target_posts"),
             F.avg("cz_pop_year").alias("mean_pop_year"))
        .select("year", "mean_job_posts", "mean_target_posts",
                ratio_if_positive("mean_target_posts", "mean_job_posts").alias("pct_target_posts"),
                "mean_pop_year",
                ratio_if_positive("mean_job_posts", "mean_pop_year", 1000.0).alias("posts_per_1000"))
    )


def zone_summary(table: DataFrame) -> DataFrame:
    """Per zone label over its years: mean population, postings, share and rate."""
    return (
        table.groupBy("cz_label")
        .agg(F.avg("cz_pop_year").alias("cz_population"),
             F.avg("posts_total").alias("mean_job_posts"),
             F.avg("posts_target").alias("target_job_posts"))
        .select("cz_label", "cz_population", "mean_job_posts", "target_job_posts",
                ratio_if_positive("target_job_posts", "mean_job_posts").alias("target_pct_posts"),
                ratio_if_positive("mean_job_posts", "cz_population", 1000.0).alias("posts_per_1000"))
    )


def zone_leaderboard(summary: DataFrame) -> DataFrame:
    """Zone summary with the target-sector rate per 1,000 residents."""
    return summary.select(
        "cz_label", "mean_job_posts", "target_job_posts", "target_pct_posts",
        ratio_if_positive("target_job_posts", "cz_population", 1000.0).alias("target_per_1000"),
        "cz_population")


def occupation_group_trend(demand: DataFrame, groups: DataFrame, max_year: int | None = 2023) -> DataFrame:
    """Target postings per year and two-digit occupation group; unknown groups dropped."""
    rows = demand.filter(F.col("target") == 1)
    if max_year is not None:
        rows = rows.filter(F.col("year") <= max_year)
    return (
        rows.withColumn("soc2", soc_major_group("soc"))
        .groupBy("year", "soc2")
        .agg(sum0("total_job_postings").alias("target_postings"))
        .join(F.broadcast(groups.select(F.col("code").alias("soc2"), "group_name")), "soc2", "inner")
        .select("year", "soc2", "group_name", "target_postings")
    )


def occupation_group_last_point(trend: DataFrame) -> DataFrame:
    """Each group's row with the largest year."""
    w = Window.partitionBy("soc2").orderBy(F.desc("year"))
    return (trend.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
            .select("soc2", "group_name", "year", "target_postings"))


def zone_trend(demand: DataFrame, label: str | None = None, skip_year: int | None = 2025) -> DataFrame:
    """Yearly postings, target postings, mean population and target rate per zone.

    Without ``label`` every zone is computed in one job; with it, only that
    zone's rows are read.
    """
    rows = demand if skip_year is None else demand.filter(F.col("year") != skip_year)
    if label is not None:
        rows = rows.filter(F.col("cz_label") == label)
    return (
        rows.groupBy("cz_label", "year")
        .agg(sum0("total_job_postings").alias("posts_total"),
             sum0_when(F.col("target") == 1, "total_job_postings").alias("posts_target"),
             F.avg("mean_population").alias("pop_year"))
        .withColumn("target_per_1000", ratio_if_positive("posts_target", "pop_year", 1000.0))
    )


def top_occupations(demand: DataFrame, label: str | None = None, skip_year: int | None = 2025,
                    n: int = 20) -> DataFrame:
    """Per zone, the ``n`` largest titled target rows by (title, education level).

    Rows are ranked by their occupation's zone total, then title and level;
    the cut keeps rows, so an occupation's levels can be split.
    """
    rows = demand.filter((F.col("target") == 1) & F.col("soc_title").isNotNull())
    if skip_year is not None:
        rows = rows.filter(F.col("year") != skip_year)
    if label is not None:
        rows = rows.filter(F.col("cz_label") == label)
    per_level = (
        rows.withColumn("ed_level", F.coalesce(F.col("ed_req"), F.lit("Missing")))
        .groupBy("cz_label", "soc_title", "ed_level")
        .agg(sum0("total_job_postings").alias("postings"))
    )
    with_total = per_level.withColumn(
        "occupation_total", F.sum("postings").over(Window.partitionBy("cz_label", "soc_title")))
    w = Window.partitionBy("cz_label").orderBy(F.desc("occupation_total"), "soc_title", "ed_level")
    return (
        with_total.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("cz_label", "rank", "soc_title", "ed_level", "postings", "occupation_total")
    )


def snake_name(text: str) -> str:
    """Lower-case column name with runs of other characters as single underscores."""
    import re

    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


def occupation_industries(occupations: DataFrame, industries: DataFrame) -> DataFrame:
    """(soc, industry) for each listed occupation; NULL for those without an industry."""
    return (occupations.select("soc").filter("soc IS NOT NULL").distinct()
            .join(industries.select("soc", "industry").distinct(), "soc", "left"))


def industry_indicator_pivot(industries: DataFrame, values: list[str], prefix: str = "industry_") -> DataFrame:
    """One row per occupation with a 0/1 column per industry in ``values``."""
    pivoted = (industries.filter(F.col("industry").isNotNull())
               .groupBy("soc").pivot("industry", values).agg(F.lit(1)))
    everyone = industries.select("soc").distinct()
    out = everyone.join(pivoted, "soc", "left")
    return out.select("soc", *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("int").alias(prefix + snake_name(v))
                               for v in values])


def zone_education_mix(demand: DataFrame, skip_year: int | None = 2025) -> DataFrame:
    """Target postings per (cz_label, year, education level) and the level's share of the zone-year.

    A NULL education requirement is its own level, 'Missing'.
    """
    rows = demand.filter(F.col("target") == 1)
    if skip_year is not None:
        rows = rows.filter(F.col("year") != skip_year)
    per_level = (rows.withColumn("ed_level", F.coalesce(F.col("ed_req"), F.lit("Missing")))
                 .groupBy("cz_label", "year", "ed_level")
                 .agg(sum0("total_job_postings").alias("target_postings")))
    zone_year = Window.partitionBy("cz_label", "year")
    return per_level.withColumn(
        "share", ratio_if_positive(F.col("target_postings"), F.sum("target_postings").over(zone_year)))


def zone_industry_demand(demand: DataFrame, industries: DataFrame, unclassified: str = "Unclassified") -> DataFrame:
    """Postings per zone, year and industry, and their share of the zone's postings that year.

    An occupation counts in full in each of its industries, one without any as
    ``unclassified``. ``industries`` is (soc, industry), repeated or NULL entries allowed.
    """
    listed = industries.filter("industry IS NOT NULL").groupBy("soc").agg(F.collect_set("industry").alias("industries"))
    total = F.sum("total_job_postings").over(Window.partitionBy("cz_label", "year"))
    # The fact has one row per zone, year and occupation, so a zone-year has no more rows than there are codes.
    return (demand.select("cz_label", "year", "soc", "total_job_postings").withColumn("total", total)
            .join(listed, "soc", "left")
            .withColumn("industry", F.explode(F.coalesce("industries", F.array(F.lit(unclassified)))))
            .groupBy("cz_label", "year", "industry")
            .agg(F.sum("total_job_postings").alias("postings"), F.max("total").alias("total"))
            .select("cz_label", "year", "industry", "postings", F.try_divide("postings", "total").alias("share")))


def postings_reconciliation(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """What becomes of the delivered postings, per year: rows, postings and share of each outcome.

    A row counts under the first outcome that applies: 'no county name',
    'unknown county', 'no zone' (its county has no label) or 'kept'.
    """
    labelled = labels.select("county").distinct().withColumn("labelled", F.lit(True))
    outcome = (F.when(F.col("county_name").isNull(), "no county name")
               .when(F.col("county_name").contains("Unknown"), "unknown county")
               .when(F.col("labelled").isNull(), "no zone").otherwise("kept"))
    found = (postings.join(labelled, "county", "left").groupBy("year", outcome.alias("outcome"))
             .agg(F.count(F.lit(1)).alias("n_rows"), sum0("job_posting_count").alias("postings")))
    total = F.sum("postings").over(Window.partitionBy("year"))
    return found.withColumn("share", F.try_divide("postings", total))


def zone_specialisation(demand: DataFrame, skip_year: int | None = 2025) -> DataFrame:
    """Each zone's share of postings per occupation, beside the national share.

    A ``quotient`` of the two above 1 means that the zone is specialised in
    the occupation. Ratios by 0 are NULL.
    """
    rows = demand.filter(F.col("soc").isNotNull())
    if skip_year is not None:
        rows = rows.filter(F.col("year") != skip_year)
    local = rows.groupBy("cz_label", "soc").agg(F.max("target").cast("int").alias("target"),
                                                sum0("total_job_postings").alias("postings"))
    # The window over everything sees one row per occupation code.
    national = (local.groupBy("soc").agg(F.sum("postings").alias("everywhere"))
                .select("soc", F.try_divide("everywhere", F.sum("everywhere").over(Window.partitionBy()))
                        .alias("national_share")))
    in_zone = F.sum("postings").over(Window.partitionBy("cz_label"))
    return (local.withColumn("zone_share", F.try_divide("postings", in_zone)).join(national, "soc")
            .select("cz_label", "soc", "target", "postings", "zone_share", "national_share",
                    F.try_divide("zone_share", "national_share").alias("quotient")))


def zone_peers(specialisation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` zones whose mix of occupations is most similar to each zone's, by cosine.

    Zones without postings are left out. Zones meet at the occupations that
    they share; the products of their postings are summed up for every pair.
    The rows are one per zone and code, two fixed lists, whatever the postings.
    """
    used = specialisation.filter("postings <> 0").select("cz_label", "soc", F.col("postings").cast("double").alias("p"))
    length = F.sqrt(F.sum(F.col("p") * F.col("p")).over(Window.partitionBy("cz_label")))
    profile = materialize_table(used.select("cz_label", "soc", (F.col("p") / length).alias("part")), "zone_profiles")
    zones = profile.select("cz_label").distinct()
    other = profile.select("soc", F.col("cz_label").alias("peer_label"), F.col("part").alias("peer_part"))
    # Each pair is summed up once and then written from both sides.
    once = materialize_table(
        profile.join(other, "soc").filter("cz_label < peer_label").groupBy("cz_label", "peer_label")
        .agg(F.sum(F.col("part") * F.col("peer_part")).alias("similarity")), "zone_pairs")
    shared = once.unionByName(once.select(F.col("cz_label").alias("peer_label"), F.col("peer_label").alias("cz_label"),
                                          "similarity"))
    # A zone that shares occupations with fewer than n others is filled up with the first ones by label.
    few = zones.join(shared.groupBy("cz_label").count().filter(F.col("count") >= n), "cz_label", "left_anti")
    first = zones.select(F.col("cz_label").alias("peer_label")).orderBy("peer_label").limit(2 * n + 1)
    apart = (few.join(F.broadcast(first), F.expr("cz_label <> peer_label"))
             .join(shared, ["cz_label", "peer_label"], "left_anti").withColumn("similarity", F.lit(0.0)))
    place = F.row_number().over(Window.partitionBy("cz_label").orderBy(F.desc("similarity"), "peer_label"))
    return (shared.unionByName(apart).withColumn("similarity", F.round("similarity", 9)).withColumn("rank", place)
            .filter(F.col("rank") <= n).select("cz_label", "rank", "peer_label", "similarity"))


def chart_category_order(award_labels: DataFrame, award_levels: DataFrame, occupations: DataFrame,
                         top: DataFrame) -> DataFrame:
    """Position of every category in the drill-down charts: (chart, category, position).

    Award levels go by code, highest first (``award_labels`` has code and
    label, ``award_levels`` the codes in use), education levels by their first
    row in ``occupations`` (with ``ord``), last first; both charts end with
    'Missing'. Occupations of ``top`` go by the median of their zone totals.
    """
    unlabelled = (award_levels.select(F.col("awlevel").cast("int").alias("code")).filter("code IS NOT NULL").distinct()
                  .join(award_labels, "code", "left_anti").withColumn("label", F.col("code").cast("string")))
    awards = (award_labels.select("code", "label").unionByName(unlabelled).filter("label IS NOT NULL")
              .groupBy(F.col("label").alias("category")).agg((-F.min("code")).cast("double").alias("place"))
              .withColumn("chart", F.lit("award_level")))
    education = (occupations.filter("entryedlevel IS NOT NULL").groupBy(F.col("entryedlevel").alias("category"))
                 .agg((-F.min("ord")).cast("double").alias("place")).withColumn("chart", F.lit("education")))
    last = top.sparkSession.createDataFrame(
        [(chart, "Missing", float("inf")) for chart in ("award_level", "education")],
        "chart string, category string, place double")
    titles = (top.groupBy(F.col("soc_title").alias("category")).agg(F.median("occupation_total").alias("place"))
              .withColumn("chart", F.lit("occupation")))
    levels = awards.unionByName(education).filter("category <> 'Missing'").unionByName(last)
    position = F.row_number().over(Window.partitionBy("chart").orderBy("place", "category"))
    return levels.unionByName(titles).select("chart", "category", position.alias("position"))

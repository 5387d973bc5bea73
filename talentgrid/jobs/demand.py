"""Jobs for the labour-demand side: the clean fact, its rollups and the dashboard table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.jobs.context import DEMAND_INPUTS, Inputs
from talentgrid.operators.table_ops import metric_profile, smart_search, table_page as page_of
from talentgrid.plans import demand as plans
from talentgrid.session import run_folder, unique_name
from talentgrid.sinks.versions import current_version, read_published, replace_parts
from talentgrid.sinks.writers import profile, publish_table, write_csv, write_snapshot
from talentgrid.sources.datasets import read_partitioned_dataset

log = logging.getLogger(__name__)


def build_demand(spark: SparkSession, root: str) -> DataFrame:
    """Clean demand fact, published as a data set partitioned by zone label and a gzip snapshot.

    Returns the snapshot read back.
    """
    inputs = Inputs(spark, root)
    _demand_by_zone(inputs)
    return write_snapshot(inputs.demand, f"{run_folder(spark, 'demand')}/snapshot")


def _demand_by_zone(inputs: Inputs) -> str:
    """Place of the published demand fact with a folder for each zone label."""
    return inputs.published_by_key("demand_by_zone", DEMAND_INPUTS, lambda: inputs.demand, "cz_label")


def occupation_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """Target-occupation codes listed more than once."""
    return plans.occupation_list_audit(Inputs(spark, root).table("occupations"))


def zone_year_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Zone-year postings, target percentage and postings per 1,000 residents, up to 2023."""
    return Inputs(spark, root).zone_year_metrics


def demand_table(spark: SparkSession, root: str) -> DataFrame:
    """Zone-label-year demand table, also written as CSV."""
    table = Inputs(spark, root).demand_table
    return write_csv(table, f"{run_folder(spark, 'demand_table')}/csv")


def demand_national_average(spark: SparkSession, root: str) -> DataFrame:
    """National yearly means of zone postings and population, also written as CSV."""
    avg = plans.demand_national_average(Inputs(spark, root).demand_table)
    return write_csv(avg, f"{run_folder(spark, 'demand_nat_ave')}/csv")


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone label over all years, largest mean postings first."""
    return plans.zone_summary(Inputs(spark, root).demand_table).orderBy(
        F.desc_nulls_last("mean_job_posts"), "cz_label")


def zone_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Zone summary with the target-sector postings rate per 1,000 residents."""
    return plans.zone_leaderboard(plans.zone_summary(Inputs(spark, root).demand_table))


def table_page(spark: SparkSession, root: str, order_column: str = "target_pct_posts",
               descending: bool = True, start: int = 0, length: int = 10) -> DataFrame:
    """One page of the zone leaderboard, sorted as the dashboard table requests."""
    board = zone_leaderboard(spark, root)
    return page_of(board, order_column, descending, start, length, tiebreak="cz_label")


def table_search(spark: SparkSession, root: str, term: str = "tn") -> DataFrame:
    """Smart case-insensitive word search over the zone leaderboard's labels."""
    return smart_search(zone_leaderboard(spark, root), term, ["cz_label"])


def occupation_group_trend(spark: SparkSession, root: str) -> DataFrame:
    """Target postings per year and two-digit occupation group, up to 2023."""
    inputs = Inputs(spark, root)
    return plans.occupation_group_trend(inputs.demand, inputs.table("occupation_groups"))


def occupation_group_last_point(spark: SparkSession, root: str) -> DataFrame:
    """Each occupation group's latest trend point."""
    return plans.occupation_group_last_point(occupation_group_trend(spark, root))


def zone_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly postings, target postings and target rate for every zone, 2025 excluded."""
    return plans.zone_trend(Inputs(spark, root).demand)


def top_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the 20 largest titled target rows by education level, 2025 excluded."""
    return plans.top_occupations(Inputs(spark, root).demand)


def zone_metric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution summary of zone-year target percentage and postings rate."""
    return metric_profile(Inputs(spark, root).zone_year_metrics, ["pct_green", "per1000"])


def demand_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The full demand fact as CSV for researchers (NA for missing), read back typed.

    The export is written by all tasks in parallel, one part file per task,
    each with its own header row.
    """
    demand = Inputs(spark, root).demand
    return write_csv(demand, f"{run_folder(spark, 'demand_export')}/csv", single_file=False)


def _published_demand(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    version = current_version(spark, _demand_by_zone(Inputs(spark, root)))
    loaded = read_partitioned_dataset(spark, version.parts["all"], file_column="filename")
    ordered = loaded.select(*plans.DEMAND_COLUMNS, "filename")
    table = unique_name("demand")
    published = publish_table(ordered, table, f"{run_folder(spark, 'demand_table')}/table",
                              ["cz_label", "year", "soc"], ["cz_label", "year", "target"])
    stats = profile(published, table).first()
    log.info("published %s: %d rows, years %s-%s", table, stats["row_count"], stats["min_year"],
             stats["max_year"])
    return published, table


def publish_demand_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the partitioned demand data set into one clustered table with source file names."""
    published, _ = _published_demand(spark, root)
    return published


def _published_zone(inputs: Inputs, label: str | None) -> DataFrame:
    """One zone's rows, from its own folder of the published demand fact."""
    return read_published(inputs.spark, _demand_by_zone(inputs), "cz_label", label)


def zone_drilldown_lookup(spark: SparkSession, root: str, label: str | None = None,
                          year: int = 2022) -> DataFrame:
    """Published demand rows of one zone label and year (default: the zone of county 47093)."""
    inputs = Inputs(spark, root)
    if label is None:
        hit = inputs.labels.filter(F.col("county") == 47093).select("cz_label").first()
        label = hit[0] if hit else None
    return _published_zone(inputs, label).filter(F.col("year") == year).select(*plans.DEMAND_COLUMNS)


def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and year range of the demand fact."""
    return profile(Inputs(spark, root).demand, "demand")


def industry_indicator_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per industry for each listed target occupation."""
    inputs = Inputs(spark, root)
    industries = plans.occupation_industries(inputs.table("occupations"), inputs.table("occupation_industries"))
    # The industry list is a small dimension; its names become column names.
    values = sorted(r[0] for r in industries.select("industry").na.drop().distinct().collect())
    return plans.industry_indicator_pivot(industries, values)


def zone_education_mix(spark: SparkSession, root: str) -> DataFrame:
    """Target postings by education requirement per zone and year, with shares (2025 excluded)."""
    return plans.zone_education_mix(Inputs(spark, root).demand)


def zone_trend_for_label(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """The zone drill-down: one label's yearly trend, read from that label's folder only.

    The default label is the zone label of county 47093.
    """
    inputs = Inputs(spark, root)
    if label is None:
        hit = inputs.labels.filter(F.col("county") == 47093).select("cz_label").first()
        label = hit[0] if hit else None
    return plans.zone_trend(_published_zone(inputs, label))


def postings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How many delivered postings reach the demand fact per year, and why the others do not."""
    inputs = Inputs(spark, root)
    return plans.postings_reconciliation(inputs.table("postings"), inputs.labels)


def zone_specialisation(spark: SparkSession, root: str) -> DataFrame:
    """Occupations by zone: share of the zone's postings against the national share."""
    return plans.zone_specialisation(Inputs(spark, root).demand)


def zone_peers(spark: SparkSession, root: str) -> DataFrame:
    """For each zone, the ten zones with the most similar mix of occupations."""
    return plans.zone_peers(zone_specialisation(spark, root))


def chart_category_order(spark: SparkSession, root: str) -> DataFrame:
    """Display order of award levels, education levels and occupations in the charts."""
    inputs = Inputs(spark, root)
    return plans.chart_category_order(inputs.table("value_labels").filter("variable = 'awlevel'"),
                                      inputs.table("completions"), inputs.table("occupations", ordered=True),
                                      plans.top_occupations(inputs.demand))


def zone_industry_demand(spark: SparkSession, root: str) -> DataFrame:
    """Which industries drive each zone's demand: postings per zone, year and industry."""
    inputs = Inputs(spark, root)
    return plans.zone_industry_demand(inputs.demand, inputs.table("occupation_industries"))


def apply_delivery(inputs: Inputs, delivery: DataFrame, place: str) -> DataFrame:
    """Replace the years that a ``delivery`` of postings holds in the demand fact published at ``place``.

    Other years keep their files, and their postings are not read. A year
    whose delivered rows are all unusable is left empty. Readers see the fact
    as it was until all new files are complete. Returns the whole fact.
    """
    # Years are few, whatever the delivery's size.
    years = [r["year"] for r in delivery.select("year").distinct().collect()]
    fact = plans.build_demand(delivery, inputs.labels, inputs.table("occupations"), inputs.population)
    return replace_parts(fact, place, "year", years)

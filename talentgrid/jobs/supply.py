"""Jobs for the education-supply side: canonical names, the clean fact and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.jobs.context import SUPPLY_INPUTS, Inputs
from talentgrid.operators.checks import assert_empty, materialize_table
from talentgrid.plans import competitors, geometry
from talentgrid.plans import supply as plans
from talentgrid.session import run_folder
from talentgrid.sinks.versions import read_published
from talentgrid.sinks.writers import profile, write_csv, write_snapshot


def canonical_institution_names(spark: SparkSession, root: str) -> DataFrame:
    """One canonical name per institution id."""
    return Inputs(spark, root).canonical_names


def name_conflict_audit(spark: SparkSession, root: str) -> DataFrame:
    """Institution ids carrying more than one name in the delivered completions.

    The same audit over the clean supply fact must come out empty; the job
    fails otherwise.
    """
    inputs = Inputs(spark, root)
    assert_empty(plans.name_conflicts(inputs.supply), "supply fact: ids with several names")
    return plans.name_conflicts(inputs.table("completions"))


def build_supply(spark: SparkSession, root: str) -> DataFrame:
    """Clean supply fact, published partitioned by institution name and as a gzip snapshot.

    Checks that the row count equals the input's and that no id keeps two
    names. Returns the snapshot read back.
    """
    inputs = Inputs(spark, root)
    snapshot = write_snapshot(inputs.supply, f"{run_folder(spark, 'supply')}/snapshot")
    n_in, n_out = inputs.table("completions").count(), snapshot.count()
    if n_in != n_out:
        raise AssertionError(f"build_supply: {n_out} rows written for {n_in} input rows")
    assert_empty(plans.name_conflicts(snapshot), "build_supply: ids with several names")
    _supply_by_name(inputs)
    return snapshot


def _supply_by_name(inputs: Inputs) -> str:
    """Place of the published supply fact with a folder for each institution name."""
    return inputs.published_by_key("supply_by_name", SUPPLY_INPUTS, lambda: inputs.supply, "instnm")


def institution_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per institution and year: zone, coordinates, totals and share; also a gzip snapshot."""
    inputs = Inputs(spark, root)
    summary = plans.institution_year_summary(inputs.completions, inputs.canonical_names, inputs.labels)
    return write_snapshot(summary, f"{run_folder(spark, 'mapsupply')}/snapshot")


def institution_location_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per institution, year, county and location: totals, share and zone label."""
    inputs = Inputs(spark, root)
    return plans.institution_location_summary(inputs.completions, inputs.canonical_names,
                                              inputs.labels)


def unmatched_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Institution-years whose county has no zone label."""
    return plans.unmatched_institutions(institution_location_summary(spark, root))


def supply_national_average(spark: SparkSession, root: str) -> DataFrame:
    """National yearly mean target completions per name; also written as CSV."""
    avg = plans.supply_national_average(Inputs(spark, root).supply)
    return write_csv(avg, f"{run_folder(spark, 'supply_nat_ave')}/csv")


def _supply_table(inputs: Inputs) -> DataFrame:
    return plans.supply_table(inputs.supply_rows, inputs.labels)


def supply_table(spark: SparkSession, root: str) -> DataFrame:
    """Per institution name and year summary; also written as CSV with NA for missing."""
    table = _supply_table(Inputs(spark, root))
    return write_csv(table, f"{run_folder(spark, 'supply_table')}/csv", single_file=False)


def institution_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly completions, enrolment and target completions for every institution name."""
    return plans.institution_trend(Inputs(spark, root).supply)


def programme_mix(spark: SparkSession, root: str) -> DataFrame:
    """Target completions by programme title and award level per institution name and year."""
    inputs = Inputs(spark, root)
    return plans.programme_mix(inputs.supply, inputs.table("value_labels"))


def institution_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per institution name: yearly means, target share, zone and flags."""
    return plans.institution_leaderboard(_supply_table(Inputs(spark, root)))


def award_level_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the supply fact per award level."""
    return plans.award_level_frequency(Inputs(spark, root).supply)


def supply_flag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Supply-table rows per rural and per tribal value."""
    return plans.flag_frequency(_supply_table(Inputs(spark, root)))


def zone_supply_demand_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Completions beside postings per zone label and year, 2010-2023."""
    inputs = Inputs(spark, root)
    return plans.zone_supply_demand_comparison(inputs.supply, inputs.demand)


def regional_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Target postings beside target completions in each zone's region, as graduates also find work next door."""
    inputs = Inputs(spark, root)
    comparison = materialize_table(plans.zone_supply_demand_comparison(inputs.supply, inputs.demand), "zone_comparison")
    borders = geometry.bordering_zones(geometry.clean_rings(inputs.table("zone_shapes")))
    return plans.regional_supply_demand(comparison, borders, inputs.labels)


def programme_competitors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other institutions awarding each programme of each institution."""
    return competitors.programme_competitors(competitors.programme_awards(Inputs(spark, root).table("completions")))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and year range of the supply and demand facts."""
    inputs = Inputs(spark, root)
    return profile(inputs.supply, "supply").unionByName(profile(inputs.demand, "demand"))


def institution_drilldown_lookup(spark: SparkSession, root: str, name: str | None = None,
                                 year: int = 2015) -> DataFrame:
    """Published supply rows of one institution name and year.

    The supply fact is published partitioned by name, so the lookup reads
    only that name's folder. The default name is the canonical name of the
    smallest institution id.
    """
    inputs = Inputs(spark, root)
    if name is None:
        first_id = inputs.table("completions").agg(F.min("unitid")).first()[0]
        hit = inputs.canonical_names.filter(F.col("unitid") == first_id).select("instnm").first()
        name = hit[0] if hit else None
    published = read_published(spark, _supply_by_name(inputs), "instnm", name)
    return published.filter(F.col("year") == year).select(*plans.SUPPLY_COLUMNS)


def institution_trend_for_name(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The institution drill-down: one name's yearly trend, read from that name's folder only.

    The default name is the canonical name of the smallest institution id.
    """
    inputs = Inputs(spark, root)
    if name is None:
        first_id = inputs.table("completions").agg(F.min("unitid")).first()[0]
        hit = inputs.canonical_names.filter(F.col("unitid") == first_id).select("instnm").first()
        name = hit[0] if hit else None
    return plans.institution_trend(read_published(spark, _supply_by_name(inputs), "instnm", name))

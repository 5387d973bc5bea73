"""Jobs for the zone dimension: crosswalks, labels and population.

Each function takes a session and the folder holding the input tables and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.jobs.context import Inputs
from talentgrid.plans import population as pop_plans
from talentgrid.plans import zones
from talentgrid.session import run_folder
from talentgrid.sinks.writers import write_csv


def county_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """County to zone, without Alaska, Connecticut codes mapped to one zone."""
    return Inputs(spark, root).crosswalk


def county_crosswalk_plain(spark: SparkSession, root: str) -> DataFrame:
    """County to zone for the map variant: no Connecticut override."""
    return Inputs(spark, root).crosswalk_plain


def zone_city_labels(spark: SparkSession, root: str) -> DataFrame:
    """Zone names from dominant or near-equal largest cities."""
    inputs = Inputs(spark, root)
    return inputs.city_labels(inputs.crosswalk)


def zone_county_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fallback zone names from sorted county names."""
    inputs = Inputs(spark, root)
    return inputs.county_labels(inputs.crosswalk)


def label_zones(spark: SparkSession, root: str) -> DataFrame:
    """County, zone and unique zone label; also written as a CSV table with a header."""
    labels = Inputs(spark, root).labels
    return write_csv(labels, f"{run_folder(spark, 'county_cz_labels')}/csv")


def label_zones_map(spark: SparkSession, root: str) -> DataFrame:
    """Map-variant labels: plain crosswalk, no fallback names, unnamed counties counted."""
    return Inputs(spark, root).labels_map


def zone_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose base label other zones share, before the zone-number suffix."""
    inputs = Inputs(spark, root)
    cw = inputs.crosswalk
    base = zones.zone_base_labels(cw, inputs.city_labels(cw), inputs.county_labels(cw))
    return zones.zone_label_collisions(base)


def county_population_clean(spark: SparkSession, root: str) -> DataFrame:
    """One population per county and year."""
    return pop_plans.county_population_clean(Inputs(spark, root).table("county_population"))


def zone_population(spark: SparkSession, root: str) -> DataFrame:
    """Zone population per year, summed over counties, up to 2023."""
    return Inputs(spark, root).zone_population


def zone_label_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each zone label's most populous zone."""
    return Inputs(spark, root).resolution

"""County and zone population series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import integer_code, sum0


def county_population_clean(county_population: DataFrame) -> DataFrame:
    """One population per (county, year): the largest non-null estimate.

    Repeated delivery rows therefore count once. Result: (county, year, population).
    """
    return (
        county_population.select(integer_code("geoid").alias("county"), "year", "estimate")
        .groupBy("county", "year")
        .agg(F.max("estimate").alias("population"))
    )


def zone_population(population: DataFrame, crosswalk: DataFrame, max_year: int | None = 2023) -> DataFrame:
    """Zone-year population as the sum of its counties' populations (0 if all NULL).

    Counties outside the crosswalk are ignored. Result: (cz, year, pop).
    """
    rows = population if max_year is None else population.filter(F.col("year") <= max_year)
    return (
        rows.join(crosswalk.select("county", "cz"), "county", "inner")
        .groupBy("cz", "year")
        .agg(sum0("population").alias("pop"))
    )


def zone_label_resolution(zone_pop: DataFrame, labels: DataFrame, max_year: int | None = 2023) -> DataFrame:
    """For each zone label, the zone with the largest population over all years.

    Ties go to the smaller zone id. Labels whose zones have no population row
    get no row. Result: (cz_label, cz).
    """
    rows = zone_pop if max_year is None else zone_pop.filter(F.col("year") <= max_year)
    totals = (
        rows.join(labels.select("cz", "cz_label").distinct(), "cz", "inner")
        .groupBy("cz_label", "cz")
        .agg(F.sum("pop").alias("total"))
    )
    w = Window.partitionBy("cz_label").orderBy(F.desc("total"), F.asc("cz"))
    return totals.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("cz_label", "cz")

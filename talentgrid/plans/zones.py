"""Counties to commuting zones, and human-readable zone labels.

A zone is named after its dominant city (or its few near-equal largest
cities); failing that, after the sorted list of its county names; failing
that, by number. Labels that several zones would share get the zone number
appended so that every zone label is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import integer_code, strip_suffix
from talentgrid.operators.checks import require_single_value

# Connecticut's eight old county codes and nine planning-region codes. Its
# counties were replaced by planning regions in 2022; both sets are mapped to
# one zone so that facts keyed by either set of codes find a label.
CONNECTICUT_CODES = [9001, 9003, 9005, 9007, 9009, 9011, 9013, 9015,
                     9110, 9120, 9130, 9140, 9150, 9160, 9170, 9180, 9190]

# State FIPS prefix of Alaska, whose boroughs are left out of the crosswalk.
ALASKA_PREFIX = "02"


def _base_crosswalk(county_zones: DataFrame, exclude_prefixes) -> DataFrame:
    df = county_zones
    for prefix in exclude_prefixes:
        df = df.filter(~F.col("geoid").startswith(prefix))
    return df.select(integer_code("geoid").alias("county"), F.col("cz20").alias("cz"),
                     *(["ord"] if "ord" in county_zones.columns else [])
                     ).filter(F.col("county").isNotNull())


def county_crosswalk(county_zones: DataFrame, exclude_prefixes=(ALASKA_PREFIX,),
                     alias_codes=CONNECTICUT_CODES) -> DataFrame:
    """County to zone without Alaska; all ``alias_codes`` mapped to one zone.

    ``county_zones`` must carry ``ord`` (stored order). When any remaining row
    has one of ``alias_codes``, those rows are replaced by one row per code,
    all in the zone of the earliest such row. Result: (county int, cz int).
    """
    base = _base_crosswalk(county_zones, exclude_prefixes)
    is_alias = F.coalesce(F.col("county").isin(alias_codes), F.lit(False))
    kept = base.filter(~is_alias).select("county", "cz")
    # One row holding the earliest alias row's zone (NULL when there is none),
    # fanned out to every alias code.
    chosen = base.filter(is_alias).agg(F.min_by("cz", "ord").alias("cz"))
    added = chosen.filter(F.col("cz").isNotNull()).select(
        F.explode(F.array(*[F.lit(c) for c in alias_codes])).alias("county"), "cz")
    return kept.unionByName(added).distinct()


def county_crosswalk_plain(county_zones: DataFrame, exclude_prefixes=(ALASKA_PREFIX,)) -> DataFrame:
    """Map-variant crosswalk: no alias override. Result: (county, cz)."""
    return _base_crosswalk(county_zones, exclude_prefixes).select("county", "cz").distinct()


def state_abbreviations(state_codes: DataFrame) -> DataFrame:
    """Distinct (state_code int, state_name, state) rows of the repeated state list."""
    return state_codes.select(integer_code("state_code").alias("state_fips"), "state_name",
                              "state").distinct()


def zone_city_labels(cities: DataFrame, state_codes: DataFrame, crosswalk: DataFrame,
                     ratio: int = 2, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Label each zone after its dominant city or near-equal largest cities.

    ``cities`` must carry ``ord``. Exact repeated rows count once (the earliest
    is kept); cities with NULL population are dropped. If the largest city has
    at least ``ratio`` times the second's population, it alone names the zone;
    otherwise every city with at least ``share`` (numerator, denominator) of
    the largest's population does, largest first, joined by ' & '. Ratios are
    compared in integer arithmetic. Result: (cz, city_label).
    """
    num, den = share
    distinct_cities = (
        cities.groupBy("city", "state_name", "county_fips", "population")
        .agg(F.min("ord").alias("ord"))
        .filter(F.col("population").isNotNull())
        .withColumn("county", integer_code("county_fips"))
    )
    states = state_abbreviations(state_codes).select("state_name", "state").distinct()
    located = (
        distinct_cities.join(crosswalk, "county", "inner")
        .join(F.broadcast(states), "state_name", "left")
        .withColumn("city_st", F.when(F.col("state").isNotNull(),
                                      F.concat_ws(", ", "city", "state")).otherwise(F.col("city")))
    )
    by_zone = Window.partitionBy("cz")
    ranked = (
        located.withColumn("rn", F.row_number().over(by_zone.orderBy(F.desc("population"), "ord")))
        .withColumn("top", F.max("population").over(by_zone))
        .withColumn("second", F.max(F.when(F.col("rn") == 2, F.col("population"))).over(by_zone))
    )
    dominant = F.col("second").isNotNull() & (F.col("top") >= F.lit(ratio) * F.col("second"))
    keep = F.when(dominant, F.col("rn") == 1).otherwise(
        F.col("population") * F.lit(den) >= F.col("top") * F.lit(num))
    return (
        ranked.filter(keep)
        .groupBy("cz")
        .agg(F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rn", "city_st"))), lambda s: s["city_st"]),
            " & ").alias("city_label"))
    )


def county_display_names(county_names: DataFrame, state_codes: DataFrame,
                         fallback_codes=CONNECTICUT_CODES, fallback_state: str = "CT") -> DataFrame:
    """(county, display) with display 'Name Co., ST', or NULL for unnamed counties.

    One trailing ' County' is removed. Each ``fallback_codes`` code absent from
    ``county_names`` gets 'Region <code>, <fallback_state>'.
    """
    states = state_abbreviations(state_codes).select("state_fips", "state").distinct()
    cleaned = strip_suffix("name", " County")
    named = (
        county_names.withColumn("county", integer_code("geoid"))
        .withColumn("state_fips", integer_code("statefp"))
        .join(F.broadcast(states), "state_fips", "left")
        .select("county", F.when(F.col("name").isNotNull(),
                                 F.when(F.col("state").isNotNull(),
                                        F.concat(cleaned, F.lit(" Co., "), F.col("state")))
                                 .otherwise(cleaned)).alias("display"))
    )
    if not fallback_codes:
        return named
    spark = county_names.sparkSession
    codes = spark.createDataFrame([(c,) for c in fallback_codes], "county int")
    missing = codes.join(named.select("county"), "county", "left_anti").select(
        "county", F.format_string(f"Region %d, {fallback_state}", F.col("county")).alias("display"))
    return named.unionByName(missing)


def zone_county_labels(crosswalk: DataFrame, display_names: DataFrame,
                       count_missing: bool = False) -> DataFrame:
    """Zone labels from the sorted distinct display names of its counties.

    'County: <name>' for one name, 'Counties: <a>, <b>' for several. With
    ``count_missing`` an unnamed county counts as one more distinct value for
    the singular/plural choice but is not listed. Zones without any named
    county get no row. Result: (cz, county_label).
    """
    per_zone = (
        crosswalk.join(display_names, "county", "left")
        .groupBy("cz")
        .agg(F.array_sort(F.collect_set("display")).alias("names"),
             F.max(F.col("display").isNull().cast("int")).alias("has_missing"))
    )
    n = F.size("names") + (F.col("has_missing") if count_missing else F.lit(0))
    listed = F.array_join("names", ", ")
    return (
        per_zone.filter(F.size("names") > 0)
        .select("cz", F.when(n == 1, F.concat(F.lit("County: "), listed))
                .otherwise(F.concat(F.lit("Counties: "), listed)).alias("county_label"))
    )


def zone_base_labels(crosswalk: DataFrame, city_labels: DataFrame, county_labels: DataFrame) -> DataFrame:
    """(cz, base_label): city label, else county label, else 'CZ <cz>'."""
    zones = crosswalk.select("cz").distinct()
    return (
        zones.join(city_labels, "cz", "left").join(county_labels, "cz", "left")
        .select("cz", F.coalesce("city_label", "county_label",
                                 F.concat(F.lit("CZ "), F.col("cz").cast("string"))).alias("base_label"))
    )


def zone_label_collisions(base_labels: DataFrame) -> DataFrame:
    """Zones whose base label is shared by other zones. Result: (cz, base_label, n_zones)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("base_label"))
    return base_labels.withColumn("n_zones", n).filter(F.col("n_zones") > 1)


def label_zones(crosswalk: DataFrame, city_labels: DataFrame, county_labels: DataFrame) -> DataFrame:
    """County to zone to unique zone label: (county, cz, cz_label).

    Every zone whose base label is shared by another zone gets ' (CZ <cz>)'
    appended. The job fails if a finished label still maps to two zones.
    """
    base = zone_base_labels(crosswalk, city_labels, county_labels)
    shared = F.count(F.lit(1)).over(Window.partitionBy("base_label")) > 1
    zone_labels = base.select(
        "cz", F.when(shared, F.format_string("%s (CZ %d)", F.col("base_label"), F.col("cz")))
        .otherwise(F.col("base_label")).alias("cz_label"))
    zone_labels = require_single_value(zone_labels, "cz_label", "cz", "cz_label", "zone labels")
    return crosswalk.join(zone_labels, "cz", "inner").select("county", "cz", "cz_label")

"""Nearest competitors: the institutions closest to each other among those that award the same programme.

The search is exact and never compares all institutions of a programme. Each
one first looks into the smallest grid cell around it that holds enough others,
which tells how far the nearest can be at most, and then into the cells within
that distance. Cells are cubes around points on a sphere, so poles and the
date line need no care. A crowded cell is only read by the few institutions
that lie apart from the crowd, which keeps the work proportional to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import sum0
from talentgrid.operators.checks import materialize_table

EARTH_KM = 6371.0
# Side of the largest cell, which holds the whole sphere, and the number of levels; each level's cells have a
# quarter of the side of the one above (13,000 km to about 200 m).
WIDEST_KM, LEVELS = 13_000.0, 9
AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places in degrees on a sphere, by the haversine formula, to the metre."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.round(2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half))), 3)


def programme_awards(completions: DataFrame) -> DataFrame:
    """(unitid, cip, completions, latitude, longitud) of the programmes awarded in the largest year.

    An institution with several places counts at the southernmost, then
    westernmost one; those without a valid place are left out.
    """
    latest = completions.agg(F.max("year")).first()[0]
    rows = completions.filter(F.col("year") == latest)
    valid = F.col("latitude").between(-90, 90) & F.col("longitud").between(-180, 180)
    places = (rows.filter(valid).groupBy("unitid").agg(F.min(F.struct("latitude", "longitud")).alias("place"))
              .select("unitid", "place.*"))
    awards = rows.groupBy("unitid", "cip").agg(sum0("cmplt_tot").alias("completions")).filter("completions > 0")
    return awards.join(places, "unitid")


def _side(level: Column) -> Column:
    return F.lit(WIDEST_KM) / F.pow(F.lit(4.0), level)


def _cells(points: DataFrame) -> DataFrame:
    """Every point once for each level, with the cell that holds it."""
    return points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumns(
        {f"c{a}": F.floor(F.col(a) / _side(F.col("level"))) for a in AXES})


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the competitors that ``pairs`` holds for each institution and programme."""
    order = Window.partitionBy("unitid", "cip").orderBy("distance_km", "competitor_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def programme_competitors(awards: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other institutions that award the same programme, or all if there are fewer.

    ``awards`` has one row per unitid and cip as from :func:`programme_awards`.
    Equal distances (to the metre) go to the smaller id. A programme that only
    one institution awards has no rows.
    """
    lat, lon = F.radians("latitude"), F.radians("longitud")
    spots = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = materialize_table(awards.withColumns({a: (c + 1) * EARTH_KM for a, c in spots.items()}), "programme_awards")
    # Of institutions at the same place only the smallest ids can be among the nearest of any other.
    at_place = Window.partitionBy("cip", "latitude", "longitud").orderBy("unitid")
    rivals = points.withColumn("n", F.row_number().over(at_place)).filter(F.col("n") <= k + 1).drop("n")
    cell = ["cip", "level", "cx", "cy", "cz"]
    listed = materialize_table(_cells(rivals), "programme_cells")
    others = listed.select(*cell, F.col("unitid").alias("competitor_id"), F.col("latitude").alias("lat2"),
                           F.col("longitud").alias("lon2"), F.col("completions").alias("competitor_completions"))

    def pairs(seekers: DataFrame) -> DataFrame:
        distance = great_circle_km(F.col("latitude"), F.col("longitud"), F.col("lat2"), F.col("lon2"))
        return (seekers.join(others, cell).filter(F.col("unitid") != F.col("competitor_id"))
                .withColumn("distance_km", distance))

    full = listed.groupBy(cell).count().filter((F.col("count") > k) | (F.col("level") == 0)).drop("count")
    own = ["unitid", "cip", "latitude", "longitud", *AXES]
    smallest = (_cells(points).join(full, cell).groupBy(own)
                .agg(F.max(F.struct("level", "cx", "cy", "cz")).alias("cell")).select(*own, "cell.*"))
    # A metre more, since distances are rounded. Cells are at least twice as wide, so few of them are near.
    reach = (_nearest(pairs(smallest), k).groupBy(own).agg((F.max("distance_km") + 0.001).alias("reach"))
             .withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(
                 F.log(F.lit(WIDEST_KM) / (2 * F.col("reach"))) / F.log(F.lit(4.0))).cast("int")))))
    for a in AXES:
        first, last = (F.floor(F.greatest(F.lit(0.0), F.least(F.lit(2 * EARTH_KM), end)) / _side(F.col("level")))
                       for end in (F.col(a) - F.col("reach"), F.col(a) + F.col("reach")))
        reach = reach.withColumn(f"c{a}", F.explode(F.sequence(first, last)))
    within = pairs(reach).filter(F.col("distance_km") <= F.col("reach"))
    return _nearest(within, k).select("unitid", "cip", "rank", "competitor_id", "distance_km", "competitor_completions")

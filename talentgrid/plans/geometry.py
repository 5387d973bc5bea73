"""Zone boundaries as table operations: vertices, clean rings, outlines and map features.

A boundary is ``array<array<array<array<double>>>>``: polygons, rings,
vertices, ordinates. Per-ring work (dropping repeated vertices, closing,
orienting, shoelace area) uses Spark's array higher-order functions on one
row per ring. Self-crossing detection joins each ring's edges to the edges
sharing a grid cell with them, so only nearby edges are tested, never all
pairs of a ring. Reprojection runs on exploded vertex rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.geo import to_albers, albers_inverse, segments_touch


def rings(shapes: DataFrame) -> DataFrame:
    """One row per stored ring: (cz20, polygon_index, ring_index, ring)."""
    polys = shapes.select("cz20", F.posexplode("geometry").alias("polygon_index", "polygon"))
    return polys.select("cz20", "polygon_index", F.posexplode("polygon").alias("ring_index", "ring"))


def vertices(shapes: DataFrame) -> DataFrame:
    """One row per stored vertex with its first two ordinates as x, y."""
    return rings(shapes).select(
        "cz20", "polygon_index", "ring_index",
        F.posexplode("ring").alias("vertex_index", "v")).select(
        "cz20", "polygon_index", "ring_index", "vertex_index",
        F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))


def reproject_boundaries(shapes: DataFrame) -> DataFrame:
    """Every stored vertex in longitude/latitude degrees (third ordinates dropped)."""
    return albers_inverse(vertices(shapes), "x", "y").select(
        "cz20", "polygon_index", "ring_index", "vertex_index", "lon", "lat")


def _pairs(ring: Column) -> Column:
    """Consecutive vertex pairs (a, b) of a ring, as an array of structs.

    Lambdas below only read their own arguments: an outer array referenced
    inside a lambda would be re-evaluated for every element.
    """
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def _shoelace(ring: Column) -> Column:
    """Signed area of a closed ring (positive when counter-clockwise)."""
    twice = F.aggregate(_pairs(ring), F.lit(0.0), lambda acc, p: acc + (
        p["a"][0] * p["b"][1] - p["b"][0] * p["a"][1]))
    return twice / 2


def _clean(ring: Column) -> Column:
    """First two ordinates, consecutive repeats dropped, closed."""
    flat = F.transform(ring, lambda v: F.slice(v, 1, 2))
    previous = F.concat(F.array(F.lit(None).cast("array<double>")), F.slice(flat, 1, F.greatest(F.size(flat) - 1, F.lit(0))))
    kept = F.filter(F.arrays_zip(flat.alias("v"), previous.alias("p")),
                    lambda z: z["p"].isNull() | (z["v"] != z["p"]))
    deduped = F.transform(kept, lambda z: z["v"])
    first, last = F.try_element_at(deduped, F.lit(1)), F.try_element_at(deduped, F.lit(-1))
    return F.when(first != last, F.concat(deduped, F.array(first))).otherwise(deduped)


def _edges(cleaned: DataFrame) -> DataFrame:
    """One row per edge of each cleaned ring: (keys..., m, i, x1, y1, x2, y2)."""
    return cleaned.select(
        "cz20", "polygon_index", "ring_index", (F.col("n_vertices") - 1).alias("m"),
        F.posexplode(_pairs(F.col("ring"))).alias("i", "e")
    ).select("cz20", "polygon_index", "ring_index", "m", "i",
             F.col("e")["a"][0].alias("x1"), F.col("e")["a"][1].alias("y1"),
             F.col("e")["b"][0].alias("x2"), F.col("e")["b"][1].alias("y2"))


def _crossing_rings(edges: DataFrame) -> DataFrame:
    """(ring keys) of rings where two non-consecutive edges share a point.

    Each ring is covered by a grid of about sqrt(m) x sqrt(m) cells; an edge
    is listed in every cell its bounding box overlaps, and edges are compared
    only with edges listed in the same cell.
    """
    ring_keys = ["cz20", "polygon_index", "ring_index"]
    w = Window.partitionBy(*ring_keys)
    framed = (
        edges.withColumn("minx", F.min(F.least("x1", "x2")).over(w))
        .withColumn("miny", F.min(F.least("y1", "y2")).over(w))
        .withColumn("span", F.greatest(F.max(F.greatest("x1", "x2")).over(w) - F.col("minx"),
                                       F.max(F.greatest("y1", "y2")).over(w) - F.col("miny")))
        .withColumn("cell", F.greatest(F.col("span") / F.ceil(F.sqrt(F.col("m"))), F.lit(1e-9)))
    )

    def cells(lo, hi, origin):
        return F.sequence(F.floor((lo - F.col(origin)) / F.col("cell")).cast("long"),
                          F.floor((hi - F.col(origin)) / F.col("cell")).cast("long"))

    listed = (
        framed.withColumn("cx", F.explode(cells(F.least("x1", "x2"), F.greatest("x1", "x2"), "minx")))
        .withColumn("cy", F.explode(cells(F.least("y1", "y2"), F.greatest("y1", "y2"), "miny")))
        .select(*ring_keys, "m", "i", "x1", "y1", "x2", "y2", "cx", "cy")
    )
    a, b = listed.alias("a"), listed.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ring_keys + ["cx", "cy"]]
    ai, bi, m = F.col("a.i"), F.col("b.i"), F.col("a.m")
    not_adjacent = (bi > ai + 1) & ~((ai == 0) & (bi == m - 1))
    pairs = a.join(b, cond, "inner").filter(not_adjacent)
    touching = pairs.filter(segments_touch(
        (F.col("a.x1"), F.col("a.y1"), F.col("a.x2"), F.col("a.y2")),
        (F.col("b.x1"), F.col("b.y1"), F.col("b.x2"), F.col("b.y2"))))
    return touching.select(*[F.col(f"a.{k}").alias(k) for k in ring_keys]).distinct()


def clean_rings(shapes: DataFrame) -> DataFrame:
    """Cleaned rings: (cz20, polygon_index, ring_index, n_vertices, area, self_crossing, ring).

    Repeated consecutive vertices are dropped, open rings closed, rings with
    fewer than 4 vertices dropped; the first ring of a polygon is made
    counter-clockwise and later rings clockwise, reversing while keeping the
    start vertex. ``area`` is the absolute shoelace area.
    """
    cleaned = (
        rings(shapes).withColumn("ring", _clean(F.col("ring")))
        .withColumn("n_vertices", F.size("ring"))
        .filter(F.col("n_vertices") >= 4)
        .withColumn("_signed", _shoelace(F.col("ring")))
    )
    wrong = F.when(F.col("ring_index") == 0, F.col("_signed") < 0).otherwise(F.col("_signed") > 0)
    oriented = cleaned.withColumn("ring", F.when(wrong, F.reverse("ring")).otherwise(F.col("ring")))
    crossing = _crossing_rings(_edges(oriented)).withColumn("self_crossing", F.lit(True))
    return (
        oriented.join(crossing, ["cz20", "polygon_index", "ring_index"], "left")
        .select("cz20", "polygon_index", "ring_index", F.col("n_vertices").cast("int").alias("n_vertices"),
                F.abs("_signed").alias("area"),
                F.coalesce("self_crossing", F.lit(False)).alias("self_crossing"), "ring")
    )


def _undirected_edges(cleaned: DataFrame) -> DataFrame:
    """(cz20, x1, y1, x2, y2) of every ring edge, with its endpoints in (x, y) order."""
    e = _edges(cleaned)
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") <= F.col("y2")))
    return e.select(
        "cz20", F.when(first, F.col("x1")).otherwise(F.col("x2")).alias("x1"),
        F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("y1"),
        F.when(first, F.col("x2")).otherwise(F.col("x1")).alias("x2"),
        F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("y2"))


def outline_edges(cleaned: DataFrame) -> DataFrame:
    """Edges that belong to exactly one ring: the outline of all zones together.

    Each edge is undirected, written with its endpoints in (x, y) order.
    """
    return (_undirected_edges(cleaned).groupBy("x1", "y1", "x2", "y2").count()
            .filter(F.col("count") == 1).drop("count"))


def bordering_zones(cleaned: DataFrame) -> DataFrame:
    """(cz20, neighbour) of different zones whose rings have an edge in common, both ways round."""
    edges = _undirected_edges(cleaned).distinct()
    return (edges.join(edges.withColumnRenamed("cz20", "neighbour"), ["x1", "y1", "x2", "y2"])
            .filter("cz20 <> neighbour").select("cz20", "neighbour").distinct())


def lonlat_geometry(cleaned: DataFrame) -> DataFrame:
    """(cz20, geometry) with cleaned rings converted to [lon, lat], polygons in input order."""
    verts = cleaned.select("cz20", "polygon_index", "ring_index",
                           F.posexplode("ring").alias("vertex_index", "v")).select(
        "cz20", "polygon_index", "ring_index", "vertex_index",
        F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))
    projected = albers_inverse(verts, "x", "y")
    ring_rows = projected.groupBy("cz20", "polygon_index", "ring_index").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("vertex_index", F.array("lon", "lat")))),
                    lambda s: s["col2"]).alias("ring"))
    poly_rows = ring_rows.groupBy("cz20", "polygon_index").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ring_index", "ring"))),
                    lambda s: s["ring"]).alias("polygon"))
    return poly_rows.groupBy("cz20").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("polygon_index", "polygon"))),
                    lambda s: s["polygon"]).alias("geometry"))


# Class breaks of the zone map, lower bound inclusive, per metric.
MAP_BREAKS = {
    "target_job_posting": [1000, 5000, 20000, 50000],
    "pct_green": [20, 25, 30, 35],
    "per1000": [30, 50, 80, 120],
}


def class_of(value: Column, breaks: list[float]) -> Column:
    """Number of breaks at or below ``value`` (0 .. len(breaks)); NULL stays NULL."""
    count = sum(((value >= F.lit(b)).cast("int") for b in breaks), F.lit(0))
    return F.when(value.isNotNull(), count)


def class_labels(breaks: list[float]) -> list[str]:
    """'< b0', 'b0 – b1', ..., '≥ bk' with plain numbers."""
    def fmt(b):
        return str(int(b)) if float(b).is_integer() else str(b)
    labels = [f"< {fmt(breaks[0])}"]
    labels += [f"{fmt(lo)} – {fmt(hi)}" for lo, hi in zip(breaks, breaks[1:])]
    labels.append(f"≥ {fmt(breaks[-1])}")
    return labels


def label_of(cls: Column, breaks: list[float]) -> Column:
    return F.when(cls.isNotNull(),
                  F.element_at(F.array(*[F.lit(s) for s in class_labels(breaks)]), cls + 1))


def feature_ids(metrics: DataFrame) -> Column:
    """Feature number within each year, from 1 in ascending zone order."""
    return F.row_number().over(Window.partitionBy("year").orderBy("cz20"))


def zone_map_classes(metrics: DataFrame, breaks: dict[str, list[float]] = MAP_BREAKS) -> DataFrame:
    """Feature ids, classes and class labels of zone-year metrics."""
    t, p, r = breaks["target_job_posting"], breaks["pct_green"], breaks["per1000"]
    with_cls = metrics.select(
        "cz20", "year", feature_ids(metrics).cast("int").alias("feature_id"),
        class_of(F.col("target_job_posting"), t).alias("target_class"),
        class_of(F.col("pct_green"), p).alias("pct_class"),
        class_of(F.col("per1000"), r).alias("rate_class"))
    return with_cls.select(
        "cz20", "year", "feature_id", "target_class", label_of(F.col("target_class"), t).alias("target_label"),
        "pct_class", label_of(F.col("pct_class"), p).alias("pct_label"),
        "rate_class", label_of(F.col("rate_class"), r).alias("rate_label"))


def zone_geometry(shapes: DataFrame) -> DataFrame:
    """(cz20, geometry) of every zone in ``shapes``; empty if no ring of the zone is left after cleaning."""
    left = lonlat_geometry(clean_rings(shapes))
    none = F.array().cast(left.schema["geometry"].dataType)
    return (shapes.select("cz20").distinct().join(left, "cz20", "left")
            .select("cz20", F.coalesce("geometry", none).alias("geometry")))


def zone_layer_features(metrics: DataFrame, geometry: DataFrame) -> DataFrame:
    """Zone-year metrics with the zone's cleaned lon/lat geometry, repeated per year."""
    return (
        metrics.withColumn("feature_id", feature_ids(metrics).cast("int"))
        .join(geometry, "cz20", "inner")
        .select("cz20", "year", "feature_id", "total_postings", "target_job_posting", "pop",
                "pct_green", "per1000", "geometry")
    )


def locate_points(points: DataFrame, shapes: DataFrame, strip_m: float = 5000.0) -> DataFrame:
    """``location_zone`` of each distinct (latitude, longitud) of ``points`` inside a zone's shape.

    A point is in a polygon if the line north of it crosses the polygon's
    edges an odd number of times, and in a zone if it is in one of its
    polygons; of several zones the smallest counts. Points and edges meet in
    north-south strips, so a point is only tested against edges near its line.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitud").between(-180, 180)
    x, y = to_albers(F.col("longitud"), F.col("latitude"))
    places = (points.filter(valid).select("latitude", "longitud").distinct().withColumns({"px": x, "py": y})
              .withColumn("strip", F.floor(F.col("px") / strip_m)))
    closed = F.filter("ring", lambda v: v.isNotNull())
    closed = F.concat(closed, F.slice(closed, 1, 1))
    edges = (rings(shapes).filter("size(ring) > 2").select("cz20", "polygon_index", F.explode(_pairs(closed)).alias("e"))
             .select("cz20", "polygon_index", *[F.col("e")[end][i].alias(f"{end}{i}") for end in "ab" for i in (0, 1)])
             .filter("a0 <> b0")
             .withColumn("strip", F.explode(F.sequence(F.floor(F.least("a0", "b0") / strip_m),
                                                       F.floor(F.greatest("a0", "b0") / strip_m)))))
    crossed = ((F.col("a0") <= F.col("px")) != (F.col("b0") <= F.col("px"))) & (
        F.col("a1") + (F.col("px") - F.col("a0")) * (F.col("b1") - F.col("a1")) / (F.col("b0") - F.col("a0"))
        > F.col("py"))
    return (places.join(edges, "strip").filter(crossed).groupBy("latitude", "longitud", "cz20", "polygon_index").count()
            .filter("count % 2 = 1").groupBy("latitude", "longitud").agg(F.min("cz20").alias("location_zone")))


def institution_zone_by_location(completions: DataFrame, shapes: DataFrame, labels: DataFrame) -> DataFrame:
    """Zone of each institution's location beside the zone of its county, and whether they agree."""
    sites = (completions.filter("latitude IS NOT NULL AND longitud IS NOT NULL")
             .select("unitid", F.col("countycd").alias("county"), "latitude", "longitud").distinct())
    counties = labels.select("county", F.col("cz").alias("county_zone"))
    return (sites.join(locate_points(sites, shapes), ["latitude", "longitud"], "left").join(counties, "county", "left")
            .select("unitid", "county", "latitude", "longitud", "location_zone", "county_zone",
                    (F.col("location_zone") == F.col("county_zone")).alias("agrees")))

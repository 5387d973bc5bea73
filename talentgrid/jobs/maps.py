"""Jobs for the map layers: zone boundaries, yearly zone layers and institution points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.jobs.context import Inputs
from talentgrid.operators.checks import materialize_table
from talentgrid.plans import geometry as geo
from talentgrid.plans import outline
from talentgrid.plans import supply as supply_plans
from talentgrid.session import run_folder
from talentgrid.sinks.geojson import feature_json, write_feature_collections


def reproject_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Every stored boundary vertex in longitude and latitude."""
    return geo.reproject_boundaries(Inputs(spark, root).table("zone_shapes"))


def clean_rings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, closed and oriented boundary rings with area and self-crossing flag."""
    return geo.clean_rings(Inputs(spark, root).table("zone_shapes"))


def zone_outline_edges(spark: SparkSession, root: str) -> DataFrame:
    """Outline of all zones dissolved together, as edges of exactly one ring."""
    return geo.outline_edges(clean_rings(spark, root))


def zone_map_classes(spark: SparkSession, root: str) -> DataFrame:
    """Feature ids, map classes and class labels of the zone-year metrics."""
    return geo.zone_map_classes(Inputs(spark, root).zone_year_metrics)


def _zone_features(inputs: Inputs) -> DataFrame:
    shapes = geo.zone_geometry(inputs.table("zone_shapes"))
    metrics = inputs.zone_year_metrics
    return geo.zone_layer_features(metrics, shapes)


def zone_layer_features(spark: SparkSession, root: str) -> DataFrame:
    """Zone-year metrics with each zone's cleaned lon/lat boundary, repeated per year."""
    return _zone_features(Inputs(spark, root))


def zone_layer(spark: SparkSession, root: str) -> DataFrame:
    """Yearly zone layers: one GeoJSON FeatureCollection per year.

    Returns one row per feature (year, feature_id, cz20, feature text); the
    collections are written under a fresh folder, one file per year.
    """
    rows = materialize_table(zone_layer_rows(Inputs(spark, root)), "zone_features")
    write_feature_collections(rows, f"{run_folder(spark, 'zone_layer')}/geojson", "year", order="feature_id")
    return rows


def zone_layer_rows(inputs: Inputs) -> DataFrame:
    """(year, feature_id, cz20, feature) of the yearly zone layers."""
    feats = _zone_features(inputs)
    classes = geo.zone_map_classes(inputs.zone_year_metrics).drop("feature_id")
    props = ["CZ20", "YEAR", "total_postings", "target_job_posting", "pop", "pct_green", "per1000",
             "target_class", "target_label", "pct_class", "pct_label", "rate_class", "rate_label"]
    return (feats.join(classes, ["cz20", "year"], "left")
            .withColumn("CZ20", F.col("cz20")).withColumn("YEAR", F.col("year"))
            .select("year", "feature_id", "cz20",
                    feature_json("MultiPolygon", F.col("geometry"), props, F.col("feature_id"))
                    .alias("feature")))


def institution_points(inputs: Inputs) -> DataFrame:
    summary = supply_plans.institution_location_summary(inputs.completions, inputs.canonical_names,
                                                        inputs.labels)
    return supply_plans.institution_points(summary)


def institution_layer(spark: SparkSession, root: str) -> DataFrame:
    """Institution points per year, also written as GeoJSON: a feature collection for each year."""
    points = materialize_table(institution_points(Inputs(spark, root)), "institution_points")
    write_feature_collections(institution_features(points), f"{run_folder(spark, 'institution_layer')}/geojson", "year")
    return points


def institution_features(points: DataFrame) -> DataFrame:
    """(year, feature) of institution points."""
    props = ["year", "unitid", "instnm", "county", "cz_label", "inst_cmplt_tot", "inst_green_cmplt_tot",
             "inst_perc_green_tot", "symbol_size"]
    return points.select("year", feature_json("Point", F.array("lon", "lat"), props).alias("feature"))


def institution_share_bands(spark: SparkSession, root: str) -> DataFrame:
    """The legend band of every institution point by its share of target completions."""
    return supply_plans.share_bands(institution_points(Inputs(spark, root)))


def institution_popup_fields(spark: SparkSession, root: str) -> DataFrame:
    """Display strings for institution pop-ups."""
    return supply_plans.popup_fields(institution_points(Inputs(spark, root)))


def institution_zone_by_location(spark: SparkSession, root: str) -> DataFrame:
    """The zone in which each institution lies by its coordinates, checked against its county's zone."""
    inputs = Inputs(spark, root)
    return geo.institution_zone_by_location(inputs.table("completions"), inputs.table("zone_shapes"), inputs.labels)


def national_outline(spark: SparkSession, root: str) -> DataFrame:
    """All zones merged into closed polygons with holes, also written as one GeoJSON file."""
    zones = Inputs(spark, root).table("zone_shapes").select(F.lit("nation").alias("outline"), "geometry")
    pieces = materialize_table(outline.lonlat_outline(outline.merge_regions(zones)), "national_outline")
    features = pieces.select("outline", "part", feature_json("Polygon", F.col("geometry"), ["part", "area"]).alias("feature"))
    write_feature_collections(features, f"{run_folder(spark, 'national_outline')}/geojson", "outline", order="part")
    return pieces.select("part", "area", "n_holes", "geometry")

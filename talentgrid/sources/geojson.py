"""Reader for zone boundaries delivered as GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.sources.tables import GEOMETRY

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def _features_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """Features of files that hold one feature per line (as this library writes them), whatever their spacing."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    text = F.regexp_replace(F.col("value"), r"^\s*,|,\s*$", "")
    return lines.select(F.from_json(text, _FEATURE).alias("f")).select("f.*").filter(F.col("type") == "Feature")


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """(feature, year) of collections with one feature on each line: its text, and the year among its properties."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    text = F.regexp_replace(F.col("value"), r"^\s*,|,\s*$", "")
    return (lines.select(text.alias("feature")).filter(F.get_json_object("feature", "$.type") == "Feature")
            .select("feature", F.coalesce(F.get_json_object("feature", "$.properties.year"),
                                          F.get_json_object("feature", "$.properties.YEAR")).cast("int").alias("year")))


def _features_from_documents(spark: SparkSession, path: str) -> DataFrame:
    """Features of arbitrary FeatureCollection files, one document per file."""
    schema = T.StructType([T.StructField("features", T.ArrayType(_FEATURE))])
    docs = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return docs.select(F.explode("features").alias("f")).select("f.*")


def _features_cut_apart(spark: SparkSession, path: str) -> DataFrame:
    """Features of collections of any size and on any number of lines, each file read by several tasks.

    Files are cut at the type of each feature, which must be its first member.
    What does not read as a feature then fails the job, so none is lost.
    """
    mark = '"Feature"'
    pieces = spark.read.option("recursiveFileLookup", True).option("lineSep", mark).text(path)
    # Every piece but a file's first one is the rest of a feature, then the start of the next one.
    pieces = pieces.filter(~F.col("value").rlike(r'(?s)^\s*\{.*"FeatureCollection"'))
    feature = F.from_json(F.concat(F.lit('{"type":' + mark), F.col("value")), _FEATURE)
    wrong = F.raise_error(F.lit(f"{path}: a feature does not begin with its type; read it as a document"))
    return (pieces.select(feature.alias("f"))
            .select(F.when(F.col("f.geometry").isNull() & F.col("f.properties").isNull(), wrong).otherwise(F.col("f")).alias("f"))
            .select("f.*"))


def read_boundaries(spark: SparkSession, path: str, id_property: str = "cz20",
                    one_feature_per_line: bool = False, type_first: bool = False) -> DataFrame:
    """One row per feature: (cz20 int, geometry as polygon/ring/vertex/ordinate arrays).

    Coordinates are read as text and parsed by geometry type, so Polygon and
    MultiPolygon features (arrays of different depth) share one column.
    ``one_feature_per_line`` lets Spark split large files that are laid out so,
    and ``type_first`` those of any layout whose features begin with their type.
    Raises ``ValueError`` if there is no feature.
    """
    read = _features_from_lines if one_feature_per_line else _features_cut_apart if type_first else _features_from_documents
    feats = read(spark, path)
    if feats.isEmpty():
        raise ValueError(f"no GeoJSON features in {path}")
    coords = F.col("geometry.coordinates")
    geometry = (F.when(F.col("geometry.type") == "MultiPolygon", F.from_json(coords, GEOMETRY))
                .when(F.col("geometry.type") == "Polygon",
                      F.array(F.from_json(coords, T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))))))
    return feats.select(F.col("properties")[id_property].cast("int").alias(id_property),
                        geometry.alias("geometry"))

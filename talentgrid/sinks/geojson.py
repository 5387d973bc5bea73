"""GeoJSON features, grouped by a key (such as the year).

Each collection is written by one task as a text file: an opening line, one
feature per line and a closing line, so it parses as a single GeoJSON
document while readers can still split it by line. Keys with very many
features get several collections. Features are serialised with ``to_json`` on
the executors; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

OPEN = '{"type":"FeatureCollection","features":['
CLOSE = "]}"


def feature_json(geometry_type: str, coordinates: Column, properties: list[str],
                 feature_id: Column | None = None) -> Column:
    """One GeoJSON feature as text; NULL properties are written as null."""
    fields = [F.lit("Feature").alias("type")]
    if feature_id is not None:
        fields.append(feature_id.alias("id"))
    fields.append(F.struct(*[F.col(p) for p in properties]).alias("properties"))
    fields.append(F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
                  .alias("geometry"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def write_feature_collections(features: DataFrame, path: str, key: str, feature: str = "feature",
                              order: str | None = None, most: int = 100_000) -> str:
    """Write a FeatureCollection for every ``key`` value under ``path/<key>=<value>/``.

    ``features`` holds the key, the feature text column and optionally an
    ``order`` column fixing the feature order within a collection. A key with
    more than ``most`` features gets several collections of about that size,
    in folders ``part=0``, ``part=1`` and so on, so no task writes more. The
    opening and closing lines are emitted by a collection's first and last
    feature rows, inside the same window partition, so every line of a
    collection is in one task and one file. Pass stored features, as they are read twice.
    """
    sizes = features.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("_parts"))
    collection = [key, "part"]
    w = Window.partitionBy(*collection)
    seq = F.row_number().over(w.orderBy(F.col(order) if order else F.col(feature)))
    rows = (features.join(F.broadcast(sizes), key)
            .withColumn("part", F.pmod(F.xxhash64(feature), F.col("_parts")).cast("int"))
            .select(*collection, feature, seq.cast("long").alias("_seq"), F.count(F.lit(1)).over(w).alias("_n")))
    body = F.when(F.col("_seq") > 1, F.concat(F.lit(","), F.col(feature))).otherwise(F.col(feature))
    lines = F.array(
        F.struct(F.lit(0).cast("long").alias("pos"), F.lit(OPEN).alias("value"),
                 (F.col("_seq") == 1).alias("keep")),
        F.struct(F.col("_seq").alias("pos"), body.alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit(2**62).cast("long").alias("pos"), F.lit(CLOSE).alias("value"),
                 (F.col("_seq") == F.col("_n")).alias("keep")),
    )
    exploded = rows.select(*collection, F.explode(F.filter(lines, lambda x: x["keep"])).alias("l")).select(
        *collection, "l.pos", "l.value")
    (exploded.repartition(*collection).sortWithinPartitions(*collection, "pos").select(*collection, "value")
     .write.partitionBy(*collection).text(path))
    return path

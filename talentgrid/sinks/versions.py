"""Data sets at fixed places whose content is replaced as a whole.

A place is a folder. Each run writes its files into a new folder below it and
then adds one line to the place's list of versions. That single small file is
the switch: until it is there readers see the old version, afterwards the new
one, and a run that stops halfway changes nothing. A version names its parts,
so a part can be replaced while the files of the others stay in use. Nothing
is overwritten or deleted; :func:`superseded_folders` lists what no longer
belongs to the current version. One writer at a time may publish to a place.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.session import unique_name
from talentgrid.sinks.writers import read_csv, read_partition, write_csv
from talentgrid.sources.geojson import read_feature_lines

_VERSIONS = ("version long, form string, schema string, source string, "
             "parts array<struct<part: string, path: string>>")


@dataclass(frozen=True)
class Version:
    """What a place holds: the folder of every part, their ``form`` and schema, and what they were made from."""

    form: str
    schema: str
    source: str | None = None
    parts: dict[str, str] = field(default_factory=dict)
    number: int = 0


def _listed(spark: SparkSession, place: str) -> DataFrame | None:
    try:
        return spark.read.schema(_VERSIONS).json(f"{place}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, place: str) -> Version | None:
    """The latest version at ``place``, or None if nothing was published there."""
    listed = _listed(spark, place)
    last = None if listed is None else listed.orderBy(F.desc("version")).first()
    if last is None:
        return None
    return Version(last["form"], last["schema"], last["source"], {p["part"]: p["path"] for p in last["parts"]},
                   last["version"])


def switch_to(spark: SparkSession, place: str, version: Version) -> None:
    """Make ``version`` the current one of ``place``; its files are complete by now."""
    before = current_version(spark, place)
    row = (before.number + 1 if before else 1, version.form, version.schema, version.source,
           sorted(version.parts.items()))
    spark.createDataFrame([row], _VERSIONS).coalesce(1).write.mode("append").json(f"{place}/versions")


def new_folder(place: str) -> str:
    """An unused folder for the files of the next version."""
    return f"{place}/{unique_name('data')}"


def publish(df: DataFrame, place: str, write: Callable[[DataFrame, str], object], form: str = "parquet",
            source: str | None = None) -> DataFrame:
    """As :func:`replace`, and return what ``place`` holds, read back."""
    replace(df, place, write, form, source)
    return read_published(df.sparkSession, place)


def replace(df: DataFrame, place: str, write: Callable[[DataFrame, str], object], form: str = "parquet",
            source: str | None = None) -> None:
    """Replace what ``place`` holds by ``df``, written by ``write(df, folder)``.

    ``form`` is how the files are read: parquet, csv, by_key (folders of
    :func:`write_key_folders`) or features (GeoJSON with a feature on each line).
    """
    folder = new_folder(place)
    write(df, folder)
    switch_to(df.sparkSession, place, Version(form, df.schema.json(), source, {"all": folder}))


def publish_csv(df: DataFrame, place: str) -> DataFrame:
    """Publish ``df`` as CSV part files, each with a header, and NA for missing values."""
    return publish(df, place, lambda rows, folder: write_csv(rows, folder, single_file=False), "csv")


def publish_parquet(df: DataFrame, place: str) -> DataFrame:
    """Publish ``df`` as a compressed Parquet snapshot."""
    return publish(df, place, lambda rows, folder: rows.write.option("compression", "gzip").parquet(folder))


def read_published(spark: SparkSession, place: str, key: str | None = None, value: object = None) -> DataFrame:
    """The rows that ``place`` holds now; ``key`` and ``value`` read one folder of a by_key data set."""
    version = current_version(spark, place)
    if version is None:
        raise FileNotFoundError(f"nothing was published at {place}")
    schema, paths = T.StructType.fromJson(json.loads(version.schema)), [*version.parts.values()]
    if not paths:
        return spark.createDataFrame([], schema)
    if version.form == "by_key":
        return read_partition(spark, paths[0], schema, key, value)
    if version.form == "csv":
        return read_csv(spark, paths[0], schema)
    if version.form == "features":
        return read_feature_lines(spark, paths[0])
    return spark.read.schema(schema).parquet(*paths)


def replace_parts(df: DataFrame, place: str, part: str, replaced: list) -> DataFrame:
    """Replace the parts ``replaced`` of ``place`` by the rows of ``df`` with those values in column ``part``.

    All other parts keep their files. A part without rows is removed. Returns
    all that ``place`` holds afterwards.
    """
    spark, folder = df.sparkSession, new_folder(place)
    before = current_version(spark, place)
    kept = {p: path for p, path in before.parts.items() if p not in {str(r) for r in replaced}} if before else {}
    name = f"by_{part}"
    (df.withColumn(name, F.coalesce(F.col(part).cast("string"), F.lit("None"))).hint("rebalance", name)
     .write.partitionBy(name).parquet(folder))
    written = spark.read.schema(df.schema).parquet(folder)
    filled = {str(r[0]) for r in written.select(part).distinct().collect()}
    if extra := filled - {str(r) for r in replaced}:
        raise ValueError(f"rows outside the parts to replace: {sorted(extra)}")
    added = {p: f"{folder}/{name}={p}" for p in filled}
    switch_to(spark, place, Version("parquet", df.schema.json(), None, kept | added))
    return read_published(spark, place)


def superseded_folders(spark: SparkSession, place: str) -> DataFrame:
    """(path) of the folders that earlier versions used and the current one does not."""
    listed = _listed(spark, place)
    if listed is None:
        return spark.createDataFrame([], "path string")
    paths = listed.select("version", F.explode("parts.path").alias("path"))
    last = listed.agg(F.max("version").alias("version"))
    return paths.select("path").distinct().join(paths.join(last, "version").select("path"), "path", "left_anti")

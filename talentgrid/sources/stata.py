"""Reader for completions delivered as labelled statistical-package (Stata) files.

Files are listed with Spark and decoded on the executors, in parallel per
file and in row chunks within a file, by pandas' Stata reader. Stata has no
missing string, and stores an empty string in its place, so empty text reads
as NULL. Value labels are read from the same files as a second table; a
label set is reported under its own name, which is the labelled variable's
name for files written the usual way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from talentgrid.sources.ingest import list_files

LABEL_SCHEMA = "variable string, code int, label string"
_CHUNK_ROWS = 20_000


def _open(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem().open_input_file("/" + uri[len("file:"):].lstrip("/"))
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _pandas_type(t: T.DataType) -> str:
    return {T.LongType: "Int64", T.IntegerType: "Int32", T.ShortType: "Int16",
            T.DoubleType: "float64", T.StringType: "object"}[type(t)]


def _conform(chunk: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    out = {}
    for f in schema.fields:
        s = chunk[f.name] if f.name in chunk.columns else pd.Series([None] * len(chunk))
        if isinstance(f.dataType, T.StringType):
            s = s.astype(object).where(s.notna() & (s.astype(str) != ""), None)
        elif isinstance(f.dataType, T.DoubleType):
            s = s.astype("float64")
        else:
            s = pd.to_numeric(s).round().astype(_pandas_type(f.dataType))
        out[f.name] = s.reset_index(drop=True)
    return pd.DataFrame(out)


def read_stata_files(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every ``*.dta`` file under ``root`` with the declared ``schema``."""
    files = list_files(spark, root, "*.dta")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                with _open(uri) as handle:
                    reader = pd.read_stata(handle, convert_categoricals=False, chunksize=_CHUNK_ROWS)
                    for chunk in reader:
                        yield _conform(chunk, schema)

    # One file per task where possible: a file is decoded in row chunks, so
    # its size does not bound memory, and files spread evenly over the tasks.
    tasks = 4 * spark.sparkContext.defaultParallelism
    return files.repartition(tasks).mapInPandas(decode, schema)


def read_stata_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (variable, code, label) value labels stored in the ``*.dta`` files."""
    files = list_files(spark, root, "*.dta")

    def labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                with _open(uri) as handle:
                    with pd.io.stata.StataReader(handle) as reader:
                        sets = reader.value_labels()
                # Label sets are named after the variable they label.
                rows = [(name, int(code), text) for name, mapping in sets.items()
                        for code, text in mapping.items()]
                yield pd.DataFrame(rows, columns=["variable", "code", "label"]).astype(
                    {"code": "int32"})

    return files.mapInPandas(labels, LABEL_SCHEMA).distinct()

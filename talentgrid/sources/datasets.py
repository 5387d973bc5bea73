"""Reading published Parquet data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned_dataset(spark: SparkSession, root: str, file_column: str | None = None) -> DataFrame:
    """Every Parquet file under ``root``, columns merged by name.

    Partition columns are restored from ``key=value`` folder names; a column
    missing from some files reads as NULL there. With ``file_column`` each
    row carries the path of its source file. Fails when ``root`` holds no
    Parquet file.
    """
    try:
        df = spark.read.option("mergeSchema", True).parquet(root)
    except Exception as exc:  # an empty or missing folder has no schema to infer
        raise FileNotFoundError(f"no Parquet files under {root}") from exc
    if not df.inputFiles():
        raise FileNotFoundError(f"no Parquet files under {root}")
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df

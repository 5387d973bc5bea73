"""Stored row order as an explicit column.

Several rules of the pipelines depend on the order rows were delivered in
("the first row", "the earliest such row", "ties go to the earlier row").
Spark keeps no order across a shuffle, so the position is captured at the
scan from Parquet's hidden ``_metadata`` column: the file's rank among the
input files (by path) in the high bits and the row's index inside the file
in the low 40 bits. The value is a plain long, which keeps ``min_by`` and
window ordering inside hash aggregation and code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table

_ROW_BITS = 40


def with_stored_order(df: DataFrame, name: str = "ord") -> DataFrame:
    """Add ``name``: the row's stored position, increasing in delivery order.

    ``df`` must come straight from a file scan.
    """
    meta = df.select("*", F.col("_metadata.row_index").alias("_row"),
                     F.col("_metadata.file_path").alias("_file"))
    if len(df.inputFiles()) <= 1:
        return meta.withColumn(name, F.col("_row")).drop("_row", "_file")
    # The files are ranked by the very paths that the rows carry: other listings write them differently.
    ranks = materialize_table(
        df.select(F.col("_metadata.file_path").alias("_file")).distinct()
        .withColumn("_file_rank", F.row_number().over(Window.orderBy("_file")).cast("long")), "file_order")
    joined = meta.join(ranks, "_file")
    return (
        joined.withColumn(
            name,
            F.shiftleft("_file_rank", _ROW_BITS) + F.col("_row"),
        ).drop("_row", "_file", "_file_rank")
    )

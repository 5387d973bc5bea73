"""Writers for the published outputs.

Every writer returns the written data read back under the declared schema,
so callers continue from the stored copy (short lineage, no recomputation)
and tests can check round trips. Writers never remove existing data: the
default mode fails when the target exists, and jobs write into fresh run
folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.session import few_listing_tasks, unpacked_partitions


def write_csv(df: DataFrame, path: str, na: str = "NA", single_file: bool = True,
              mode: str = "errorifexists") -> DataFrame:
    """Write CSV with a header row and ``na`` for missing values; return it read back.

    ``single_file`` coalesces to one task, which suits report-sized outputs;
    large exports should pass ``False`` and get one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("nullValue", na)
     .option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return read_csv(df.sparkSession, path, df.schema, na)


def read_csv(spark, path: str, schema, na: str = "NA") -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("nullValue", na)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_snapshot(df: DataFrame, path: str, compression: str = "gzip",
                   mode: str = "errorifexists") -> DataFrame:
    """One compressed Parquet snapshot of ``df``; return it read back."""
    df.write.mode(mode).option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def partition_key(c: str, prefix_chars: int = 48) -> Column:
    """A short, folder-safe key for the value of column ``c``.

    Free-text keys (zone labels, institution names) can be longer than a
    file name may be and hold characters that need escaping. The key keeps a
    readable prefix (letters and digits, other runs as '_') and appends a
    64-bit hash of the full value, so distinct values get distinct folders.
    """
    prefix = F.regexp_replace(F.substring(F.col(c), 1, prefix_chars), r"[^A-Za-z0-9]+", "_")
    return F.when(F.col(c).isNotNull(),
                  F.concat(prefix, F.lit("-"), F.lower(F.hex(F.xxhash64(F.col(c))))))


PART_COLUMN = "part_key"


def write_partitioned(df: DataFrame, path: str, key: str, compression: str = "gzip",
                      mode: str = "errorifexists") -> DataFrame:
    """A Parquet data set with one folder per ``key`` value; return it read back."""
    write_key_folders(df, path, key, compression, mode)
    return read_partition(df.sparkSession, path, df.schema)


def write_key_folders(df: DataFrame, path: str, key: str, compression: str = "gzip",
                      mode: str = "errorifexists") -> None:
    """Write a Parquet data set with one folder per ``key`` value, without listing its many folders afterwards.

    Folders are named by :func:`partition_key` of the value (column
    ``part_key``); the value itself stays in the files. Rows are rebalanced
    on the key first: adaptive execution splits a key holding a large share
    of the rows across several tasks (several files in its folder), and the
    rows of a small key share a task, so neither a hot key nor many small keys
    produce one file per task per key. Making the folders takes longer than
    writing their rows, so tasks are not packed by size.
    """
    keyed = df.withColumn(PART_COLUMN, partition_key(key))
    with unpacked_partitions(df.sparkSession):
        (keyed.hint("rebalance", PART_COLUMN).write.mode(mode).option("compression", compression)
         .partitionBy(PART_COLUMN).parquet(path))


def read_partition(spark, path: str, schema, key: str | None = None, value=None) -> DataFrame:
    """Read a data set written by :func:`write_partitioned`, optionally one key's folder.

    With ``key`` and ``value`` only the matching folder is listed and read,
    then rows are matched on the exact value.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(PART_COLUMN, T.StringType())])
    if key is None:
        with few_listing_tasks(spark):
            return spark.read.schema(full).parquet(path).drop(PART_COLUMN)
    wanted = F.lit(value).cast(schema[key].dataType)
    probe = spark.range(1).select(wanted.alias(key)).select(partition_key(key)).first()[0]
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(f"{path}/{PART_COLUMN}={probe}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no row has this value
    return df.filter((F.col(PART_COLUMN) == F.lit(probe)) & (F.col(key) == wanted)).drop(PART_COLUMN)


def publish_table(df: DataFrame, name: str, path: str, order_by: list[str],
                  analyze_columns: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a table stored at ``path``, clustered on ``order_by``.

    Rows are range-partitioned and sorted on the lookup keys, so each file
    covers a narrow key range and Parquet min/max statistics let lookups skip
    the rest. Table and column statistics are refreshed for the optimizer.
    """
    spark = df.sparkSession
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
     .write.mode("errorifexists").option("path", path).format("parquet").saveAsTable(name))
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    cols = analyze_columns if analyze_columns is not None else order_by
    if cols:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(cols)}")
    return spark.table(name)


def profile(df: DataFrame, table_name: str, year_col: str = "year") -> DataFrame:
    """Row count and year range of one table: (table_name, row_count, min_year, max_year)."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count(F.lit(1)).alias("row_count"),
                  F.min(year_col).alias("min_year"), F.max(year_col).alias("max_year"))

"""In-plan data checks and materialisation.

Checks are written as expressions on an output column, so they run inside
the job that produces the data (no extra pass) and cannot be pruned away by
the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.session import workspace


def fail_when(condition: Column, message: str, keep: Column) -> Column:
    """``keep``, or a job failure with ``message`` on any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(keep)


def require_unique(df: DataFrame, keys: list[str], guard: str, what: str) -> DataFrame:
    """Fail the job if ``keys`` repeat; the check rides on column ``guard``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = f"{what}: key ({', '.join(keys)}) repeats"
    return df.withColumn(guard, fail_when(n > 1, message, F.col(guard)))


def require_single_value(df: DataFrame, key: str, value: str, guard: str, what: str) -> DataFrame:
    """Fail the job if one ``key`` maps to two different ``value`` s."""
    w = Window.partitionBy(key)
    spread = F.min(value).over(w) != F.max(value).over(w)
    return df.withColumn(guard, fail_when(spread, f"{what}: one {key} maps to several {value}",
                                          F.col(guard)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for small derived tables that several later steps read, so their
    lineage is computed once and survives the loss of an executor.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder of the shared workspace and read it back.

    For fact-sized intermediate results: unlike an RDD checkpoint, the copy is
    a Parquet table, so later reads prune columns and skip row groups.
    """
    from talentgrid.session import run_folder

    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def assert_empty(df: DataFrame, what: str) -> None:
    """Raise if ``df`` has any row; reads at most one row."""
    if not df.isEmpty():
        raise AssertionError(f"{what}: expected no rows")

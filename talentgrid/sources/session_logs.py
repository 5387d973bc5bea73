"""Reader for load-test session logs.

The load generator writes one CSV file per session. Each starts with
comment lines beginning with '#', then a header row, then one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.session import few_listing_tasks
from talentgrid.sources.tables import SCHEMAS

SESSION_LOG_SCHEMA = SCHEMAS["session_events"]


def read_session_logs(spark: SparkSession, path: str) -> DataFrame:
    """Every event row of every session log under ``path``, typed.

    Files are found recursively and read in parallel, one task per file (a
    quoted error text may span lines); comment lines and each file's header
    row are skipped. Empty comment fields read as NULL.
    """
    with few_listing_tasks(spark):
        return (
            spark.read.schema(SESSION_LOG_SCHEMA)
            .option("header", True)
            .option("comment", "#")
            .option("recursiveFileLookup", True)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )

"""Spark session and shared-folder helpers.

Jobs that publish data or cut lineage write under the shared folder named by
``spark.checkpoint.dir``. On a cluster that setting points at storage every
executor can reach; only when it is unset (local runs, tests) does
:func:`workspace` create a private folder and register it as the checkpoint
directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PACKING_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def build_session(master: str | None = None, app_name: str = "talentgrid",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join and rebalance partitions, and turns joins with a small runtime side
    into broadcasts. The UI stays off: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint dir.

    When the session names none, a private folder is created and set as the
    checkpoint directory, so later ``checkpoint()`` calls land there too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="talentgrid-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fixed_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` of the shared storage, the same in every session that names this storage."""
    return f"{(spark.conf.get(_CHECKPOINT_KEY, None) or workspace(spark)).rstrip('/')}/{name}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many folders or files in a few tasks for each core.

    Otherwise it starts a task for nearly each of them, which takes far longer than to list it.
    """
    with _setting(spark, _LISTING_KEY, str(4 * spark.sparkContext.defaultParallelism)):
        yield


@contextmanager
def unpacked_partitions(spark: SparkSession) -> Iterator[None]:
    """Inside, each shuffle partition is a task of its own, however few bytes it has.

    This suits work that takes long for its bytes: packed by size into about one task for each core, a few tasks
    are left over, and most cores wait for them.
    """
    with _setting(spark, _PACKING_KEY, "false"):
        yield


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run of one job."""
    return f"{workspace(spark)}/{unique_name(name)}"


def unique_name(prefix: str) -> str:
    """``prefix`` with a random suffix, usable as a folder or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"

"""Data sets of very many files or folders: Spark lists them in few tasks, and a look-up lists its own folder only."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.jobs.context import Inputs
from talentgrid.sinks.versions import read_published
from talentgrid.sinks.writers import read_partition, write_key_folders, write_partitioned


def most_tasks(spark, name, action):
    """What ``action`` returns, and the number of tasks of its largest stage."""
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds]
    return result, max((i.numTasks for s in stages if (i := tracker.getStageInfo(s))), default=0)


def _files(spark, root):
    n = 5 * spark.sparkContext.defaultParallelism + 40
    for i in range(n):
        pq.write_table(pa.table({"n": [i]}), root / f"{i}.parquet")
    return n


def test_a_look_up_lists_one_folder(spark, tmp_path):
    n = 5 * spark.sparkContext.defaultParallelism + 40
    df = spark.range(n).select(F.concat(F.lit("College "), "id").alias("name"), "id")
    write_partitioned(df, str(tmp_path / "ds"), "name")
    for name, want in (("College 7", [7]), ("no such name", []), (None, [])):
        rows, tasks = most_tasks(spark, f"look-up {name}", lambda name=name: read_partition(
            spark, str(tmp_path / "ds"), df.schema, "name", name))
        assert tasks <= 4 * spark.sparkContext.defaultParallelism and [r.id for r in rows.collect()] == want


def test_publishing_lists_no_folders(spark, tmp_path):
    n = 5 * spark.sparkContext.defaultParallelism + 40
    df = spark.range(n).select(F.concat(F.lit("College "), "id").alias("name"), "id")
    df.write.parquet(str(tmp_path / "source.parquet"))
    place, tasks = most_tasks(spark, "publish", lambda: Inputs(spark, str(tmp_path)).published_by_key(
        "colleges", ("source",), lambda: df, "name"))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism
    assert [r.id for r in read_published(spark, place, "name", "College 3").collect()] == [3]


def test_folders_are_made_in_more_tasks_than_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(8 * cores).select(F.concat(F.lit("College "), "id").alias("name"), "id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    try:
        _, tasks = most_tasks(spark, "folders", lambda: write_key_folders(df, str(tmp_path / "ds"), "name"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks == 4 * cores
    assert len(list((tmp_path / "ds").glob("part_key=*/*.parquet"))) == 8 * cores

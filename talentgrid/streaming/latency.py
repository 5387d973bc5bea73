"""Per-kind step-duration statistics kept up to date while events stream in.

Events arrive in delivery order, so an END can come after later events and
repeated rows arrive twice. Every micro-batch is reduced to one row per step
that it touches, with the step's smallest START and largest END in the batch,
and appended to a Parquet table. Readers combine a step's rows by the same
minimum and maximum. So the stream keeps no state however late an event is,
and a batch that is written again after a failure, even after a half-finished
write, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentgrid.plans.eventlog import event_sides

STEP = ["session_id", "input_line_number", "kind"]


def _by_step(rows: DataFrame) -> DataFrame:
    """``rows`` with those of a step brought together, before they are summed up.

    A step has few rows, so a task that reads a large file would hold nearly
    all of its steps in memory. With the number of partitions given, they are
    not merged, which keeps each task's share small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *STEP)


def step_bounds(events: DataFrame) -> DataFrame:
    """Smallest START and largest END timestamp of every step in ``events``; NULL where there is none."""
    return _by_step(event_sides(events).select(*STEP, "side", "timestamp")).groupBy(*STEP).agg(
        F.min(F.when(F.col("side") == "START", F.col("timestamp"))).alias("start_ms"),
        F.max(F.when(F.col("side") == "END", F.col("timestamp"))).alias("end_ms"))


def start_latency_stream(events: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream: the step bounds of each batch of ``events`` are appended to ``out``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        step_bounds(batch).write.mode("append").parquet(out)

    writer = events.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_latency_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per-kind n, mean_ms and max_ms of the steps that have started and ended so far."""
    duration = F.max("end_ms") - F.min("start_ms")
    return (
        _by_step(spark.read.parquet(out)).groupBy(*STEP).agg(duration.alias("duration_ms"))
        .filter(F.col("duration_ms").isNotNull())
        .groupBy("kind")
        .agg(F.count("*").alias("n"), F.avg("duration_ms").alias("mean_ms"),
             F.max("duration_ms").cast("long").alias("max_ms"))
    )

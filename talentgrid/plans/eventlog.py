"""Load-test event logs: step durations, latency summaries and session activity.

Events pair as ``<KIND>_START`` / ``<KIND>_END`` per session, script step and
kind; one step can hold several kinds. Pairing is one aggregation keyed by
(session, step, kind) with conditional min/max, so repeated and late rows
change nothing and no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.table_ops import latency_stats


def event_sides(events: DataFrame) -> DataFrame:
    """START and END events with their kind (the name without the suffix) and side."""
    ev = F.col("event")
    is_start, is_end = ev.endswith("_START"), ev.endswith("_END")
    kind = (F.when(is_start, F.expr("substring(event, 1, length(event) - 6)"))
            .otherwise(F.expr("substring(event, 1, length(event) - 4)")))
    return (events.filter(is_start | is_end)
            .withColumn("kind", kind)
            .withColumn("side", F.when(is_start, F.lit("START")).otherwise(F.lit("END"))))


def step_durations(events: DataFrame) -> DataFrame:
    """(session_id, worker_id, input_line_number, kind, start_ms, end_ms, duration_ms).

    start_ms is the smallest START timestamp and end_ms the largest END
    timestamp of the step; a missing side leaves it and the duration NULL.
    """
    paired = (
        event_sides(events)
        .groupBy("session_id", "input_line_number", "kind")
        .agg(F.min("worker_id").alias("worker_id"),
             F.min(F.when(F.col("side") == "START", F.col("timestamp"))).alias("start_ms"),
             F.max(F.when(F.col("side") == "END", F.col("timestamp"))).alias("end_ms"))
    )
    return paired.select("session_id", "worker_id", "input_line_number", "kind", "start_ms", "end_ms",
                         (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))


def _completed(durations: DataFrame) -> DataFrame:
    return durations.filter(F.col("duration_ms").isNotNull())


def latency_summary_by_kind(durations: DataFrame) -> DataFrame:
    """Count, mean, exact p50/p95 and maximum duration per kind."""
    return latency_stats(_completed(durations), ["kind"], "duration_ms")


def latency_summary_by_step(durations: DataFrame) -> DataFrame:
    """Count, mean, exact p50/p95 and maximum duration per kind and script step."""
    return latency_stats(_completed(durations), ["kind", "input_line_number"], "duration_ms")


def interaction_waits(durations: DataFrame, kind: str = "WS_RECV", first_step: int = 38,
                      last_step: int = 60) -> DataFrame:
    """The completed server-receive waits in the interactive steps."""
    return _completed(durations).filter(
        (F.col("kind") == kind) & F.col("input_line_number").between(first_step, last_step))


def interaction_wait_summary(durations: DataFrame) -> DataFrame:
    """One-row summary of the interaction waits."""
    return latency_stats(interaction_waits(durations), [], "duration_ms")


def active_at(sessions: DataFrame, moments: DataFrame, block_ms: int = 600_000) -> DataFrame:
    """(at, active_sessions) for the distinct milliseconds ``at`` of ``moments``.

    A session is active from its first to its last event. Sessions that start
    and end are summed up per millisecond first. The running count is then
    taken within blocks of ``block_ms``, so no task has more rows than a block
    has milliseconds, and carried over from block to block by a window over
    one row per block.
    """
    steps = (sessions.select(F.col("start_ms").alias("at"), F.lit(1).alias("change"))
             .unionByName(sessions.select((F.col("end_ms") + 1).alias("at"), F.lit(-1).alias("change")))
             .unionByName(moments.select("at", F.lit(0).alias("change")))
             .groupBy("at").agg(F.sum("change").alias("change"))
             .withColumn("block", F.floor(F.col("at") / block_ms)))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy("block").agg(F.sum("change").alias("change"))
               .select("block", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    within = F.sum("change").over(Window.partitionBy("block").orderBy("at"))
    return (steps.withColumn("within", within).join(carried, "block")
            .select("at", (F.col("within") + F.col("carried")).alias("active_sessions")))


def latency_by_load(durations: DataFrame, sessions: DataFrame, block_ms: int = 600_000) -> DataFrame:
    """Interaction waits by the number of sessions active when they began."""
    waits = interaction_waits(durations).select(F.col("start_ms").alias("at"), "duration_ms")
    return latency_stats(waits.join(active_at(sessions, waits, block_ms), "at"), ["active_sessions"], "duration_ms")


def session_failures(events: DataFrame, sessions: DataFrame, fail_event: str = "PLAYBACK_FAIL") -> DataFrame:
    """Where and why each failed session failed first, and how many sessions were active then.

    Of several failures the earliest counts, then the one of the smallest step
    and then the first comment; a missing or empty comment comes last.
    """
    error = F.when(F.col("comment") != "", F.col("comment"))
    failure = F.struct(F.col("timestamp").alias("failed_ms"), F.col("input_line_number").alias("failed_step"),
                       error.isNull().alias("silent"), error.alias("error"))
    first = events.filter(F.col("event") == fail_event).groupBy("session_id").agg(F.min(failure).alias("f")).select("session_id", "f.*")
    failed = sessions.select("session_id", "worker_id", "start_ms").join(first, "session_id")
    active = active_at(sessions, first.select(F.col("failed_ms").alias("at")))
    return (failed.join(active, failed["failed_ms"] == active["at"])
            .select("session_id", "worker_id", "failed_step", "failed_ms",
                    (F.col("failed_ms") - F.col("start_ms")).alias("ran_ms"), "active_sessions", "error"))


def latency_percentiles_approx(durations: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate p50/p95/p99 durations per kind, within ``rank_error`` in rank.

    Uses Spark's mergeable quantile sketch, whose memory is bounded by the
    accuracy rather than the number of durations.
    """
    accuracy = int(round(1.0 / rank_error))
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        _completed(durations).groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("kind", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                F.col("_q")[2].alias("p99_ms"))
    )


def session_summary(events: DataFrame, done_event: str = "PLAYBACK_DONE",
                    fail_event: str = "PLAYBACK_FAIL") -> DataFrame:
    """Per session: worker, iteration, first and last timestamp, distinct events, outcome.

    Equal rows are brought together before they are sorted out: few rows are
    equal, so a task that reads a large file would hold nearly all of it. A
    long session is dealt to several tasks. With the number of partitions
    given, they are not merged, which keeps each task's share small.
    """
    part = F.pmod(F.xxhash64("timestamp"), F.lit(8))
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_rows = events.withColumn("_part", part).repartition(n, "session_id", "_part").dropDuplicates()
    return (
        distinct_rows.groupBy("session_id")
        .agg(F.min("worker_id").alias("worker_id"), F.min("iteration").alias("iteration"),
             F.min("timestamp").alias("start_ms"), F.max("timestamp").alias("end_ms"),
             F.count(F.lit(1)).alias("n_events"),
             F.max(F.col("event") == done_event).alias("completed"),
             F.max(F.col("event") == fail_event).alias("failed"))
        .select("session_id", "worker_id", "iteration", "start_ms", "end_ms",
                (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
                "n_events", "completed", "failed")
    )


def concurrent_sessions(sessions: DataFrame, bucket_ms: int = 1000, block_buckets: int = 3600) -> DataFrame:
    """Sessions active in each time bucket, empty buckets included.

    A session adds +1 at its first bucket and -1 after its last. The running
    sum is a two-level prefix sum: within blocks of ``block_buckets`` buckets
    (one window partition per block), plus each block's offset from the
    totals of earlier blocks (a window over one row per block). No step
    handles all buckets in a single task.
    """
    first = F.floor(F.col("start_ms") / bucket_ms).cast("long")
    last = F.floor(F.col("end_ms") / bucket_ms).cast("long")
    spans = sessions.filter(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).select(
        first.alias("b0"), last.alias("b1"))
    deltas = (
        spans.select(F.explode(F.array(F.struct(F.col("b0").alias("b"), F.lit(1).alias("d")),
                                       F.struct((F.col("b1") + 1).alias("b"), F.lit(-1).alias("d"))))
                     .alias("e")).select("e.*")
        .groupBy("b").agg(F.sum("d").alias("d"))
    )
    bounds = spans.agg(F.min("b0").alias("lo"), F.max("b1").alias("hi"))
    blocks = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / block_buckets).cast("long"),
                             F.floor(F.col("hi") / block_buckets).cast("long"))).alias("block"))
    buckets = blocks.repartition("block").select(
        "block",
        F.explode(F.sequence(F.greatest(F.col("lo"), F.col("block") * block_buckets),
                             F.least(F.col("hi"), F.col("block") * block_buckets + block_buckets - 1)))
        .alias("b"))
    dense = (buckets.join(deltas, "b", "left")
             .withColumn("d", F.coalesce(F.col("d"), F.lit(0).cast("long"))))
    within = dense.withColumn(
        "run", F.sum("d").over(Window.partitionBy("block").orderBy("b")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    block_totals = dense.groupBy("block").agg(F.sum("d").alias("t"))
    offsets = block_totals.withColumn(
        "offset", F.coalesce(F.sum("t").over(Window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("block", "offset")
    # A block's offset is the net count of sessions still open from earlier
    # blocks; there is one offset row per block of buckets, so the broadcast
    # is bounded by the time span divided by the block length.
    return (
        within.join(F.broadcast(offsets), "block", "inner")
        .select((F.col("b") * bucket_ms).alias("bucket_start_ms"),
                (F.col("run") + F.col("offset")).cast("long").alias("active_sessions"))
    )

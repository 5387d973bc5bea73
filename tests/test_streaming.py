"""Streaming step statistics: restarts and repeated writes neither lose nor double-count events."""

import random
import tempfile

from talentgrid.plans import eventlog
from talentgrid.sources.session_logs import SESSION_LOG_SCHEMA
from talentgrid.streaming.latency import current_latency_stats, start_latency_stream, step_bounds


def _events():
    random.seed(2)
    rows = []
    for sid in range(30):
        t = 1_000 * sid
        for step in range(1, 6):
            for kind in ("WS_SEND", "WS_RECV"):
                d = random.randint(0, 900)
                rows.append((sid, 0, 0, f"{kind}_START", t, step, None))
                if not (sid == 3 and step == 2):  # one step never ends
                    rows.append((sid, 0, 0, f"{kind}_END", t + d, step, None))
                t += d + 1
    rows += rows[10:14]  # repeated rows
    late = rows.pop(25)  # an END delivered at the very end
    rows.append(late)
    return rows


def test_stream_matches_batch_after_restart(spark):
    base = tempfile.mkdtemp(prefix="talentgrid-stream-")
    rows = _events()
    chunks = [rows[i:i + 60] for i in range(0, len(rows), 60)]

    def write(i):
        spark.createDataFrame(chunks[i], SESSION_LOG_SCHEMA).coalesce(1).write.parquet(f"{base}/src/{i:05d}")

    def run():
        stream = (spark.readStream.schema(SESSION_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
                  .parquet(f"{base}/src/*/*.parquet"))
        start_latency_stream(stream, f"{base}/out", f"{base}/ckpt").awaitTermination()

    half = len(chunks) // 2
    for i in range(half):
        write(i)
    run()
    for i in range(half, len(chunks)):
        write(i)
    run()
    run()  # a restart with no new input changes nothing
    # Part of a batch was written before a crash, and the whole batch again after it.
    again = spark.createDataFrame(chunks[1], SESSION_LOG_SCHEMA)
    step_bounds(again).limit(5).write.mode("append").parquet(f"{base}/out")
    got = {r.kind: (r.n, round(r.mean_ms, 9), r.max_ms) for r in current_latency_stats(spark, f"{base}/out").collect()}
    batch = eventlog.latency_summary_by_kind(eventlog.step_durations(
        spark.createDataFrame(rows, SESSION_LOG_SCHEMA)))
    want = {r.kind: (r.n, round(r.mean_ms, 9), r.max_ms) for r in batch.collect()}
    assert got == want


def test_events_of_a_step_meet_before_they_are_summed_up(spark, tmp_path):
    step_bounds(spark.createDataFrame(_events(), SESSION_LOG_SCHEMA)).write.parquet(str(tmp_path / "steps"))
    for df in (step_bounds(spark.createDataFrame(_events(), SESSION_LOG_SCHEMA)),
               current_latency_stats(spark, str(tmp_path / "steps"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        read = plan[plan.rindex("Exchange hashpartitioning(session_id"):]
        assert "Aggregate" not in read, plan

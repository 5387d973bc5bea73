"""Event-log pairing, summaries and session activity against brute-force versions."""

import random

import numpy as np

from talentgrid.operators.table_ops import latency_stats
from talentgrid.plans import eventlog

EVENTS = ("session_id long, worker_id int, iteration int, event string, timestamp long, "
          "input_line_number int, comment string")


def test_pairs_per_kind_and_missing_end(spark):
    ev = spark.createDataFrame([
        (1, 0, 0, "PLAYER_SESSION_CREATE", 0, 0, None),
        (1, 0, 0, "PLAYBACK_SLEEPBEFORE_START", 100, 5, None),
        (1, 0, 0, "PLAYBACK_SLEEPBEFORE_END", 400, 5, None),
        (1, 0, 0, "WS_SEND_START", 400, 5, None),
        (1, 0, 0, "WS_SEND_END", 401, 5, None),
        (1, 0, 0, "WS_SEND_END", 401, 5, None),  # repeated row
        (1, 0, 0, "WS_RECV_START", 500, 6, None),
        (1, 0, 0, "PLAYBACK_DONE", 900, 7, ""),
    ], EVENTS)
    got = sorted(tuple(r) for r in eventlog.step_durations(ev).select("kind", "input_line_number", "duration_ms")
                 .collect())
    assert got == [("PLAYBACK_SLEEPBEFORE", 5, 300), ("WS_RECV", 6, None), ("WS_SEND", 5, 1)]
    s = eventlog.session_summary(ev).first()
    assert (s.start_ms, s.end_ms, s.n_events, s.completed, s.failed) == (0, 900, 7, True, False)


def test_exact_percentiles_interpolate_like_numpy(spark):
    random.seed(3)
    vals = [(k, random.randint(0, 5000)) for k in ("a", "b") for _ in range(301)]
    df = spark.createDataFrame(vals, "kind string, d long")
    got = {r.kind: r for r in latency_stats(df, ["kind"], "d").collect()}
    for k in ("a", "b"):
        xs = np.array([v for kk, v in vals if kk == k])
        assert got[k].n == len(xs) and got[k].max_ms == xs.max()
        assert abs(got[k].p50_ms - np.percentile(xs, 50)) < 1e-9
        assert abs(got[k].p95_ms - np.percentile(xs, 95)) < 1e-9


def test_approx_percentiles_within_rank_error(spark):
    random.seed(5)
    vals = [("k", random.randint(0, 100000)) for _ in range(5000)]
    d = spark.createDataFrame([(1, 0, v[1] and 1, v[0], 0, 0, v[1]) for v in vals],
                              "session_id long, worker_id int, input_line_number int, kind string, start_ms long, "
                              "end_ms long, duration_ms long")
    r = eventlog.latency_percentiles_approx(d).first()
    xs = np.sort([v for _, v in vals])
    for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
        below = np.searchsorted(xs, v, side="left") / len(xs)
        at_or_below = np.searchsorted(xs, v, side="right") / len(xs)
        assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_concurrent_sessions_match_brute_force_across_blocks(spark):
    random.seed(7)
    sessions = []
    for i in range(60):
        start = random.randint(0, 40_000)
        sessions.append((i, start, start + random.randint(0, 9_000)))
    df = spark.createDataFrame(sessions, "session_id long, start_ms long, end_ms long")
    got = {r.bucket_start_ms: r.active_sessions
           for r in eventlog.concurrent_sessions(df, block_buckets=7).collect()}
    lo = min(s for _, s, _ in sessions) // 1000
    hi = max(e for _, _, e in sessions) // 1000
    want = {b * 1000: sum(1 for _, s, e in sessions if s <= b * 1000 + 999 and e >= b * 1000)
            for b in range(lo, hi + 1)}
    assert got == want


def test_distinct_rows_are_sorted_out_after_the_exchange(spark):
    rows = [(1, 1, 0, "A", 5, 1, None)] * 3 + [(1, 1, 0, "PLAYBACK_DONE", 9, 2, "x"), (2, 1, 0, "A", 7, 1, None)]
    events = spark.createDataFrame(rows, EVENTS)
    summary = eventlog.session_summary(events)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")  # the scan is at the end
    assert {(r.session_id, r.n_events, r.duration_ms, r.completed) for r in summary.collect()} == {(1, 2, 4, True), (2, 1, 0, False)}

"""Jobs over the load-test event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.plans import eventlog as plans
from talentgrid.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_events")


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    """START/END pairs per session, step and kind, with durations."""
    return plans.step_durations(_events(spark, root))


def latency_summary_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, p50, p95 and maximum step duration per kind."""
    return plans.latency_summary_by_kind(step_durations(spark, root))


def latency_summary_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, p50, p95 and maximum step duration per kind and step."""
    return plans.latency_summary_by_step(step_durations(spark, root))


def interaction_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of server-receive waits in the interactive steps 38-60."""
    return plans.interaction_wait_summary(step_durations(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p50, p95 and p99 step durations per kind."""
    return plans.latency_percentiles_approx(step_durations(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: worker, span, distinct events and outcome."""
    return plans.session_summary(_events(spark, root))


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions active in each second of the load test."""
    return plans.concurrent_sessions(session_summary(spark, root))


def latency_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Server-receive waits by the number of sessions active at once."""
    return plans.latency_by_load(step_durations(spark, root), session_summary(spark, root))


def session_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed session: the step and error it failed on, how long it ran and the load at that moment."""
    return plans.session_failures(_events(spark, root), session_summary(spark, root))

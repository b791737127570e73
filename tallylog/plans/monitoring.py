"""Streaming metrics and alerts, read from each job's sink after replaying ``log_messages``."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylog.operators.filters import filter_before
from tallylog.operators.latency import latency_thresholds
from tallylog.plans import defaults
from tallylog.scratch import materialize
from tallylog.sources.dataset import access_logs, log_messages
from tallylog.sources.tables import FileTable
from tallylog.streaming import alerts, retries, sessions, windows
from tallylog.streaming.replay import Replay


def minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's per-minute request count and mean latency in batch over stored logs."""
    return windows.minute_windows(access_logs(spark, data_dir))


def stream_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count and mean latency per minute and method, without dropping late data."""
    return _run_replay(
        spark, data_dir, windows.track_minute_windows, windows.minute_window_table
    )


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute metrics, emitted once when a one-minute watermark closes each window."""
    return _run_replay(
        spark, data_dir, windows.append_closed_minutes, windows.closed_minute_table
    )


def stream_minute_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and p95 latency per minute."""
    return _run_replay(
        spark, data_dir, windows.track_minute_estimates, windows.minute_estimate_table
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows with a server error rate of at least 10%."""
    return _run_replay(
        spark, data_dir, alerts.track_error_alerts, alerts.error_alert_table
    )


def stream_denied_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streak of five consecutive denied sign-ins by a client."""
    return _run_replay(
        spark, data_dir, alerts.alert_denied_streaks, alerts.denied_streak_table
    )


def stream_slow_requests(
    spark: SparkSession, data_dir: str, baseline_end: datetime = defaults.BASELINE_END
) -> DataFrame:
    """Return streamed requests that exceed their endpoint's historical p95 latency."""
    baseline_logs = filter_before(access_logs(spark, data_dir), baseline_end)
    job = partial(
        alerts.flag_slow_requests,
        thresholds=materialize(latency_thresholds(baseline_logs)),
    )
    return _run_replay(spark, data_dir, job, alerts.slow_request_table)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed client sessions, merging any that a late request connects."""
    table_factory = partial(sessions.session_table, grain=defaults.BULK_GRAIN)
    return _run_replay(spark, data_dir, sessions.track_sessions, table_factory)


def stream_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error to the client's retry within one minute and report the outcome."""
    table_factory = partial(retries.retry_outcome_table, grain=defaults.BULK_GRAIN)
    return _run_replay(
        spark, data_dir, retries.track_retry_outcomes, table_factory
    ).drop("method")


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    table_factory: Callable[[SparkSession, str], FileTable],
) -> DataFrame:
    replay = Replay(log_messages(spark, data_dir))
    table = table_factory(spark, replay.path("table"))
    replay.run(partial(job, table=table), [defaults.RESTART])
    return table.read().drop("log_date")

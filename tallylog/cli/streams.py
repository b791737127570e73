"""CLI commands for streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylog.cli import arguments as shared
from tallylog.cli.arguments import (
    argument,
    open_serving_table,
    required_argument,
    subscribe,
)
from tallylog.operators.latency import latency_thresholds
from tallylog.sources import stores
from tallylog.sources.archive import archive_stream
from tallylog.streaming import alerts, dashboards, retries, sessions, windows
from tallylog.streaming import ingest as ingestion

_MONITORS = {
    "minute-windows": (windows.track_minute_windows, windows.minute_window_table),
    "closed-minutes": (windows.append_closed_minutes, windows.closed_minute_table),
    "minute-estimates": (windows.track_minute_estimates, windows.minute_estimate_table),
    "error-alerts": (alerts.track_error_alerts, alerts.error_alert_table),
    "denied-streaks": (alerts.alert_denied_streaks, alerts.denied_streak_table),
    "sessions": (sessions.track_sessions, sessions.session_table),
    "retry-outcomes": (retries.track_retry_outcomes, retries.retry_outcome_table),
}


def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append the topic's requests to the serving table, and to the typed lake if one is given."""
    return ingestion.ingest(
        subscribe(spark, args),
        open_serving_table(spark, args),
        args.checkpoint,
        args.trigger,
        quarantine=ingestion.quarantine_table(spark, args.quarantine),
        lake=stores.lake_table(spark, args.lake) if args.lake else None,
    )


def ingest_distinct(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append the topic's requests to the serving table, deduplicating resent messages."""
    messages = subscribe(spark, args)
    table = open_serving_table(spark, args)
    return ingestion.ingest_without_resends(
        messages, table, args.checkpoint, args.trigger
    )


def upsert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert the topic's requests into a keyed serving table, where the last write wins."""
    table = stores.keyed_serving_table(spark, args.table, args.keys, args.grain)
    return ingestion.upsert_requests(
        subscribe(spark, args), table, args.checkpoint, args.trigger
    )


def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive every message in the topic, partitioned by arrival date."""
    return archive_stream(
        subscribe(spark, args), args.archive, args.checkpoint, args.trigger
    )


def live_refresh(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest the topic and refresh the six live panel tables at every trigger."""
    return dashboards.live_refresh(
        subscribe(spark, args),
        open_serving_table(spark, args),
        args.panels,
        args.checkpoint,
        args.trigger,
        quarantine=ingestion.quarantine_table(spark, args.quarantine),
        as_of=args.as_of,
    )


def history_refresh(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the five history panel tables from the topic."""
    return dashboards.track_history_panels(
        subscribe(spark, args), args.panels, args.checkpoint, args.trigger, args.since
    )


def monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update a metrics or alerts table from the topic."""
    job, open_table = _MONITORS[args.job]
    return job(
        subscribe(spark, args),
        open_table(spark, args.table),
        args.checkpoint,
        args.trigger,
    )


def flag_slow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Store the topic's requests that are slower than their route's 95th percentile in the lake."""
    thresholds = latency_thresholds(stores.lake_table(spark, args.lake).read())
    messages = subscribe(spark, args)
    table = alerts.slow_request_table(spark, args.table)
    return alerts.flag_slow_requests(
        messages, thresholds, table, args.checkpoint, args.trigger
    )


_TABLE_ARG = required_argument("--table", "the table to keep")
_PANELS_ARG = required_argument("--panels", "the folder of the panel tables")
_KEYS_ARG = argument(
    "--keys", "the key columns", nargs="+", default=["time_bucket", "time"]
)
_INGESTION_ARGS = [
    *shared.STREAM_ARGS,
    *shared.SERVING_TABLE_ARGS,
    shared.QUARANTINE_ARG,
]

COMMANDS = {
    ingest: [*_INGESTION_ARGS, argument("--lake", "the typed lake")],
    ingest_distinct: [*shared.STREAM_ARGS, *shared.SERVING_TABLE_ARGS],
    upsert: [*shared.STREAM_ARGS, _TABLE_ARG, _KEYS_ARG, shared.GRAIN_ARG],
    archive: [*shared.STREAM_ARGS, required_argument("--archive", "the raw archive")],
    live_refresh: [*_INGESTION_ARGS, _PANELS_ARG, shared.AS_OF_ARG],
    history_refresh: [*shared.STREAM_ARGS, _PANELS_ARG, shared.SINCE_ARG],
    monitor: [
        argument("job", "what to keep", choices=list(_MONITORS)),
        *shared.STREAM_ARGS,
        _TABLE_ARG,
    ],
    flag_slow: [*shared.STREAM_ARGS, shared.LAKE_ARG, _TABLE_ARG],
}

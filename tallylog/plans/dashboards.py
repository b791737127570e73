"""Plans for the live and history dashboards and their individual panels."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import current_bucket, time_literal
from tallylog.operators import filters, panels, reports
from tallylog.operators.sampling import SAMPLE_SCHEMA, stratified_sample
from tallylog.plans import defaults
from tallylog.schema import LOG_COLUMNS
from tallylog.scratch import materialize, scratch_path
from tallylog.sources import exports
from tallylog.sources.dataset import access_logs, export_lines, log_messages
from tallylog.sources.stores import history_of_lake, lake_table, serving_table
from tallylog.streaming import dashboards
from tallylog.streaming.ingest import quarantine_table
from tallylog.streaming.replay import Replay

LIVE_COLUMNS = ["panel", "position", *LOG_COLUMNS, "time_minute", "count", "share"]
HISTORY_COLUMNS = [
    "panel",
    "position",
    "time_minute",
    "method",
    "url",
    "response",
    "count",
    "share",
    "avg_latency",
]


def live_report(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Build the six live panels from stored requests for the minute containing ``as_of``."""
    report = reports.live_report(access_logs(spark, data_dir), as_of)
    return reports.stack_panels(report, LIVE_COLUMNS)


def live_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Replay the topic through ingestion and refresh, then return the six stored live panels."""
    replay = Replay(log_messages(spark, data_dir))
    replay.run(partial(_live_job(spark, replay), as_of=as_of), [defaults.RESTART])
    stored_panels = dashboards.read_panels(
        dashboards.live_panel_tables(spark, replay.path("panels"))
    )
    return reports.stack_panels(stored_panels, ["bucket", *LIVE_COLUMNS])


def live_clock_refresh(
    spark: SparkSession,
    data_dir: str,
    ticks: Mapping[datetime, bool] = defaults.CLOCK_TICKS,
) -> DataFrame:
    """Snapshot the stored live panels and the minute's ``total`` after each simulated clock tick.

    ``ticks`` maps each tick to whether the topic delivers all messages up to that time. Delivery
    on the last tick includes all remaining messages.
    """
    replay = Replay(log_messages(spark, data_dir))
    job = _live_job(spark, replay)
    tables = dashboards.live_panel_tables(spark, replay.path("panels"))
    snapshots, delivered_until = [], None
    for tick, should_deliver in ticks.items():
        if should_deliver:
            end = None if tick == max(ticks) else tick + timedelta(microseconds=1)
            replay.arrive(delivered_until, end)
            delivered_until = end
        replay.catch_up(partial(job, clock=lambda now=tick: now))
        stored_panels = dashboards.read_panels(tables)
        total = stored_panels["latency_points"].agg(F.count("*").alias("count"))
        label_columns = {"bucket": F.lit(current_bucket(tick)), "position": F.lit(1)}
        stored_panels["total"] = total.withColumns(label_columns)
        stacked = reports.stack_panels(stored_panels, ["bucket", *LIVE_COLUMNS])
        snapshots.append(
            materialize(stacked.select(time_literal(tick).alias("refreshed_at"), "*"))
        )
    return reduce(DataFrame.unionByName, snapshots)


def lake_history_report(
    spark: SparkSession, data_dir: str, since: datetime = defaults.CUTOFF
) -> DataFrame:
    """Load stored requests into a lake and build the five history panels from ``since`` onward."""
    path = scratch_path(spark, "lake")
    lake_table(spark, path).append_bulk(
        filters.filter_not_null(access_logs(spark, data_dir), "time")
    )
    return reports.stack_panels(history_of_lake(spark, path, since), HISTORY_COLUMNS)


def history_report(
    spark: SparkSession, data_dir: str, since: datetime = defaults.CUTOFF
) -> DataFrame:
    """Unpack the exports to CSV files and build the five history panels from ``since`` onward."""
    export_dir = scratch_path(spark, "exports")
    exports.unpack_exports(export_lines(spark, data_dir), export_dir)
    return reports.stack_panels(
        exports.history_of_exports(spark, export_dir, since), HISTORY_COLUMNS
    )


def stream_history_panels(
    spark: SparkSession, data_dir: str, since: datetime = defaults.CUTOFF
) -> DataFrame:
    """Replay the topic through the running aggregates and return the five stored history panels."""
    replay = Replay(log_messages(spark, data_dir))
    panel_dir = replay.path("panels")
    job = partial(dashboards.track_history_panels, panel_folder=panel_dir, since=since)
    replay.run(job, [defaults.RESTART])
    stored_panels = dashboards.read_panels(
        dashboards.history_panel_tables(spark, panel_dir)
    )
    return reports.stack_panels(stored_panels, HISTORY_COLUMNS)


def demo_sample_export(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return a weighted sample stratified by date and status.

    The sample is also exported as CSV for a static dashboard.
    """
    sample = materialize(
        stratified_sample(access_logs(spark, data_dir), fraction, seed)
    )
    exports.export_csv(sample, scratch_path(spark, "sample"), SAMPLE_SCHEMA)
    return sample


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and method."""
    return panels.requests_per_minute(access_logs(spark, data_dir))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank HTTP methods by request count."""
    return panels.method_counts(access_logs(spark, data_dir))


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all URLs by request count."""
    return panels.url_counts(access_logs(spark, data_dir))


def top_urls(
    spark: SparkSession, data_dir: str, k: int = reports.LIVE_TOP_URLS
) -> DataFrame:
    """Return the ``k`` most requested URLs."""
    return panels.top_urls(access_logs(spark, data_dir), k)


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error responses by request count, each with its share of all errors."""
    return panels.error_distribution(access_logs(spark, data_dir))


def latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per minute over the full history, keeping empty minutes as gaps."""
    return panels.latency_per_minute(access_logs(spark, data_dir))


def latency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and latency of every request."""
    return panels.latency_points(access_logs(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all requests from newest to oldest for pagination."""
    return panels.newest_first(access_logs(spark, data_dir))


def recent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent requests."""
    return panels.recent_logs(access_logs(spark, data_dir))


def filter_bucket(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the live dashboard's input: requests in the minute bucket of ``as_of``."""
    return filters.filter_bucket(access_logs(spark, data_dir), current_bucket(as_of))


def filter_since(
    spark: SparkSession, data_dir: str, since: datetime = defaults.CUTOFF
) -> DataFrame:
    """Return the history dashboard's input: requests at or after ``since``."""
    return filters.filter_since(access_logs(spark, data_dir), since)


def filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed requests in the full history."""
    return filters.filter_errors(access_logs(spark, data_dir))


def errors_since_cutoff(
    spark: SparkSession, data_dir: str, since: datetime = defaults.CUTOFF
) -> DataFrame:
    """Return failed requests at or after ``since``, with a numeric status code."""
    return filters.filter_errors_since(access_logs(spark, data_dir), since)


def _live_job(spark: SparkSession, replay: Replay) -> partial:
    return partial(
        dashboards.live_refresh,
        table=serving_table(spark, replay.path("table"), defaults.BULK_GRAIN),
        quarantine=quarantine_table(spark, replay.path("quarantine")),
        panel_folder=replay.path("panels"),
    )

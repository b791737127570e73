"""Live and history dashboard reports, each a set of named panels.

A report's count panels share a single scan of the requests through `panel_totals`.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import MINUTE, current_bucket, floor_minute
from tallylog.operators.filters import filter_bucket, filter_since, filter_not_null
from tallylog.operators.panels import (
    most_frequent_first_order,
    newest_first,
    rank_errors,
    recent_logs,
)
from tallylog.operators.ranking import top, with_position
from tallylog.operators.series import fill_periods
from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA, column_names
from tallylog.scratch import materialize
from tallylog.session import run_concurrently

Report = dict[str, DataFrame]

LIVE_TOP_URLS = 10
HISTORY_TOP_URLS = 5

_COUNTING_PANELS = {
    "requests_per_minute": (
        "position bigint, time_minute timestamp_ntz, method string, count bigint"
    ),
    "method_counts": "position bigint, method string, count bigint",
    "top_urls": "position bigint, url string, count bigint",
    "error_distribution": "position bigint, response string, count bigint, share double",
}
LIVE_PANELS = {
    "latency_points": "position bigint, time timestamp_ntz, latency int",
    "recent_logs": f"position bigint, {LOG_SCHEMA}, time_minute timestamp_ntz",
    **_COUNTING_PANELS,
}
HISTORY_PANELS = {
    "latency_per_minute": "position bigint, time_minute timestamp_ntz, avg_latency double",
    **_COUNTING_PANELS,
}

TOTALS_KEYS = ["counted_by", "time_minute", "method", "url", "response"]
TOTALS_SCHEMA = (
    "counted_by string, time_minute timestamp_ntz, method string, url string, response string, "
    "count bigint, latency_sum bigint, latency_count bigint"
)


def live_report(logs: DataFrame, as_of: datetime | None = None) -> Report:
    """Build the `LIVE_PANELS` for the full calendar minute containing ``as_of`` (default: now)."""
    # Snapshot the source so that all panels stay consistent while new requests arrive.
    snapshot = materialize(
        filter_bucket(logs, current_bucket(as_of)).select(*LOG_COLUMNS)
    )
    totals = materialize(panel_totals(snapshot))
    builders = {
        "latency_points": partial(newest_first, snapshot),
        "recent_logs": partial(recent_logs, snapshot),
        **_counting_panels(totals, LIVE_TOP_URLS),
    }
    return _build_report(logs.sparkSession, builders, LIVE_PANELS)


def history_report(logs: DataFrame, since: datetime | None = None) -> Report:
    """Build the `HISTORY_PANELS` for all requests at or after ``since``."""
    filtered_logs = filter_since(logs, since) if since else logs
    return history_from_totals(materialize(panel_totals(filtered_logs)))


def history_from_totals(totals: DataFrame) -> Report:
    """Build the `HISTORY_PANELS` from materialized `panel_totals`."""
    builders = {
        "latency_per_minute": partial(_latency_panel, totals),
        **_counting_panels(totals, HISTORY_TOP_URLS),
    }
    return _build_report(totals.sparkSession, builders, HISTORY_PANELS)


def panel_totals(logs: DataFrame) -> DataFrame:
    """Aggregate batch or streaming logs by minute and method, by URL and by response."""
    counted_by = (
        F.when(F.grouping("url") == 0, "url")
        .when(F.grouping("response") == 0, "response")
        .otherwise("minute")
    )
    return (
        logs.withColumn("time_minute", floor_minute(F.col("time")))
        .groupingSets(
            [["time_minute", "method"], ["url"], ["response"]], *TOTALS_KEYS[1:]
        )
        .agg(
            counted_by.alias("counted_by"),
            F.count("*").alias("count"),
            F.sum("latency").alias("latency_sum"),
            F.count("latency").alias("latency_count"),
        )
        .select(*column_names(TOTALS_SCHEMA))
    )


def stack_panels(report: Mapping[str, DataFrame], columns: list[str]) -> DataFrame:
    """Union all panels, tagging rows with their ``panel`` and filling missing columns with null."""
    tagged = [df.withColumn("panel", F.lit(name)) for name, df in report.items()]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return combined.select(*columns)


def _latency_panel(totals: DataFrame) -> DataFrame:
    avg_latency = F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias(
        "avg_latency"
    )
    averages = (
        filter_not_null(_filter_totals(totals, "minute"), "time_minute")
        .groupBy("time_minute")
        .agg(avg_latency)
    )
    elapsed = F.col("time_minute") - averages.agg(F.min("time_minute")).scalar()
    return fill_periods(averages, "time_minute", MINUTE).withColumn(
        "position", elapsed.cast("interval minute").cast("bigint") + 1
    )


def _counting_panels(
    totals: DataFrame, url_limit: int
) -> dict[str, Callable[[], DataFrame]]:
    minute_totals = filter_not_null(_filter_totals(totals, "minute"), "method")
    minute_counts = filter_not_null(minute_totals, "time_minute").select(
        "time_minute", "method", "count"
    )
    method_counts = minute_totals.groupBy("method").agg(F.sum("count").alias("count"))
    url_counts = filter_not_null(_filter_totals(totals, "url"), "url")
    response_counts = filter_not_null(
        _filter_totals(totals, "response"), "response"
    ).select("response", "count")
    return {
        "requests_per_minute": partial(
            with_position, minute_counts, ["time_minute", "method"]
        ),
        "method_counts": partial(
            with_position, method_counts, most_frequent_first_order("method")
        ),
        "top_urls": partial(
            top, url_counts, most_frequent_first_order("url"), url_limit
        ),
        "error_distribution": partial(rank_errors, response_counts),
    }


def _filter_totals(totals: DataFrame, counted_by: str) -> DataFrame:
    return totals.filter(F.col("counted_by") == counted_by)


def _build_report(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    schemas: Mapping[str, str],
) -> Report:
    """Build all panels concurrently, since numbering a panel's rows triggers a Spark job."""
    panels = dict(zip(builders, run_concurrently(spark, list(builders.values()))))
    return {
        name: panels[name].select(*column_names(schema))
        for name, schema in schemas.items()
    }

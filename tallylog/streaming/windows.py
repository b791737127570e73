"""Streaming per-minute aggregations, using the request time as event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import (
    DAY,
    MINUTE,
    duration,
    from_instant,
    period_start,
    to_instant,
)
from tallylog.operators.estimates import PERCENTILE_ACCURACY, distinct_sketch
from tallylog.operators.filters import filter_not_null
from tallylog.operators.parsing import parse_requests
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import FileTable, Table, partition_by_date
from tallylog.streaming.runner import DEFAULT_TRIGGER, append_to, upsert_to

# Spark's watermark starts at the Unix epoch and drops earlier events. This offset shifts
# timestamps as early as year 1 past the epoch.
_WATERMARK_SHIFT = 720_000 * DAY


def minute_windows(
    logs_df: DataFrame, group_cols: Sequence[str] = (), lateness: str | None = None
) -> DataFrame:
    """Aggregate streaming or batch logs into ``(time_minute, *group_cols, count, avg_latency)``.

    Rows with a null time or grouping key are excluded. Without ``lateness``, no late rows are
    dropped and state grows by one row per minute and group. With a watermark delay such as
    ``"1 minute"``, a window closes once the maximum event time is that far past its end; its state
    is evicted and any rows that arrive for it later are dropped.
    """
    shift = duration(_WATERMARK_SHIFT)
    events_df = filter_not_null(logs_df, "time", *group_cols).withColumn(
        "instant", to_instant(F.col("time") + shift)
    )
    if lateness:
        events_df = events_df.withWatermark("instant", lateness)
    windows_df = events_df.groupBy(F.window("instant", "1 minute"), *group_cols).agg(
        F.count("*").alias("count"), F.avg("latency").alias("avg_latency")
    )
    minute = (from_instant(F.col("window.start")) - shift).alias("time_minute")
    return windows_df.select(minute, *group_cols, "count", "avg_latency")


def minute_window_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "time_minute timestamp_ntz, method string, count bigint, avg_latency double"
    )
    return KeyedTable(
        spark, path, schema, ["time_minute", "method"], partition_by_date("time_minute")
    )


def track_minute_windows(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert request counts and mean latency by method into a `minute_window_table`.

    Late rows are never dropped.
    """
    windows_df = minute_windows(parse_requests(messages), ["method"])
    return upsert_to(windows_df, table, checkpoint, trigger)


def closed_minute_table(spark: SparkSession, path: str) -> FileTable:
    schema = "time_minute timestamp_ntz, count bigint, avg_latency double"
    return FileTable(spark, path, schema, partition_by_date("time_minute"))


def append_closed_minutes(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lateness: str = "1 minute",
) -> StreamingQuery:
    """Append each window to a `closed_minute_table` once the ``lateness`` watermark closes it."""
    windows_df = minute_windows(parse_requests(messages), lateness=lateness)
    return append_to(windows_df, table, checkpoint, trigger)


def minute_estimate_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "time_minute timestamp_ntz, requests bigint, approx_hosts bigint, p95_latency int"
    return KeyedTable(
        spark, path, schema, ["time_minute"], partition_by_date("time_minute")
    )


def track_minute_estimates(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert approximate distinct host counts and p95 latency into a `minute_estimate_table`.

    The state for each minute is two sketches, regardless of request volume.
    """
    estimates_df = (
        parse_requests(messages)
        .groupBy(period_start(MINUTE).alias("time_minute"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_estimate(distinct_sketch("host")).alias("approx_hosts"),
            F.percentile_approx("latency", 0.95, PERCENTILE_ACCURACY).alias(
                "p95_latency"
            ),
        )
    )
    return upsert_to(estimates_df, table, checkpoint, trigger)

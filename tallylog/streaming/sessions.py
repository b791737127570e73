"""Streaming sessionization of client requests, with support for arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import duration, period_start
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup
from tallylog.operators.parsing import parse_requests
from tallylog.operators.visitors import IDLE_LIMIT, number_sessions
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import Batch, partition_by_time
from tallylog.streaming.runner import (
    DEFAULT_TRIGGER,
    start_foreach_batch,
    with_cached_rows,
)


def session_table(spark: SparkSession, path: str, grain: str = "hour") -> KeyedTable:
    """Return the session table, partitioned by end time so batches can prune older partitions."""
    schema = (
        "host string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "requests bigint, total_bytes bigint"
    )
    return KeyedTable(
        spark, path, schema, ["host", "ended_at"], partition_by_time("ended_at", grain)
    )


def track_sessions(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    idle_timeout: int = IDLE_LIMIT,
) -> StreamingQuery:
    """Incrementally update a `session_table`. A late request may extend a session or merge two.

    Spark's ``session_window`` either drops late rows or emits all sessions with every batch, so the
    table itself serves as the state store.
    """

    @with_cached_rows
    def merge_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        earliest = F.min("time") - duration(idle_timeout)
        latest = F.max("time") + duration(idle_timeout)
        min_partition = (
            batch_df.agg(earliest.alias("ended_at"))
            .select(table.layout.value)
            .first()[0]
        )
        if min_partition is None or table.holds(batch_id):
            return
        partial_sessions_df = (
            batch_df.groupBy("host", period_start(idle_timeout).alias("slot"))
            .agg(
                F.min("time").alias("started_at"),
                F.max("time").alias("ended_at"),
                F.count("*").alias("requests"),
                F.sum("bytes").alias("total_bytes"),
            )
            .drop("slot")
        )
        host_bounds_df = batch_df.groupBy("host").agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        overlaps_bounds = (F.col("ended_at") >= F.col("earliest")) & (
            F.col("started_at") <= F.col("latest")
        )
        existing_df = table.read(
            [
                partition
                for partition in table.partitions()
                if partition >= min_partition
            ]
        )
        existing_df = join_lookup(
            existing_df, host_bounds_df, ["host"], "left_semi", overlaps_bounds
        )
        table.upsert(
            _merge_sessions(existing_df, partial_sessions_df, idle_timeout),
            batch_id,
            F.col("replaced"),
        )

    requests_df = filter_not_null(parse_requests(messages), "host").select(
        "host", "time", "bytes"
    )
    return start_foreach_batch(requests_df, merge_batch, checkpoint, trigger)


def _merge_sessions(
    existing_df: DataFrame, partial_sessions_df: DataFrame, idle_timeout: int
) -> DataFrame:
    """Return new and updated sessions, plus a ``replaced`` tombstone for each superseded key."""
    combined_df = existing_df.withColumn("old_end", F.col("ended_at")).unionByName(
        partial_sessions_df, allowMissingColumns=True
    )
    sessions_df = (
        number_sessions(combined_df, idle_timeout)
        .groupBy("host", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("new_end"),
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
            F.collect_list("old_end").alias("old_ends"),
            F.bool_or(F.col("old_end").isNull()).alias("changed"),
        )
    )
    end_times = F.array_union("old_ends", F.array("new_end"))
    return (
        sessions_df.filter("changed")
        .withColumn("ended_at", F.explode(end_times))
        .withColumn("replaced", F.col("ended_at") != F.col("new_end"))
    )

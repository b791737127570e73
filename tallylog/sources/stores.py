"""Storage for parsed requests: the serving table (read by minute) and the lake (read by date)."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import as_utc, current_bucket
from tallylog.operators.filters import filter_bucket
from tallylog.operators.reports import Report, history_report, live_report
from tallylog.schema import ARRIVAL_ORDER, LOG_COLUMNS, LOG_SCHEMA, MESSAGE_ID_SCHEMA
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import (
    GRAINS,
    ConnectorTable,
    FileTable,
    Layout,
    Table,
    partition_by_date,
    read_table_definition,
)

CASSANDRA = "org.apache.spark.sql.cassandra"


def partition_by_bucket(grain: str) -> Layout:
    """Return a layout partitioned by the ``minute``, ``hour`` or ``day`` of ``time_bucket``.

    Reading one minute opens every file in its partition, so use the minute grain for streaming
    writes. Coarser grains produce larger files for bulk-loaded tables.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be day, hour or minute, not {grain!r}")
    bucket = F.col("time_bucket")
    prefix = F.substring(bucket, 1, GRAINS[grain])
    is_valid = bucket.rlike(r"\A\d{4}(?:-\d\d){4}\z")
    return Layout(f"bucket_{grain}", "string", F.when(is_valid, prefix), "time_bucket")


def serving_table(
    spark: SparkSession,
    path: str,
    grain: str = "minute",
    schema: str = LOG_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> FileTable:
    """Return the Parquet request table backing the live dashboard. Rows are not deduplicated."""
    return FileTable(spark, path, schema, partition_by_bucket(grain), options=options)


def keyed_serving_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = ("time_bucket", "time"),
    grain: str = "minute",
) -> KeyedTable:
    """Return a serving table that keeps the latest request per key, by message arrival order."""
    schema = f"{LOG_SCHEMA}, arrived_at timestamp_ntz, {MESSAGE_ID_SCHEMA}"
    layout = partition_by_bucket(grain) if {"time_bucket", "time"} & set(keys) else None
    return KeyedTable(spark, path, schema, keys, layout, order_by=ARRIVAL_ORDER)


def open_serving_table(
    spark: SparkSession,
    path: str,
    grain: str = "minute",
    options: Mapping[str, str] | None = None,
) -> FileTable:
    """Open the serving table at ``path`` using its stored schema, keys and grain.

    If no table exists yet, return an unkeyed one partitioned by ``grain``.
    """
    definition = read_table_definition(spark, path)
    if not definition:
        return serving_table(spark, path, grain, options=options)
    grain = _parse_grain(definition["divided_by"]) or grain
    if definition["keys"]:
        return keyed_serving_table(spark, path, definition["keys"], grain)
    return serving_table(spark, path, grain, definition["schema"], options)


def cassandra_table(
    spark: SparkSession,
    keyspace: str,
    table: str,
    options: Mapping[str, str] | None = None,
) -> ConnectorTable:
    """Return a serving table backed by Cassandra.

    ``options`` are passed to the connector, whose JAR must be on the classpath.
    """
    defaults = {
        "spark.cassandra.input.consistency.level": "LOCAL_QUORUM",
        "spark.cassandra.output.consistency.level": "LOCAL_QUORUM",
    }
    settings = {**defaults, **(options or {}), "keyspace": keyspace, "table": table}
    return ConnectorTable(spark, CASSANDRA, LOG_SCHEMA, settings)


def lake_table(
    spark: SparkSession,
    path: str,
    schema: str = LOG_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> FileTable:
    """Return the historical table of parsed requests, partitioned by request date."""
    return FileTable(spark, path, schema, partition_by_date("time"), options=options)


def read_bucket(table: Table, bucket: str) -> DataFrame:
    """Read all requests in one minute bucket, without listing the table's other partitions."""
    layout = getattr(table, "layout", None)
    grain = layout and _parse_grain(layout.column)
    df = table.read([bucket[: GRAINS[grain]]]) if grain else table.read()
    return filter_bucket(df, bucket).select(*LOG_COLUMNS)


def read_live_report(table: Table, as_of: datetime | None = None) -> Report:
    """Build the live dashboard's panels from a serving table, defaulting to the current minute."""
    report_time = as_of or datetime.now(UTC)
    return live_report(read_bucket(table, current_bucket(report_time)), report_time)


def read_dates(
    lake: FileTable, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Read the date partitions of a `lake_table` between ``start`` and ``end``, inclusive."""
    days = lake.partitions()
    return lake.read(
        [day for day in days if start.isoformat() <= day <= end.isoformat()]
    )


def history_of_lake(
    spark: SparkSession, path: str, since: datetime | None = None
) -> Report:
    """Build history dashboard panels from a `lake_table`, pruning partitions before ``since``."""
    start_date = as_utc(since).date() if since else date.min
    return history_report(read_dates(lake_table(spark, path), start_date), since)


def _parse_grain(column: str | None) -> str | None:
    return next((grain for grain in GRAINS if column == f"bucket_{grain}"), None)

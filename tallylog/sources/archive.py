"""The raw archive: all messages stored unmodified in Parquet, partitioned by arrival date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylog.operators.parsing import parse_requests
from tallylog.schema import LOG_COLUMNS, MESSAGE_ID, MESSAGE_SCHEMA
from tallylog.sources.stores import read_dates
from tallylog.sources.tables import FileTable, partition_by_date
from tallylog.streaming.runner import DEFAULT_TRIGGER, start_foreach_batch


def archive_table(spark: SparkSession, path: str) -> FileTable:
    return FileTable(spark, path, MESSAGE_SCHEMA, partition_by_date("arrived_at"))


def archive_stream(
    messages: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Archive a stream of messages, including invalid ones, with exactly-once semantics."""
    archive = archive_table(messages.sparkSession, path)
    return start_foreach_batch(messages, archive.append, checkpoint, trigger)


def archive_batch(messages: DataFrame, path: str) -> None:
    """Append a batch of recorded messages to the archive."""
    archive_table(messages.sparkSession, path).append_bulk(messages)


def archived_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted arrival dates of the archive's partitions."""
    return [date.fromisoformat(day) for day in archive_table(spark, path).partitions()]


def read_archive(
    spark: SparkSession, path: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Read the messages that arrived between ``start`` and ``end``, inclusive.

    Only the partitions in that range are listed and scanned.
    """
    return read_dates(archive_table(spark, path), start, end)


def reprocess_archive(
    spark: SparkSession, path: str, start: date, end: date
) -> DataFrame:
    """Reparse a range of arrival dates in batch, producing the same rows as streaming ingestion."""
    requests = parse_requests(read_archive(spark, path, start, end))
    return requests.select(*MESSAGE_ID, "log_date", *LOG_COLUMNS)

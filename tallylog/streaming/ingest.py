"""Ingest topic messages into typed request tables, and publish requests to a topic."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import MILLISECOND, floor_time
from tallylog.operators.parsing import (
    encode_requests,
    parse_messages,
    parse_requests,
    filter_rejected,
    parse_with_arrival_time,
)
from tallylog.schema import LOG_COLUMNS, MESSAGE_SCHEMA
from tallylog.session import run_concurrently
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import Batch, FileTable, Table, partition_by_date
from tallylog.sources.topics import Topic
from tallylog.streaming.runner import (
    DEFAULT_TRIGGER,
    append_to,
    start_foreach_batch,
    with_cached_rows,
)

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, recovery string"


def quarantine_table(spark: SparkSession, path: str) -> FileTable:
    """Return the table of raw rejected messages and rejection reasons, for inspection and replay.

    ``recovery`` is null, except while `replay_quarantine` is moving the message.
    """
    return FileTable(spark, path, QUARANTINE_SCHEMA, partition_by_date("arrived_at"))


def ingest(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    quarantine: Table,
    lake: Table | None = None,
) -> StreamingQuery:
    """Append valid requests to ``table`` and ``lake``, and rejected messages to ``quarantine``.

    The job is stateless and does not shuffle. Late and duplicate messages are stored as usual.
    """
    sink = partial(
        store_batch, targets=[table, lake] if lake else [table], quarantine=quarantine
    )
    return start_foreach_batch(
        parse_for_storage(messages), with_cached_rows(sink), checkpoint, trigger
    )


def parse_for_storage(messages: DataFrame) -> DataFrame:
    """Parse messages, keeping payloads only for rejected rows to halve the cached batch size."""
    payload = F.when(F.col("reason").isNotNull(), F.col("value"))
    return parse_messages(messages).withColumn("value", payload)


def store_batch(
    parsed: DataFrame, batch_id: Batch, targets: list[Table], quarantine: Table
) -> None:
    """Write valid requests to ``targets`` and rejected messages to ``quarantine``.

    If the job stops between writes, replaying the batch completes the remaining ones.
    """
    requests = parsed.filter(F.col("reason").isNull())
    writes = [partial(target.append, requests, batch_id) for target in targets]
    rejected_df = filter_rejected(parsed).withColumn(
        "recovery", F.lit(None).cast("string")
    )
    run_concurrently(
        parsed.sparkSession,
        [*writes, partial(quarantine.append, rejected_df, batch_id)],
    )


def replay_quarantine(quarantine: FileTable, table: Table) -> None:
    """Move messages that lack only a valid timestamp into ``table``, using their arrival time.

    The messages are first tagged in the quarantine with a recovery ID. A rerun after a failure
    finds the same messages under the same ID, regardless of what has been quarantined since, so it
    writes no duplicates.
    """
    recovery = F.col("recovery")
    needs_recovery = (
        F.col("reason").isin("missing_time", "bad_time") & recovery.isNull()
    )
    assigned_id = F.when(needs_recovery, uuid4().hex).otherwise(recovery)
    quarantine.rewrite(
        quarantine.partitions_of(quarantine.read().filter(needs_recovery)),
        lambda df: df.withColumn("recovery", assigned_id),
    )
    pending_df = quarantine.read().filter(recovery.isNotNull())
    for (recovery_id,) in pending_df.select(recovery).distinct().collect():
        requests = parse_with_arrival_time(pending_df.filter(recovery == recovery_id))
        table.append(requests, Batch(f"recovery {recovery_id}", 0))
    quarantine.rewrite(
        quarantine.partitions_of(pending_df), lambda df: df.filter(recovery.isNull())
    )


def upsert_requests(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert requests into a `keyed_serving_table`, with timestamps truncated to milliseconds.

    For each key, the request whose message arrived last is kept, regardless of which batch
    contained it.
    """
    requests = parse_requests(messages).withColumn(
        "time", floor_time(F.col("time"), MILLISECOND)
    )
    return start_foreach_batch(requests, table.upsert, checkpoint, trigger)


def ingest_without_resends(
    messages: DataFrame, table: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Deduplicate and append requests, no matter how late a duplicate arrives.

    This keeps one state entry per distinct request indefinitely, so use the RocksDB state store.
    """
    # dropDuplicates would shuffle every copy of a hot record to one task; partial aggregation
    # merges them first. In a stream, current_timestamp is the batch timestamp and is stable on
    # replay, so a record is new when its first and last seen timestamps are equal.
    deduplicated_df = (
        parse_requests(messages)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*LOG_COLUMNS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return append_to(
        deduplicated_df.filter("is_new"), table, checkpoint, trigger, "update"
    )


def publish(
    logs: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery | None:
    """Send each request to a topic as one unkeyed message in the wire format.

    Batch input is sent immediately. Streaming input requires a ``checkpoint`` and has
    at-least-once delivery.
    """
    payloads = encode_requests(logs)
    if not logs.isStreaming:
        topic.send(payloads)
        return None
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint")
    return start_foreach_batch(
        payloads, lambda df, _: topic.send(df), checkpoint, trigger
    )

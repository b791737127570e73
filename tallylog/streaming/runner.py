"""Helpers for starting streaming queries and writing their output to tables."""

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylog.files import Files
from tallylog.scratch import scratch_scope
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import Batch, Table

Handler = Callable[[DataFrame, Batch], None]

DEFAULT_TRIGGER = "10 seconds"

# Trigger that processes all currently available data and then stops, for backfills and replays.
AVAILABLE_NOW = "available-now"

_ADAPTIVE = "spark.sql.adaptive.enabled"


def stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    """Create a checkpointed stream writer.

    ``trigger`` is a processing-time interval such as ``"10 seconds"``, or `AVAILABLE_NOW`.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Handler,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its stable batch ID.

    After a failure Spark replays the last batch with the same ID, so tables can detect the replay.
    Spark only commits streaming state as rows are evaluated, so the handler of a stateful stream
    must evaluate the entire batch, even on a replay.
    """
    aqe_enabled = stream_df.sparkSession.conf.get(_ADAPTIVE)

    @cache
    def get_query_id() -> str:
        # Unlike the path, the query ID changes when a checkpoint is reset and batches restart at 0.
        metadata = Files(stream_df.sparkSession, checkpoint).read_text(
            f"{checkpoint}/metadata"
        )
        return json.loads(metadata)["id"]

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Spark disables adaptive query execution (AQE) in a stateful stream's cloned session. The
        # handler runs batch queries, which need AQE to avoid writing many small files.
        conf = batch_df.sparkSession.conf
        stream_aqe_enabled = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, aqe_enabled)
        try:
            handler(batch_df, Batch(get_query_id(), batch_number))
        finally:
            conf.set(_ADAPTIVE, stream_aqe_enabled)

    return (
        stream_writer(stream_df, checkpoint, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Make a stream run a micro-batch on every trigger, even when it has no new rows.

    Spark only runs a batch when a source has new data, so this unions in a rate source that always
    advances and filters out all of its rows.
    """
    reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = reader.load(rowsPerBatch=1, numPartitions=1)
    empty_df = heartbeat_df.filter(F.col("value") < 0).select()
    return stream_df.unionByName(empty_df, allowMissingColumns=True)


def with_cached_rows(handler: Handler) -> Handler:
    """Wrap a handler to cache each batch for reuse, then release the cache and scratch data."""

    def wrapper(batch_df: DataFrame, batch_id: Batch) -> None:
        try:
            _force_evaluation(batch_df.persist())
            with scratch_scope():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def append_to(
    stream_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append every row that a stream emits to a table."""

    def append_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        if table.holds(batch_id):
            _force_evaluation(batch_df)
        else:
            table.append(batch_df.hint("rebalance"), batch_id)

    return start_foreach_batch(
        stream_df, append_batch, checkpoint, trigger, output_mode
    )


def upsert_to(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    delete_where: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the rows that each batch changed."""

    def upsert_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        if table.holds(batch_id):
            _force_evaluation(batch_df)
        else:
            table.upsert(batch_df, batch_id, delete_where)

    return start_foreach_batch(stream_df, upsert_batch, checkpoint, trigger, "update")


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()

"""Match server errors to client retries to track which failed requests recovered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.numbers import is_server_error, is_success
from tallylog.functions.times import MINUTE, duration, from_micros, period_number
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup
from tallylog.operators.ordered import min_following, with_running_aggregates
from tallylog.operators.parsing import parse_requests
from tallylog.schema import MESSAGE_ID, MESSAGE_ID_SCHEMA
from tallylog.scratch import materialize
from tallylog.sources.keyed import KeyedTable
from tallylog.sources.tables import Batch, FileTable, partition_by_time
from tallylog.streaming.runner import (
    DEFAULT_TRIGGER,
    start_foreach_batch,
    with_cached_rows,
)

_CALL_KEY = ["host", "method", "url"]
_CALL_SCHEMA = "host string, method string, url string, time timestamp_ntz"


def retry_outcome_table(
    spark: SparkSession, path: str, grain: str = "minute"
) -> KeyedTable:
    """Return the table of retry outcomes, with one row per failed message.

    ``outcome`` is ``no_retry``, ``recovered`` or ``failed_again``.
    """
    schema = (
        f"{MESSAGE_ID_SCHEMA}, {_CALL_SCHEMA}, retry_at timestamp_ntz, outcome string"
    )
    return KeyedTable(spark, path, schema, MESSAGE_ID, partition_by_time("time", grain))


def track_retry_outcomes(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    max_delay: int = MINUTE,
) -> StreamingQuery:
    """Maintain a `retry_outcome_table`, even when failures and retries arrive out of order.

    A retry is the next request with the same host, method and URL, at most ``max_delay`` later. To
    handle arbitrarily late data, all call timestamps are stored in the checkpoint folder,
    partitioned like ``table``. Each batch reads only the partitions within ``max_delay`` of its
    requests, and re-evaluates only the failures those requests could be retries of.
    """
    schema = f"{_CALL_SCHEMA}, worked boolean"
    calls = FileTable(
        messages.sparkSession, f"{checkpoint}/calls", schema, table.layout
    )

    @with_cached_rows
    def match_retries(requests: DataFrame, batch_id: Batch) -> None:
        if table.holds(batch_id):
            return
        calls.append(requests, batch_id)
        partitions = table.partitions_of(_nearby_minutes(requests, max_delay))
        new_failures = requests.filter("failed").select(*MESSAGE_ID, *_CALL_KEY, "time")
        prior_failures = _filter_by_time_slots(
            table.read(partitions), requests, max_delay, -1
        )
        failures = materialize(
            prior_failures.unionByName(new_failures, allowMissingColumns=True)
        )
        if failures.isEmpty():
            return
        retries = _find_next_calls(
            _filter_by_time_slots(calls.read(partitions), failures, max_delay, +1),
            max_delay,
        )
        table.upsert(_changed_outcomes(failures, retries), batch_id)

    requests = filter_not_null(parse_requests(messages), *_CALL_KEY).select(
        *MESSAGE_ID,
        *_CALL_KEY,
        "time",
        is_server_error().alias("failed"),
        is_success().alias("worked"),
    )
    return start_foreach_batch(requests, match_retries, checkpoint, trigger)


def _nearby_minutes(requests: DataFrame, max_delay: int) -> DataFrame:
    """Return the minutes within ``max_delay`` of each request, as a ``time`` column."""
    bounds = [
        period_number(F.col("time") + duration(shift), MINUTE)
        for shift in (-max_delay, max_delay)
    ]
    minutes = requests.select(F.explode(F.sequence(*bounds)).alias("minute"))
    return minutes.select(from_micros(F.col("minute") * MINUTE).alias("time"))


def _filter_by_time_slots(
    df: DataFrame, lookup_df: DataFrame, slot_size: int, offset: int
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` on call key and time slot.

    Each lookup row matches its own slot and the one ``offset`` slots away.
    """
    slot = period_number(F.col("time"), slot_size)
    keys_df = lookup_df.select(*_CALL_KEY, slot.alias("slot")).withColumn(
        "slot", F.explode(F.array(F.col("slot"), F.col("slot") + offset))
    )
    slotted_df = df.withColumn("slot", slot)
    return join_lookup(
        slotted_df, keys_df.distinct(), [*_CALL_KEY, "slot"], "left_semi"
    ).drop("slot")


def _find_next_calls(calls: DataFrame, max_delay: int) -> DataFrame:
    """Return calls repeated within ``max_delay``, with the next occurrence as ``retry``."""
    distinct_calls = materialize(
        calls.groupBy(*_CALL_KEY, "time").agg(F.bool_or("worked").alias("worked"))
    )
    with_next_call = with_running_aggregates(
        distinct_calls,
        _CALL_KEY,
        ["time"],
        retry=min_following(F.struct("time", "worked")),
    )
    has_retry = F.col("retry.time") - F.col("time") <= duration(max_delay)
    return with_next_call.filter(has_retry).select(*_CALL_KEY, "time", "retry")


def _changed_outcomes(failures: DataFrame, retries: DataFrame) -> DataFrame:
    retry_at = F.col("retry.time")
    outcome = (
        F.when(retry_at.isNull(), "no_retry")
        .when(F.col("retry.worked"), "recovered")
        .otherwise("failed_again")
    )
    is_unchanged = F.col("retry_at").eqNullSafe(retry_at) & F.col("outcome").eqNullSafe(
        outcome
    )
    return (
        join_lookup(failures, retries, [*_CALL_KEY, "time"], "left")
        .filter(~is_unchanged)
        .withColumns({"retry_at": retry_at, "outcome": outcome})
    )

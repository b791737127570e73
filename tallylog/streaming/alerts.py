"""Streaming alerts for error spikes, slow requests and brute-force sign-in attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.numbers import is_server_error, is_success, status_code
from tallylog.functions.urls import route
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import materialize_lookup, join_lookup
from tallylog.operators.ordered import max_preceding, with_running_aggregates
from tallylog.operators.parsing import parse_requests
from tallylog.operators.ranking import top_per_group
from tallylog.schema import ARRIVAL_ORDER, MESSAGE_ID, MESSAGE_ID_SCHEMA
from tallylog.scratch import materialize
from tallylog.sources.keyed import KeyedTable, partition_by_hash
from tallylog.sources.tables import Batch, FileTable, Table, partition_by_date
from tallylog.streaming.runner import (
    DEFAULT_TRIGGER,
    start_foreach_batch,
    upsert_to,
    with_cached_rows,
)


def error_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, "
        "requests bigint, server_errors bigint, error_rate double"
    )
    return KeyedTable(
        spark, path, schema, ["window_start"], partition_by_date("window_start")
    )


def track_error_alerts(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    window: str = "5 minutes",
    min_rate: float = 0.1,
    min_errors: int = 3,
) -> StreamingQuery:
    """Maintain an `error_alert_table` of sliding windows that reach both server error thresholds.

    Windows slide by one minute. An alert is deleted if late requests bring its error rate below
    ``min_rate``.
    """
    windows = (
        parse_requests(messages)
        .select("time", is_server_error().alias("failed"))
        .groupBy(F.window("time", window, "1 minute"))
        .agg(
            F.count("*").alias("requests"), F.count_if("failed").alias("server_errors")
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "error_rate": F.col("server_errors") / F.col("requests"),
            }
        )
    )
    # Error counts never decrease, so a window below min_errors has no alert to delete.
    candidates = windows.filter(F.col("server_errors") >= min_errors)
    return upsert_to(
        candidates, table, checkpoint, trigger, F.col("error_rate") < min_rate
    )


def slow_request_table(spark: SparkSession, path: str) -> FileTable:
    schema = (
        f"{MESSAGE_ID_SCHEMA}, time timestamp_ntz, host string, route string, "
        "latency int, threshold int"
    )
    return FileTable(spark, path, schema, partition_by_date("time"))


def flag_slow_requests(
    messages: DataFrame,
    thresholds: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append requests that exceed their route's latency threshold to a `slow_request_table`.

    ``thresholds`` has columns ``(route, threshold)``, as returned by `latency_thresholds`. It is
    materialized once, when the job starts.
    """
    threshold_lookup = materialize_lookup(thresholds)

    def append_slow_requests(requests: DataFrame, batch_id: Batch) -> None:
        joined_df = join_lookup(requests, threshold_lookup, ["route"])
        table.append(joined_df.filter(F.col("latency") > F.col("threshold")), batch_id)

    requests = filter_not_null(parse_requests(messages), "url", "latency").select(
        *MESSAGE_ID, "time", "host", route(F.col("url")).alias("route"), "latency"
    )
    return start_foreach_batch(requests, append_slow_requests, checkpoint, trigger)


def denied_streak_table(spark: SparkSession, path: str) -> FileTable:
    schema = f"{MESSAGE_ID_SCHEMA}, host string, time timestamp_ntz, first_time timestamp_ntz"
    return FileTable(spark, path, schema, partition_by_date("time"))


def alert_denied_streaks(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    length: int = 5,
    signin_url: str = "/account/signin",
    shards: int = 32,
) -> StreamingQuery:
    """Append to a `denied_streak_table` when a host reaches ``length`` consecutive denied sign-ins.

    In arrival order, status 401 or 403 extends a host's streak and a success ends it. Open streaks
    never expire; they are stored in the checkpoint folder, hash-partitioned by host into
    ``shards``. Each batch reads only its hosts' shards and rewrites those it changes. This spreads
    a single attacker's attempts across tasks, whereas a per-key state function would send them all
    to one task.
    """
    open_streaks = KeyedTable(
        messages.sparkSession,
        f"{checkpoint}/open_streaks",
        "host string, refusals bigint, first_time timestamp_ntz",
        ["host"],
        partition_by_hash(["host"], shards),
    )

    @with_cached_rows
    def update_streaks(attempts: DataFrame, batch_id: Batch) -> None:
        if open_streaks.holds(batch_id):
            return
        affected_shards = open_streaks.partitions_of(attempts)
        if not affected_shards:
            return
        streaks = materialize(
            _compute_streaks(attempts, open_streaks.read(affected_shards), length)
        )
        # Write alerts first, so a replay after a failure between writes still sees the old state.
        table.append(
            filter_not_null(streaks, "alert").select("host", "first_time", "alert.*"),
            batch_id,
        )
        latest_streaks = top_per_group(streaks, ["host"], [F.desc("opened_by")], 1)
        is_closed = F.col("refusals") == 0
        open_streaks.upsert(
            latest_streaks.filter(F.col("was_open") | ~is_closed), batch_id, is_closed
        )

    is_signin = (F.col("method") == "POST") & (F.col("url") == signin_url)
    attempts = (
        filter_not_null(parse_requests(messages), "host")
        .filter(is_signin & (is_success() | status_code().isin(401, 403)))
        .select("host", *ARRIVAL_ORDER, "time", is_success().alias("accepted"))
    )
    return start_foreach_batch(attempts, update_streaks, checkpoint, trigger)


def _compute_streaks(
    attempts: DataFrame, open_streaks: DataFrame, length: int
) -> DataFrame:
    """Compute a batch's streaks, with the message at which each reaches ``length`` as ``alert``.

    A streak is keyed by the preceding success, ``opened_by``. If there is none in this batch, it
    continues the host's open streak. ``refusals`` is exact up to ``length``, and ``was_open``
    indicates whether the host had an open streak before the batch.
    """
    success_key = F.when(F.col("accepted"), F.struct(*ARRIVAL_ORDER))
    tagged_df = with_running_aggregates(
        attempts, ["host"], ARRIVAL_ORDER, opened_by=max_preceding(success_key)
    )
    tagged_df = tagged_df.withColumn(
        "opened_by", F.coalesce(success_key, F.col("opened_by"))
    )

    # Only the opening success and the first `length` denials can affect the result.
    first_attempts = top_per_group(
        tagged_df, ["host", "opened_by"], ARRIVAL_ORDER, length + 1
    )
    denial = F.when(~F.col("accepted"), F.struct(*ARRIVAL_ORDER, "time"))
    streaks = first_attempts.groupBy("host", "opened_by").agg(
        F.sort_array(F.collect_list(denial)).alias("refused")
    )

    prior_streaks = open_streaks.join(
        attempts.select("host").distinct(), "host", "left_semi"
    )
    is_continuation = F.col("opened_by").isNull()
    denials = F.col("refused")
    prior_count = F.zeroifnull(F.when(is_continuation, F.col("refusals")))
    first_time = F.coalesce(
        F.when(is_continuation, F.col("first_time")), F.get(denials, 0)["time"]
    )
    return streaks.join(prior_streaks, "host", "left").select(
        "host",
        "opened_by",
        F.col("refusals").isNotNull().alias("was_open"),
        (prior_count + F.size(denials)).alias("refusals"),
        first_time.alias("first_time"),
        F.get(denials, (length - 1 - prior_count).cast("int")).alias("alert"),
    )

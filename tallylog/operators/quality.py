"""Data quality audits for the log table and its source topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import is_blank
from tallylog.functions.numbers import floor_div, status_code
from tallylog.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    duration,
    floor_minute,
    micros,
    micros_between,
    minute_bucket,
    period_start,
    utc_date,
)
from tallylog.functions.wire import (
    TEXT_KEYS,
    decode_payload,
    member_types,
    parse_members,
)
from tallylog.operators.fences import block_filter_pushdown, enable_shuffle_reuse
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import enable_skew_join
from tallylog.operators.parsing import parse_requests
from tallylog.operators.percentiles import exact_percentiles
from tallylog.schema import LOG_COLUMNS, REQUEST_KEY
from tallylog.scratch import materialize

HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS", "PATCH")


def daily_quality_report(logs: DataFrame) -> DataFrame:
    """Count duplicates and failures of each check per date. Null times form their own group."""
    checks = {
        "missing_host": ~is_blank(F.col("host")),
        "missing_url": ~is_blank(F.col("url")),
        "bad_method": F.col("method").isin(*HTTP_METHODS),
        "bad_status": status_code().between(100, 599),
        "bad_bytes": F.col("bytes") >= 0,
        "bad_latency": F.col("latency") >= 1,
        "null_referer": F.col("referer").isNotNull(),
        "wrong_bucket": F.col("time_bucket").eqNullSafe(minute_bucket(F.col("time"))),
    }
    count = F.col("count")
    failure_counts = [
        F.sum(F.when(is_valid, 0).otherwise(count)).alias(name)
        for name, is_valid in checks.items()
    ]
    return (
        logs.groupBy(*LOG_COLUMNS)
        .count()
        .groupBy(utc_date().alias("log_date"))
        .agg(
            F.sum(count).alias("requests"),
            F.sum(count - 1).alias("repeats"),
            *failure_counts,
        )
    )


def key_collision_audit(logs: DataFrame) -> DataFrame:
    """Count distinct requests per hour that upserts would overwrite, for three candidate keys."""
    requests = filter_not_null(logs, "time").select(*LOG_COLUMNS).drop("time_bucket")
    distinct_requests = (
        requests.groupBy(*requests.columns)
        .count()
        .withColumn("millisecond", floor_div(micros(F.col("time")), MILLISECOND))
    )
    candidates = {
        "lost_by_millisecond": F.col("millisecond"),
        "lost_by_microsecond": F.col("time"),
        "lost_by_millisecond_host": F.struct("millisecond", "host"),
    }
    return distinct_requests.groupBy(period_start(HOUR).alias("time_hour")).agg(
        F.sum("count").alias("requests"),
        F.count("*").alias("distinct_requests"),
        *[
            (F.count("*") - F.count_distinct(key)).alias(name)
            for name, key in candidates.items()
        ],
    )


def reconcile_topic_and_table(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Count topic and table rows per hour, and the distinct requests found in both or only one."""
    topic_df = parse_requests(messages).select(
        *REQUEST_KEY, F.lit(True).alias("delivered")
    )
    table_df = filter_not_null(logs, "time").select(
        *REQUEST_KEY, F.lit(False).alias("delivered")
    )
    requests = (
        topic_df.unionByName(table_df)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_if(F.col("delivered")).alias("topic_rows"),
            F.count_if(~F.col("delivered")).alias("table_rows"),
        )
    )
    in_topic = F.col("topic_rows") > 0
    in_table = F.col("table_rows") > 0
    return requests.groupBy(period_start(HOUR).alias("time_hour")).agg(
        F.sum("topic_rows").alias("topic_rows"),
        F.sum("table_rows").alias("table_rows"),
        F.count_if(in_topic & in_table).alias("in_both"),
        F.count_if(~in_table).alias("only_topic"),
        F.count_if(~in_topic).alias("only_table"),
    )


def arrival_lag_report(messages: DataFrame) -> DataFrame:
    """Report arrival lag per event-time hour, and count messages too late for their live minute."""
    time = F.col("time")
    arrived_at = F.col("arrived_at")
    lag = micros_between(time, arrived_at).alias("lag")
    lag_counts = enable_shuffle_reuse(
        parse_requests(messages)
        .groupBy(period_start(HOUR).alias("time_hour"), lag)
        .agg(
            F.count("*").alias("count"),
            F.count_if(arrived_at >= floor_minute(time) + duration(MINUTE)).alias(
                "missed_live"
            ),
        )
    )
    totals = lag_counts.groupBy("time_hour").agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias("early"),
        F.sum("missed_live").alias("missed_live"),
    )
    percents = {"p50_lag_us": 50, "p99_lag_us": 99, "max_lag_us": 100}
    percentiles = exact_percentiles(lag_counts, ["time_hour"], "lag", percents)
    return totals.join(percentiles.drop("size"), "time_hour")


def topic_partition_report(messages: DataFrame) -> DataFrame:
    """Report each topic partition's share of messages, offset range and offset gaps.

    Gaps are counted without sorting, using two bitmaps of 64-bit words. Each message sets the bit
    for its offset in ``present`` and for the next offset in ``preceded``. A run of consecutive
    offsets starts wherever only the ``present`` bit is set.
    """
    offset_bits = messages.select(
        "msg_partition",
        "msg_offset",
        F.zeroifnull(F.length("value")).alias("bytes"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"),
    ).withColumn(
        "place", F.col("msg_offset").bitwiseAND(63).cast("int") + F.col("ahead")
    )
    is_own_offset = F.col("ahead") == 0
    bit_mask = F.expr("shiftleft(1L, place % 64)")
    word_index = F.shiftright("msg_offset", 6) + F.shiftright("place", 6)
    bitmaps = offset_bits.groupBy("msg_partition", word_index).agg(
        F.bit_or(F.when(is_own_offset, bit_mask).otherwise(0)).alias("present"),
        F.bit_or(F.when(is_own_offset, 0).otherwise(bit_mask)).alias("preceded"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.when(is_own_offset, F.col("bytes"))).alias("bytes"),
    )
    message_count = F.sum(F.bit_count("present"))
    run_count = F.sum(
        F.bit_count(F.col("present").bitwiseAND(F.bitwise_not("preceded")))
    )
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    partitions = bitmaps.groupBy("msg_partition").agg(
        message_count.alias("messages"),
        message_count.alias("share"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (run_count - 1).alias("gaps"),
        (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
        F.sum("bytes").alias("payload_bytes"),
    )
    return partitions.withColumn(
        "share", F.col("share") / messages.agg(F.count("*")).scalar()
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level keys and JSON types observed in payloads, per arrival date."""
    payloads = messages.select(
        utc_date("arrived_at").alias("log_date"),
        parse_members(decode_payload(F.col("value"))).alias("members"),
    )
    # Producers send few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = materialize(
        filter_not_null(block_filter_pushdown(payloads, "members"), "members")
        .groupBy("log_date", member_types(F.col("members")).alias("members"))
        .count()
        .withColumn("shape", F.monotonically_increasing_id())
    )
    field_counts = (
        schema_counts.select("*", F.posexplode("members").alias("place", "member"))
        .groupBy("log_date", "shape", "count", F.col("member.field").alias("field"))
        .agg(F.max_by("member.json_type", "place").alias("json_type"))
        .groupBy("log_date", "field", "json_type")
        .agg(F.sum("count").alias("messages"))
    )
    totals = schema_counts.groupBy("log_date").agg(F.sum("count").alias("objects"))
    field = F.col("field")
    expected_type = F.when(field == "latency", "number").when(
        field.isin(TEXT_KEYS), "string"
    )
    return field_counts.join(enable_skew_join(totals), "log_date").select(
        *field_counts.columns,
        (F.col("messages") / F.col("objects")).alias("share"),
        F.col("json_type").eqNullSafe(expected_type).alias("expected"),
    )

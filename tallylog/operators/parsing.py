"""Parsing of topic messages into typed requests, for both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.numbers import parse_int
from tallylog.functions.times import minute_bucket, parse_time
from tallylog.functions.wire import (
    decode_payload,
    encode_record,
    parse_record,
    unquoted_int,
)
from tallylog.operators.fences import block_filter_pushdown
from tallylog.schema import LOG_COLUMNS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the ten request columns to each message, plus a rejection ``reason`` if it is invalid.

    A message is rejected only if its payload is not a single JSON object with a valid time. Any
    other invalid field becomes null.
    """
    record = F.col("_record")
    fields = flatten_record(record)
    rejection_reason = (
        F.when(F.col("time").isNotNull(), None)
        .when(F.zeroifnull(F.length("value")) == 0, "empty")
        .when(record.isNull(), "not_json_object")
        .when(record["time"].isNull(), "missing_time")
        .otherwise("bad_time")
    )
    parsed = (
        messages.withColumn("_record", parse_record(decode_payload(F.col("value"))))
        .withColumns(fields)
        .withColumn("reason", rejection_reason)
        .drop("_record")
    )
    return block_filter_pushdown(parsed, *fields, "reason").withColumn(
        "time_bucket", minute_bucket(F.col("time"))
    )


def flatten_record(record: Column) -> dict[str, Column]:
    """Extract the typed request columns from a parsed wire record, keyed by column name."""
    return {
        "host": record["host"],
        "time": parse_time(record["time"]),
        "method": record["method"],
        "url": record["url"],
        "response": record["response"],
        "bytes": parse_int(record["bytes"]),
        "referer": F.coalesce(record["referer"], record["referrer"]),
        "useragent": record["useragent"],
        "latency": unquoted_int(record["latency"]),
    }


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages or CSV lines that contain a valid request."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages or CSV lines that have a rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull())


def parse_requests(messages: DataFrame) -> DataFrame:
    """Return the accepted messages, with the payload replaced by the request columns."""
    return filter_accepted(parse_messages(messages)).drop("value")


def parse_with_arrival_time(messages: DataFrame) -> DataFrame:
    """Add the request columns to JSON object messages, using the arrival time as ``time``."""
    time = F.col("arrived_at")
    fields = flatten_record(F.col("_record")) | {
        "time": time,
        "time_bucket": minute_bucket(time),
    }
    parsed = messages.withColumn(
        "_record", parse_record(decode_payload(F.col("value")))
    )
    return parsed.withColumns(fields).drop("_record")


def encode_requests(logs: DataFrame) -> DataFrame:
    """Serialize each request into a ``value`` payload. This is the inverse of `parse_requests`."""
    return logs.select(encode_record(F.struct(*LOG_COLUMNS)).alias("value"))

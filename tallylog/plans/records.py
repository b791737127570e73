"""Individual record parsing steps, each run over a whole table to trace where bad values arise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions import numbers, times, wire
from tallylog.functions.csv_text import has_unclosed_quote
from tallylog.operators import ranking
from tallylog.operators.csv_lines import extract_export_fields
from tallylog.operators.parsing import encode_requests, parse_messages, parse_requests
from tallylog.schema import ARRIVAL_ORDER, LOG_COLUMNS, MESSAGE_ID, REQUEST_KEY
from tallylog.sources.dataset import access_logs, export_lines, log_messages


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as text, returning null for invalid UTF-8."""
    text = wire.decode_payload(F.col("value")).alias("value")
    return log_messages(spark, data_dir).select(*MESSAGE_ID, text)


def parse_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's raw fields and flag whether its payload is a JSON object."""
    return _read_parsed_records(spark, data_dir).select(
        *MESSAGE_ID,
        F.col("record").isNotNull().alias("is_object"),
        *[f"record.{key}" for key in wire.TEXT_KEYS],
        wire.unquoted_int(F.col("record.latency")).alias("latency"),
    )


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw timestamp and, if valid, its parsed UTC value."""
    raw_df = _read_parsed_records(spark, data_dir).select(
        *MESSAGE_ID, F.col("record.time").alias("sent")
    )
    return raw_df.withColumn("time", times.parse_time(F.col("sent")))


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, returning each message's request columns and any rejection reason."""
    return parse_messages(log_messages(spark, data_dir)).select(
        *MESSAGE_ID, *LOG_COLUMNS, "reason"
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per request, which has the corrected values if it was resent."""
    requests = parse_requests(log_messages(spark, data_dir))
    latest = ranking.latest_by_key(requests, REQUEST_KEY, ARRIVAL_ORDER)
    return latest.select(*MESSAGE_ID, *LOG_COLUMNS)


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct response string with its request count and parsed status code."""
    responses = access_logs(spark, data_dir).groupBy("response").count()
    return responses.withColumn("status", numbers.parse_int(F.col("response")))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete export line's raw latency and, if valid, its numeric value."""
    fields = extract_export_fields(export_lines(spark, data_dir)).filter(
        ~has_unclosed_quote(F.col("line"))
    )
    raw_df = fields.select("export_id", "line_no", F.col("latency").alias("written"))
    return raw_df.withColumn("latency", numbers.coerce_numeric(F.col("written")))


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored request's timestamp with the start and key of its minute bucket."""
    time = F.col("time")
    return access_logs(spark, data_dir).select(
        time,
        times.floor_minute(time).alias("time_minute"),
        times.minute_bucket(time).alias("time_bucket"),
    )


def encode_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored request to the wire format."""
    return encode_requests(access_logs(spark, data_dir))


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    record = wire.parse_record(wire.decode_payload(F.col("value")))
    return log_messages(spark, data_dir).withColumn("record", record)

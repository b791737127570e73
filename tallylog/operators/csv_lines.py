"""Parse lines of CSV exports into typed requests. Column order can differ between exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.csv_text import has_unclosed_quote, parse_header, split_fields
from tallylog.functions.numbers import coerce_numeric, parse_int
from tallylog.functions.times import minute_bucket, parse_time
from tallylog.operators.fences import block_filter_pushdown
from tallylog.operators.joins import join_lookup
from tallylog.schema import LOG_COLUMNS
from tallylog.scratch import materialize

# The minute bucket is always derived from the timestamp, even if the file includes one.
_READ_COLUMNS = [name for name in LOG_COLUMNS if name != "time_bucket"]


def split_headers_and_bodies(export_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split exports into ``(export_id, header)`` rows and the remaining data lines."""
    is_header = F.col("line_no") == 1
    headers = export_lines.filter(is_header).select(
        "export_id", F.col("line").alias("header")
    )
    return headers, export_lines.filter(~is_header)


def extract_export_fields(export_lines: DataFrame) -> DataFrame:
    """Apply `extract_fields` to exports stored as ``(export_id, line_no, line)`` rows."""
    headers, lines = split_headers_and_bodies(export_lines)
    return extract_fields(lines, headers, ["export_id"])


def extract_fields(
    lines: DataFrame, headers: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Extract the request columns from each ``line`` as strings, located by name in its ``header``.

    Absent columns, missing fields and empty fields become null. Extra fields are ignored.
    """
    header = F.col("header")
    positions = F.struct(
        *[
            (F.array_position(header, name) - 1).cast("int").alias(name)
            for name in _READ_COLUMNS
        ]
    )
    parsed_headers = headers.withColumn("header", parse_header(header))
    header_positions = materialize(parsed_headers.withColumn("header", positions))
    max_position = F.max(F.greatest(*[header[name] for name in _READ_COLUMNS]))
    num_fields = header_positions.agg(max_position + 1).first()[0] or 1
    return (
        join_lookup(lines, header_positions, join_keys, "left")
        .withColumn("_fields", split_fields(F.col("line"), num_fields))
        .withColumns({name: F.get("_fields", header[name]) for name in _READ_COLUMNS})
        .withColumn("has_time_column", (header["time"] >= 0).eqNullSafe(True))
        .drop("header", "_fields")
    )


def parse_fields(fields: DataFrame) -> DataFrame:
    """Cast the output of `extract_fields` and add a rejection ``reason`` for invalid lines.

    Unparseable numbers become null. Fractional latencies are truncated toward zero.
    """
    typed_columns = {
        "time": parse_time(F.col("time")),
        "bytes": parse_int(F.col("bytes")),
        "latency": coerce_numeric(F.col("latency")).try_cast("int"),
    }
    rejection_reason = (
        F.when(~F.col("has_time_column"), "no_time_column")
        .when(has_unclosed_quote(F.col("line")), "unclosed_quote")
        .when(F.col("time").isNull(), "bad_time")
    )
    parsed = (
        fields.withColumns(typed_columns)
        .withColumn("reason", rejection_reason)
        .drop("has_time_column")
    )
    return block_filter_pushdown(parsed, *_READ_COLUMNS, "reason").withColumn(
        "time_bucket", minute_bucket(F.col("time"))
    )

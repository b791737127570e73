"""Row filters used by the dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_error, status_code
from tallylog.functions.times import as_utc, time_literal
from tallylog.schema import LOG_COLUMNS


def filter_bucket(logs: DataFrame, bucket: str) -> DataFrame:
    """The requests stored under one calendar minute, such as ``2025-01-23-21-00``."""
    return logs.filter(F.col("time_bucket") == bucket)


def filter_since(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the requests at or after ``cutoff``.

    For lake tables, also filter on ``log_date`` (the date of ``time``) to enable partition pruning.
    """
    # For messages, log_date is the ingestion date, so it can't be used to prune by event time.
    if "log_date" in logs.columns and "msg_offset" not in logs.columns:
        logs = logs.filter(F.col("log_date") >= as_utc(cutoff).date())
    return logs.filter(F.col("time") >= time_literal(cutoff))


def filter_before(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the requests strictly before ``cutoff``."""
    return logs.filter(F.col("time") < time_literal(cutoff))


def filter_errors(logs: DataFrame, min_status: int = 400) -> DataFrame:
    """Return the requests with an integer status code of at least ``min_status``."""
    return logs.filter(is_error(min_status))


def filter_errors_since(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the failed requests at or after ``cutoff``, with ``status`` as an integer."""
    return filter_errors(filter_since(logs, cutoff)).select(
        *LOG_COLUMNS, status_code().alias("status")
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))

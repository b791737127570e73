"""Dashboard panel queries that work on any set of requests.

Count panels exclude requests with a null key. Strings are compared exactly, by code point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import MINUTE, floor_minute, period_start
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.filters import filter_errors, filter_not_null
from tallylog.operators.ranking import top, with_position
from tallylog.operators.series import fill_periods
from tallylog.schema import LOG_COLUMNS
from tallylog.scratch import materialize


def requests_per_minute(logs: DataFrame) -> DataFrame:
    """Return ``(time_minute, method, count)`` for each observed minute and method pair."""
    minute = period_start(MINUTE).alias("time_minute")
    return filter_not_null(logs, "method").groupBy(minute, "method").count()


def method_counts(logs: DataFrame) -> DataFrame:
    """Return ``(method, count, position)``, ranked by descending count."""
    return with_position(_count_by(logs, "method"), most_frequent_first_order("method"))


def url_counts(logs: DataFrame) -> DataFrame:
    """Return ``(url, count, position)`` for every URL, ranked by descending count."""
    return with_position(_count_by(logs, "url"), most_frequent_first_order("url"))


def top_urls(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of `url_counts` without a full sort."""
    return top(_count_by(logs, "url"), most_frequent_first_order("url"), k)


def error_distribution(logs: DataFrame) -> DataFrame:
    """Return ``(response, count, share, position)``, with shares relative to total errors."""
    # Aggregate first so that only a few distinct strings need to be parsed as numbers.
    return rank_errors(materialize(_count_by(logs, "response")))


def rank_errors(response_counts: DataFrame) -> DataFrame:
    """Compute `error_distribution` from materialized ``(response, count)`` rows."""
    errors = with_share(filter_errors(response_counts), "count")
    return with_position(errors, most_frequent_first_order("response"))


def latency_per_minute(logs: DataFrame) -> DataFrame:
    """Return ``(time_minute, avg_latency)`` from the first minute to the last, null in gaps."""
    by_minute = logs.groupBy(period_start(MINUTE).alias("time_minute"))
    averages = enable_shuffle_reuse(
        by_minute.agg(F.avg("latency").alias("avg_latency"))
    )
    return fill_periods(averages, "time_minute", MINUTE)


def latency_points(logs: DataFrame) -> DataFrame:
    """Return ``(time, latency)`` for every request, for plotting raw latency over time."""
    return logs.select("time", "latency")


def newest_first(logs: DataFrame) -> DataFrame:
    """Return every request with its ``position`` in `newest_first_order`, for pagination."""
    ranked = with_position(logs.select(*LOG_COLUMNS), newest_first_order())
    return ranked.select("position", *LOG_COLUMNS)


def recent_logs(logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent requests with their ``position`` and ``time_minute``."""
    latest = top(logs.select(*LOG_COLUMNS), newest_first_order(), n)
    return latest.select(
        "position", *LOG_COLUMNS, floor_minute(F.col("time")).alias("time_minute")
    )


def newest_first_order() -> list[Column]:
    """Return a sort order of time descending, then the other columns, with nulls last."""
    tiebreakers = [F.asc_nulls_last(name) for name in LOG_COLUMNS if name != "time"]
    return [F.desc_nulls_last("time"), *tiebreakers]


def most_frequent_first_order(key: str) -> list[Column]:
    """Return a sort order of count descending, with ties broken by the key."""
    return [F.desc("count"), F.asc(key)]


def with_share(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share``, each row's fraction of the column total. The input is scanned twice."""
    return df.withColumn("share", F.col(value_col) / df.agg(F.sum(value_col)).scalar())


def _count_by(logs: DataFrame, key: str) -> DataFrame:
    return filter_not_null(logs, key).groupBy(key).count()

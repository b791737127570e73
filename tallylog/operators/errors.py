"""Error rates, outages, traffic gaps and recovery times."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_error, is_server_error, is_success
from tallylog.functions.times import MINUTE, micros_between, period_number, period_start
from tallylog.operators.filters import filter_not_null
from tallylog.operators.ordered import (
    max_preceding,
    min_following,
    with_running_aggregates,
    running_aggregates_over_series,
    cumulative_sum,
)
from tallylog.operators.series import with_trailing_windows


def rolling_error_rate(
    logs: DataFrame, window_sizes: tuple[int, ...] = (1, 5, 60)
) -> DataFrame:
    """Compute error rates over trailing calendar-minute windows for each minute with requests."""

    def error_rates(window: WindowSpec) -> dict[str, Column]:
        frames = {size: window.rangeBetween(1 - size, 0) for size in window_sizes}
        return {
            f"rate_{size}m": F.sum("errors").over(frame) / F.sum("requests").over(frame)
            for size, frame in frames.items()
        }

    minute_counts = _count_per_minute(logs, is_error(), "errors")
    return with_trailing_windows(
        minute_counts, "time_minute", MINUTE, max(window_sizes), error_rates
    )


def error_bursts(logs: DataFrame, min_rate: float = 0.2) -> DataFrame:
    """Find outages: consecutive minutes with a server error rate of at least ``min_rate``."""
    outage_minutes = (
        _count_per_minute(logs, is_server_error(), "server_errors")
        .withColumn("rate", F.col("server_errors") / F.col("requests"))
        .filter(F.col("rate") >= min_rate)
    )
    numbered = running_aggregates_over_series(
        outage_minutes, "time_minute", so_far=cumulative_sum(F.lit(1))
    )
    # Gaps and islands: the minute number minus the running count is constant within a burst.
    burst_id = period_number(F.col("time_minute"), MINUTE) - F.col("so_far")
    return (
        numbered.groupBy(burst_id.alias("run"))
        .agg(
            F.min("time_minute").alias("first_minute"),
            F.max("time_minute").alias("last_minute"),
            F.count("*").alias("minutes"),
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
            F.max("rate").alias("peak_rate"),
        )
        .drop("run")
    )


def traffic_gaps(logs: DataFrame, threshold_us: int = MINUTE) -> DataFrame:
    """Find gaps between consecutive requests that exceed ``threshold_us`` microseconds."""
    # Such a gap can't fit in a slot of that length, so only each slot's min and max times matter.
    slot_bounds = logs.groupBy(period_start(threshold_us).alias("slot")).agg(
        F.min("time").alias("next_seen"), F.max("time").alias("slot_end")
    )
    gap_bounds = running_aggregates_over_series(
        slot_bounds, "next_seen", last_seen=max_preceding(F.col("slot_end"))
    )
    last_seen = F.col("last_seen")
    next_seen = F.col("next_seen")
    minutes_apart = period_number(next_seen, MINUTE) - period_number(last_seen, MINUTE)
    return gap_bounds.select(
        last_seen,
        next_seen,
        micros_between(last_seen, next_seen).alias("gap_us"),
        F.greatest(minutes_apart - 1, F.lit(0)).alias("empty_minutes"),
    ).filter(F.col("gap_us") > threshold_us)


def error_recovery(logs: DataFrame) -> DataFrame:
    """For each URL and timestamp with a server error, find that URL's previous and next success."""
    outcomes = filter_not_null(logs, "url", "time").select(
        "url",
        "time",
        is_server_error().cast("int").alias("failures"),
        F.when(is_success(), F.col("time")).alias("worked_at"),
    )
    with_success_times = with_running_aggregates(
        outcomes,
        ["url"],
        ["time"],
        merge_ties=[
            F.sum("failures").alias("failures"),
            F.max("worked_at").alias("worked_at"),
        ],
        last_ok_at=max_preceding(F.col("worked_at")),
        next_ok_at=min_following(F.col("worked_at")),
    )
    return with_success_times.filter(F.col("failures") > 0).select(
        "url",
        F.col("time").alias("failed_at"),
        "failures",
        "last_ok_at",
        "next_ok_at",
        micros_between(F.col("time"), F.col("next_ok_at")).alias("recovery_us"),
    )


def _count_per_minute(logs: DataFrame, condition: Column, output_col: str) -> DataFrame:
    return logs.groupBy(period_start(MINUTE).alias("time_minute")).agg(
        F.count("*").alias("requests"), F.count_if(condition).alias(output_col)
    )

"""Peak load metrics: site-wide request concurrency and per-client request rates.

Both use a running total over time: +1 when a request's interval starts and -1 when it ends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import (
    MILLISECOND,
    MINUTE,
    duration,
    floor_minute,
    period_start,
)
from tallylog.operators.filters import filter_not_null
from tallylog.operators.ordered import (
    CumulativeAggregate,
    max_preceding,
    running_aggregates_over_spans,
    cumulative_sum,
)


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return each minute's peak number of in-flight requests and when it was first reached.

    A request is in flight during ``[time, time + latency)`` and counts towards every minute that
    this interval overlaps.
    """
    requests = filter_not_null(logs, "time").filter(F.col("latency") > 0)
    latency = duration(F.col("latency").cast("bigint") * MILLISECOND)
    events = _compute_load_levels(
        requests, [], latency, previous=max_preceding(F.col("time"))
    )
    events = events.withColumn("time_minute", period_start(MINUTE))

    # Forward-fill the previous level to each minute boundary since the previous event.
    prev_level = F.col("level") - F.col("net")
    event_minute = F.col("time_minute")
    minutes = F.sequence(
        floor_minute(F.col("previous")), event_minute, duration(MINUTE)
    )
    needs_fill = (prev_level > 0) & (F.col("previous") < event_minute)
    times = F.when(needs_fill, F.array_union(minutes, F.array("time"))).otherwise(
        F.array("time")
    )
    is_event_time = F.col("instant") == F.col("time")
    samples = (
        events.withColumn("instant", F.explode(times))
        .filter(is_event_time | (F.col("instant") > F.col("previous")))
        .select(
            F.when(is_event_time, event_minute)
            .otherwise(F.col("instant"))
            .alias("time_minute"),
            F.col("instant").alias("time"),
            F.when(is_event_time, F.col("level")).otherwise(prev_level).alias("level"),
            F.when(is_event_time, F.col("arrivals")).otherwise(0).alias("arrivals"),
        )
    )
    peaks = samples.groupBy("time_minute").agg(
        F.sum("arrivals").alias("started"), *_first_peak_columns()
    )
    return peaks.filter(F.col("peak") > 0)


def host_rate_peaks(
    logs: DataFrame, limit: int = 20, window: int = MINUTE
) -> DataFrame:
    """Return each client's peak request rate and its number of requests above the rate ``limit``.

    The rate at a request is the number of its host's requests in the sliding window ending with it.
    """
    events = _compute_load_levels(
        filter_not_null(logs, "host", "time"), ["host"], duration(window)
    )
    over_limit = F.when(F.col("level") > limit, F.col("arrivals")).otherwise(0)
    return (
        events.filter(F.col("arrivals") > 0)
        .groupBy("host")
        .agg(
            F.sum("arrivals").alias("requests"),
            *_first_peak_columns(),
            F.sum(over_limit).alias("over_limit"),
        )
    )


def _compute_load_levels(
    requests: DataFrame,
    keys: Sequence[str],
    length: Column,
    **aggs: CumulativeAggregate
) -> DataFrame:
    """Return each timestamp where a request interval starts or ends, with the new ``level``."""
    start = F.col("time")
    level = cumulative_sum(F.col("net"))
    return running_aggregates_over_spans(
        requests, keys, start, start + length, level=level, **aggs
    )


def _first_peak_columns() -> list[Column]:
    first_peak = F.min(F.struct((-F.col("level")).alias("lowness"), "time"))
    return [(-first_peak["lowness"]).alias("peak"), first_peak["time"].alias("peak_at")]

"""Latency metrics by endpoint and over time."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_error
from tallylog.functions.times import HOUR, MINUTE, period_number, period_start, utc_date
from tallylog.functions.urls import route
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.filters import filter_not_null
from tallylog.operators.percentiles import exact_percentiles, histogram
from tallylog.operators.ranking import top_per_group
from tallylog.operators.series import with_trailing_windows


def endpoint_scorecard(logs: DataFrame) -> DataFrame:
    """Return volume, error rate, bytes, and mean and exact percentile latency per endpoint.

    An endpoint is a combination of method and route.
    """
    keys = ["method", "route"]
    counts = enable_shuffle_reuse(
        _with_route(filter_not_null(logs, "method", "url"))
        .groupBy(*keys, "latency")
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_error()).alias("errors"),
            F.sum("bytes").alias("bytes"),
        )
    )
    latency, count = F.col("latency"), F.col("count")
    totals = counts.groupBy(*keys).agg(
        F.sum(count).alias("requests"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum(count)).alias("error_rate"),
        F.sum("bytes").alias("total_bytes"),
        (F.sum(latency * count) / F.sum(F.when(latency.isNotNull(), count))).alias(
            "avg_latency"
        ),
    )
    percents = {"p50": 50, "p95": 95, "p99": 99}
    percentiles = exact_percentiles(
        filter_not_null(counts, "latency"), keys, "latency", percents
    )
    return totals.join(percentiles.drop("size"), keys, "left")


def latency_thresholds(
    logs: DataFrame, percentile: int = 95, min_requests: int = 20
) -> DataFrame:
    """Return ``(route, threshold)``: a latency percentile for each route with enough requests."""
    counts = histogram(
        _with_route(filter_not_null(logs, "url", "latency")), ["route"], "latency"
    )
    thresholds = exact_percentiles(
        counts, ["route"], "latency", {"threshold": percentile}
    )
    return thresholds.filter(F.col("size") >= min_requests).drop("size")


def slowest_requests_per_route(logs: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` slowest requests per date and route, as examples to investigate."""
    detail_cols = ["time", "host", "url", "method", "response"]
    requests = _with_route(filter_not_null(logs, "time", "url", "latency")).select(
        utc_date().alias("log_date"), "route", "latency", *detail_cols
    )
    order_by = [F.desc("latency"), *map(F.asc_nulls_last, detail_cols)]
    slowest = top_per_group(requests, ["log_date", "route"], order_by, k)
    return slowest.select("log_date", "route", "position", "latency", *detail_cols)


def latency_heatmap(logs: DataFrame) -> DataFrame:
    """Build an hourly latency histogram with buckets starting at 0, 1, 2, 4, 8, ... ms."""
    # Use the bit length, which is exact, unlike a floating-point logarithm.
    power_of_two = F.expr("shiftleft(1, length(bin(latency)) - 1)")
    bucket = F.when(F.col("latency") >= 1, power_of_two).otherwise(0)
    bucket_counts = (
        filter_not_null(logs, "latency")
        .groupBy(period_start(HOUR).alias("time_hour"), bucket.alias("band_ms"))
        .agg(F.count("*").alias("requests"))
    )
    hour_window = Window.partitionBy("time_hour")
    total = F.sum("requests").over(hour_window)
    return bucket_counts.withColumns(
        {
            "share": F.col("requests") / total,
            "cumulative_share": F.sum("requests").over(hour_window.orderBy("band_ms"))
            / total,
        }
    )


def latency_anomalies(
    logs: DataFrame,
    history_minutes: int = 60,
    min_history: int = 10,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Flag minutes whose median latency is far above the medians in the trailing window.

    The baseline is the window's median and the spread is its median absolute deviation (MAD), so
    that one slow minute doesn't mask the next.
    """
    latencies = logs.select(period_start(MINUTE).alias("time_minute"), "latency")
    medians = exact_percentiles(
        histogram(latencies, ["time_minute"], "latency"),
        ["time_minute"],
        "latency",
        {"median": 50},
    ).select("time_minute", F.col("median").cast("bigint").alias("median_latency"))
    windowed = with_trailing_windows(
        medians,
        "time_minute",
        MINUTE,
        history_minutes,
        lambda window: {
            "history": F.collect_list("median_latency").over(
                window.rangeBetween(-history_minutes, -1)
            )
        },
    )
    history = F.col("history")
    baseline = F.col("baseline")
    threshold = baseline + mad_multiplier * F.col("deviation")
    return (
        windowed.withColumn("history_minutes", F.size(history).cast("bigint"))
        .withColumn(
            "baseline", F.when(F.size(history) >= min_history, _lower_median(history))
        )
        .withColumn(
            "deviation", F.transform(history, lambda median: F.abs(median - baseline))
        )
        .withColumn("deviation", _lower_median(F.col("deviation")))
        .withColumn(
            "is_anomaly", (F.col("median_latency") > threshold).eqNullSafe(True)
        )
        .drop("history")
    )


def smoothed_latency_trend(logs: DataFrame, weight: float = 0.1) -> DataFrame:
    """Return mean latency per method and minute, with its exponential moving average (EMA).

    ``smoothed`` is ``weight * mean + (1 - weight) * previous``, over the whole history. Since the
    recurrence is linear, blocks of up to a day are smoothed in parallel from an initial value of
    zero, and the decayed contribution of earlier blocks is added afterwards.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    # Cap the block length so that decay ** -block_minutes stays well within the range of a double.
    block_minutes = min(24 * 60, int(500 / -log(decay)))
    means = enable_shuffle_reuse(
        filter_not_null(logs, "method")
        .filter(F.col("latency") > 0)
        .groupBy("method", period_start(MINUTE).alias("time_minute"))
        .agg(F.avg("latency").alias("avg_latency"))
        .withColumn(
            "block", period_number(F.col("time_minute"), block_minutes * MINUTE)
        )
    )
    block_window = Window.partitionBy("method", "block").orderBy("time_minute")
    mean = F.col("avg_latency")
    cum_decay = F.col("fade")
    local_ema = means.withColumn(
        "fade", F.pow(F.lit(decay), F.row_number().over(block_window))
    )
    local_ema = local_ema.withColumn(
        "own", weight * cum_decay * F.sum(mean / cum_decay).over(block_window)
    )

    block_summaries = local_ema.groupBy("method", "block").agg(
        F.min_by("avg_latency", "time_minute").alias("first"),
        F.max_by(F.struct("fade", "own"), "time_minute").alias("last"),
    )
    method_window = Window.partitionBy("method").orderBy("block")
    initial_ema = F.aggregate(
        F.collect_list("last").over(
            method_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("first").over(method_window),
        lambda acc, block_end: block_end["fade"] * acc + block_end["own"],
    )
    initial_values = block_summaries.select(
        "method", "block", initial_ema.alias("opening")
    )
    smoothed = (cum_decay * F.col("opening") + F.col("own")).alias("smoothed")
    return local_ema.join(initial_values, ["method", "block"]).select(
        "method", "time_minute", "avg_latency", smoothed
    )


def _with_route(logs: DataFrame) -> DataFrame:
    return logs.withColumn("route", route(F.col("url")))


def _lower_median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))

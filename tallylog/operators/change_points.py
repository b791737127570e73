"""Change point detection for endpoint latency, such as a regression after a bad release."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import HOUR, period_start
from tallylog.functions.urls import route
from tallylog.operators.filters import filter_not_null

# This is the only Python code run on executors. Pickle it by value so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latency_change_points(logs: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Split each route's hourly series of mean log latency into constant-mean segments.

    The segmentation minimizes the squared deviations from the segment means plus ``penalty`` per
    segment. Spark aggregates to one value per route and hour; only those values reach the UDF.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(batch: pd.Series) -> pd.Series:
        return batch.map(lambda values: find_segment_boundaries(values, penalty))

    hourly_latency = (
        filter_not_null(logs, "url")
        .where(F.col("latency") > 0)
        .groupBy(route(F.col("url")).alias("route"), period_start(HOUR).alias("hour"))
        .agg(F.avg(F.log("latency")).alias("level"))
    )
    route_series = hourly_latency.groupBy("route").agg(
        F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("series")
    )
    boundaries = F.col("cuts")
    segments = F.transform(
        F.slice(boundaries, 2, F.size(boundaries)),
        lambda end, index: F.slice(
            "series", F.get(boundaries, index) + 1, end - F.get(boundaries, index)
        ),
    )
    log_latencies = F.col("segment.level")
    mean = F.aggregate(log_latencies, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        log_latencies
    )
    return (
        route_series.withColumn("cuts", find_boundaries_udf("series.level"))
        .select("route", F.explode(segments).alias("segment"))
        .select(
            "route",
            F.array_min("segment.hour").alias("first_hour"),
            F.array_max("segment.hour").alias("last_hour"),
            F.size("segment").cast("bigint").alias("hours"),
            F.exp(mean).alias("typical_latency"),
        )
    )


def find_segment_boundaries(values: np.ndarray, penalty: float) -> list[int]:
    """Return the boundaries, from 0 to ``len(values)``, of a minimum-cost segmentation.

    Implements Pruned Exact Linear Time (PELT) from Killick, Fearnhead and Eckley, 2012.
    """
    size = len(values)
    centred = values - values.mean()
    cum_sum = np.concatenate([[0.0], np.cumsum(centred)])
    cum_sum_sq = np.concatenate([[0.0], np.cumsum(centred**2)])
    if cum_sum_sq[-1] <= penalty:
        return [0, size]

    min_cost = np.zeros(size + 1)
    last_start = np.zeros(size + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, size + 1):
        sse = (
            cum_sum_sq[end]
            - cum_sum_sq[starts]
            - (cum_sum[end] - cum_sum[starts]) ** 2 / (end - starts)
        )
        costs = min_cost[starts] + sse
        best_index = costs.argmin()
        min_cost[end], last_start[end] = costs[best_index] + penalty, starts[best_index]
        # Prune starts that already cost more than splitting here; they can never become optimal.
        starts = np.append(starts[costs <= min_cost[end]], end)

    boundaries = [size]
    while boundaries[-1] > 0:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[::-1]

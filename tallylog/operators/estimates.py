"""Approximate aggregations using sketches, whose size doesn't grow with the input row count."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tallylog.functions.times import HOUR, period_start, utc_date
from tallylog.operators.filters import filter_not_null
from tallylog.operators.series import fill_periods, with_trailing_windows
from tallylog.sources.tables import FileTable

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 1000

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _REGISTER_BITS)


def approx_distinct_hosts(logs: DataFrame) -> DataFrame:
    """Estimate distinct hosts and URLs per hour, per day and overall by merging hourly sketches."""
    hourly_sketches = logs.groupBy(period_start(HOUR).alias("hour")).agg(
        F.count("*").alias("requests"),
        distinct_sketch("host").alias("hosts"),
        distinct_sketch("url").alias("urls"),
    )
    rollups = (
        hourly_sketches.withColumn("day", utc_date("hour").cast("timestamp_ntz"))
        .rollup("day", "hour")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
            F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("approx_urls"),
        )
    )
    grain = F.when(F.col("hour").isNotNull(), "hour").when(
        F.col("day").isNotNull(), "day"
    )
    return rollups.select(
        grain.otherwise("all").alias("grain"),
        F.coalesce("hour", "day").alias("period_start"),
        "requests",
        "approx_hosts",
        "approx_urls",
    )


def visitor_summary_table(spark: SparkSession, path: str) -> FileTable:
    """Return a table for storing the output of `hourly_visitor_summaries`."""
    return FileTable(
        spark, path, "time_hour timestamp_ntz, requests bigint, hosts binary"
    )


def hourly_visitor_summaries(logs: DataFrame) -> DataFrame:
    """Compute a request count and host sketch per hour. Incremental loads can be appended."""
    return (
        filter_not_null(logs, "host")
        .groupBy(period_start(HOUR).alias("time_hour"))
        .agg(F.count("*").alias("requests"), distinct_sketch("host").alias("hosts"))
    )


def rolling_visitors(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Compute requests and distinct hosts over each hour's trailing ``hours`` from summaries."""

    def rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - hours, 0)
        return {
            f"requests_{hours}h": F.zeroifnull(F.sum("requests").over(frame)),
            f"approx_hosts_{hours}h": F.hll_sketch_estimate(
                F.hll_union_agg("hosts").over(frame)
            ),
        }

    merged = summaries.groupBy("time_hour").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("hosts").alias("hosts")
    )
    gap_filled = fill_periods(merged, "time_hour", HOUR)
    return with_trailing_windows(
        gap_filled, "time_hour", HOUR, hours, rolling_metrics
    ).drop("requests", "hosts")


def approx_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate latency percentiles per hour and method, along with the exact count and maximum."""
    percentiles = F.percentile_approx("latency", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        filter_not_null(logs, "method", "latency")
        .groupBy(period_start(HOUR).alias("time_hour"), "method")
        .agg(
            F.count("*").alias("requests"),
            F.max("latency").alias("max_latency"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p50", "p95", "p99"])
            ],
        )
    )


def approx_heavy_hitters(
    logs: DataFrame,
    fields: Sequence[str] = ("url", "host", "referer"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column, in one pass and fixed memory.

    The frequent-items sketch overcounts by at most 3.5 / (sketch size) of the total, and is sized
    to keep that error to 10% of ``min_share``. No value at or above the threshold is missed, and
    no value more than 10% below it is reported.
    """
    max_items_tracked = ceil(35 / min_share)
    top_k = ceil(1 / (0.9 * min_share))
    values = filter_not_null(logs.unpivot([], list(fields), "field", "item"), "item")
    partial_sketches = values.groupBy(
        "field", F.spark_partition_id() % _MERGE_GROUPS
    ).agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("total"),
    )
    merged = partial_sketches.groupBy("field").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
        F.sum("total").alias("total"),
    )
    top_items = merged.select(
        "field", F.inline("top").alias("item", "approx_count"), "total"
    )
    return top_items.filter(F.col("approx_count") / F.col("total") >= min_share)

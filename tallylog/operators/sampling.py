"""Weighted sampling, stratified by date and status code, for a static dashboard."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.functions.numbers import floor_div
from tallylog.functions.times import utc_date
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup
from tallylog.operators.series import explode_range
from tallylog.operators.skew import aggregate_skewed, estimate_task_count
from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA
from tallylog.scratch import materialize

SAMPLE_SCHEMA = f"{LOG_SCHEMA}, weight double"

_STRATUM_KEYS = ["log_date", "response"]
_BAND_BITS = 14
_MAX_DENOMINATOR = 10**9


def stratified_sample(
    logs: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n * fraction) of the n requests for each date and response.

    ``weight`` is the number of requests a sampled row represents. The sample depends only on the
    data and the seed, not on row order: each row is hashed, and the lowest hashes in each stratum
    are selected. Hashes are first counted in bands, so only bands with selected rows are sorted.
    """
    if not 1 / _MAX_DENOMINATOR <= fraction <= 1:
        raise ValueError("fraction must be from a billionth to 1")
    hashed_logs = _with_sampling_hash(filter_not_null(logs, "time"), seed).withColumns(
        {"log_date": utc_date(), "band": F.shiftright("ticket", 64 - _BAND_BITS)}
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    stratum_size = F.col("size")
    sample_size = F.col("quota")
    bands = (
        hashed_logs.groupBy(*_STRATUM_KEYS, "band")
        .count()
        .withColumn(
            "below",
            F.sum("count").over(stratum_window.orderBy("band")) - F.col("count"),
        )
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("quota", _exact_ceiling(stratum_size, fraction))
        .select(
            *_STRATUM_KEYS,
            "band",
            (stratum_size / sample_size).alias("weight"),
            (sample_size - F.col("below")).alias("places"),
        )
    )
    band_window = Window.partitionBy(*_STRATUM_KEYS, "band").orderBy(
        "ticket", *LOG_COLUMNS
    )
    return (
        join_lookup(
            hashed_logs, bands.filter(F.col("places") > 0), [*_STRATUM_KEYS, "band"]
        )
        .withColumn("place", F.row_number().over(band_window))
        .filter(F.col("place") <= F.col("places"))
        .select(*LOG_COLUMNS, "weight")
    )


def _exact_ceiling(size: Column, fraction: float) -> Column:
    """Compute ceil(size * fraction) with integers, since 100 * 0.07 > 7 in floating point."""
    numer, denom = (
        Fraction(str(fraction)).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()
    )
    return floor_div(size, denom) * numer - floor_div(-(size % denom) * numer, denom)


def _with_sampling_hash(logs: DataFrame, seed: int) -> DataFrame:
    """Add a 64-bit hash, ``ticket``. Duplicates are numbered so each is sampled independently."""
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = [F.col(name).isNull() for name in LOG_COLUMNS]
    content_hash = F.xxhash64(F.lit(seed), *LOG_COLUMNS, *null_flags)
    distinct_logs = aggregate_skewed(
        logs, LOG_COLUMNS, [F.count("*").alias("count")], estimate_task_count(logs)
    )
    row_counts = materialize(distinct_logs.withColumn("content", content_hash))
    first_occurrences = row_counts.withColumn("copy", F.lit(1).cast("bigint"))
    duplicates = explode_range(
        row_counts, F.lit(2).cast("bigint"), F.col("count"), "copy"
    )
    sampling_hash = F.xxhash64("content", "copy").alias("ticket")
    return first_occurrences.unionByName(duplicates).select(*LOG_COLUMNS, sampling_hash)

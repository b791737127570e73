"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.functions.numbers import floor_div
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.filters import filter_not_null

_BAND_BITS = 16


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each non-null value in each group."""
    return enable_shuffle_reuse(
        filter_not_null(df, value_col).groupBy(*keys, value_col).count()
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size`` and named percentile columns from an integer `histogram`.

    Uses the nearest-rank method: percentile p of n values is the value at ascending rank
    ceil(p * n / 100). Groups with a null key are excluded.

    Spark's ``percentile`` holds all distinct values of a group in one task. This function instead
    counts values in bands of 65,536 consecutive integers, locates the band containing each target
    rank, and sorts only those bands.
    """
    band_keys = [*keys, "_band"]
    banded = counts.withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*keys)
    bands = (
        banded.groupBy(*band_keys)
        .agg(F.sum("count").alias("_in_band"))
        .withColumns(
            {
                "size": F.sum("_in_band").over(group_window),
                "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
                - F.col("_in_band"),
            }
        )
    )
    has_target_rank = F.lit(False)
    for pct in percents.values():
        has_target_rank |= (_percentile_rank(pct) - F.col("_below")).between(
            1, F.col("_in_band")
        )

    cumulative_count = F.col("_below") + F.sum("count").over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    ranked = banded.join(bands.filter(has_target_rank), band_keys).withColumn(
        "_reached", cumulative_count
    )
    return ranked.groupBy(*keys, "size").agg(
        *[
            F.min(
                F.when(F.col("_reached") >= _percentile_rank(pct), F.col(value_col))
            ).alias(name)
            for name, pct in percents.items()
        ]
    )


def _percentile_rank(pct: int) -> Column:
    return F.greatest(floor_div(F.col("size") * pct + 99, 100), F.lit(1))

"""Distributed gap filling and trailing windows for regular time series."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylog.functions.numbers import floor_div
from tallylog.functions.times import from_micros, period_number
from tallylog.session import shuffle_partitions

_RANGE_BLOCK_SIZE = 10_000
_SPANS_PER_BLOCK = 8


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped. Long ranges are split into blocks, which are
    repartitioned across tasks before being exploded.
    """
    blocks = df.filter(start <= end).withColumn(
        "_block", F.explode(F.sequence(start, end, F.lit(_RANGE_BLOCK_SIZE)))
    )
    block_start = F.col("_block")
    block_values = F.sequence(
        block_start, F.least(block_start + (_RANGE_BLOCK_SIZE - 1), end)
    )
    repartitioned = blocks.repartition(shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(output_col, F.explode(block_values)).drop("_block")


def fill_periods(series: DataFrame, time_col: str, period_micros: int) -> DataFrame:
    """Add a null-filled row for each missing period between the first and last of a series.

    The series is scanned twice, so it should be cheap to compute or use `enable_shuffle_reuse`.
    """
    bounds = series.agg(
        period_number(F.min(time_col), period_micros).alias("first"),
        period_number(F.max(time_col), period_micros).alias("last"),
    )
    period_numbers = explode_range(bounds, F.col("first"), F.col("last"), "number")
    periods = period_numbers.select(
        from_micros(F.col("number") * period_micros).alias(time_col)
    )
    return periods.join(series, time_col, "left")


def with_trailing_windows(
    series: DataFrame,
    time_col: str,
    period_micros: int,
    span: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``span`` periods of ``period_micros`` each.

    ``build_columns`` receives a window ordered by period number, for use with
    ``rangeBetween(-n, 0)``. The series is partitioned into overlapping blocks, each of which
    includes the last ``span`` periods of the previous block.
    """
    block_size = _SPANS_PER_BLOCK * max(span, 1)
    period = F.col("_period")
    block_id = floor_div(period, block_size)
    return (
        series.withColumn("_period", period_number(F.col(time_col), period_micros))
        .withColumn(
            "_block",
            F.explode(F.sequence(block_id, floor_div(period + span, block_size))),
        )
        .withColumns(build_columns(Window.partitionBy("_block").orderBy("_period")))
        .filter(F.col("_block") == block_id)
        .drop("_period", "_block")
    )

"""Range partitioning and distributed prefix sums, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.operators.joins import join_null_safe
from tallylog.scratch import materialize
from tallylog.session import shuffle_partitions


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_columns: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each ``output_name: input_column`` in ``sum_columns``.

    Sums start from 0 for each value of ``keys``. Rows are evenly range-partitioned, so a skewed key
    or a long run of ties is spread over many tasks. Each task computes its local prefix sums and
    adds the total for the same key from all preceding partitions.
    """
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_origin.repartitionByRange(*keys, *order_by, "_origin")
    # Every job resamples the range bounds, so materialize to keep partition assignments stable.
    partitioned = materialize(
        partitioned.select(*df.columns, F.spark_partition_id().alias("_range"))
    )

    totals = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(c).alias(c) for c in sum_columns.values())
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "_range",
        *keys,
        *(F.sum(c).over(offset_window).alias(name) for name, c in sum_columns.items())
    )
    # Only a partition's first key can continue from an earlier partition, so this broadcasts at
    # most one row per partition.
    offsets = F.broadcast(offsets.dropna(subset=list(sum_columns)))

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    return (
        join_null_safe(repartitioned, offsets, ["_range", *keys], "left")
        .withColumns(
            {
                n: F.zeroifnull(n) + F.zeroifnull(F.sum(c).over(local_window))
                for n, c in sum_columns.items()
            }
        )
        .drop("_range")
    )


def compute_range_bounds(df: DataFrame, key: Column) -> list:
    """Return sorted inclusive upper bounds of roughly equal-sized ranges, one per shuffle task."""
    # Without an explicit count, Spark would coalesce partitions by key size, not full row size.
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned = (
        df.select(key.alias("key")).dropna().repartitionByRange(num_partitions, "key")
    )
    bounds = partitioned.groupBy(F.spark_partition_id()).agg(F.max("key").alias("key"))
    return sorted({row.key for row in bounds.collect()})


def range_partition_id(key: Column, bounds: Sequence) -> Column:
    """Count the ``bounds`` (from `compute_range_bounds`) below ``key``, using binary search."""
    if not bounds:
        return F.lit(0)
    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            is_less = F.try_element_at(F.lit(list(bounds)), index + stride) < value
            return F.when(is_less, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrap the key in an array so it is evaluated once instead of at every search step.
    return F.transform(F.array(key), binary_search)[0]

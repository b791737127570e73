"""Partition sizing by row count, and hot key detection for skewed data.

Like Spark's range partitioning, these helpers use a small random sample. The estimates affect only
how rows are partitioned, never which rows are processed or the results.
"""

from collections import Counter
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.session import shuffle_partitions

PROBE_FRACTION = 0.02

# Target row count per sort or aggregation task, regardless of input size.
ROWS_PER_TASK = 250_000

_PARTS_PER_TASK = 4
_MAX_PARTS = 16_384


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A key that collides with a hot key is also treated as hot."""
    return F.hash(*keys) if keys else F.lit(0)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed: one for a small input, otherwise at least one per core."""
    estimate = ceil(
        df.sample(PROBE_FRACTION, seed=0).count() / PROBE_FRACTION / ROWS_PER_TASK
    )
    return (
        max(estimate, df.sparkSession.sparkContext.defaultParallelism)
        if estimate > 1
        else 1
    )


def place(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, as sized by `estimate_task_count`.

    Only small inputs use the session default, because adaptive query execution sizes partitions
    by compressed bytes and never adds tasks to a sort or an aggregation.
    """
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def aggregate_skewed(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], tasks: int
) -> DataFrame:
    """Aggregate skewed data where most keys have one or two rows and a few may have very many.

    Map-side aggregation would hold an entire input split in memory while barely reducing the
    shuffle, so it is used only for hot keys.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    if tasks == 1:
        return aggregate(df)
    hot_hashes = sorted(
        find_hot_values(quantile_boundaries(df, key_hash(keys), tasks=tasks)[0])
    )
    is_hot_key = key_hash(keys).isin(hot_hashes)
    non_skewed_df = place(df.filter(~is_hot_key), keys, tasks)
    return aggregate(non_skewed_df).unionByName(aggregate(df.filter(is_hot_key)))


def quantile_boundaries(
    df: DataFrame, *values: Column, tasks: int = 1
) -> list[list[float]]:
    """Estimate each column's equal-frequency bucket boundaries, a few buckets per shuffle task."""
    buckets = min(
        _PARTS_PER_TASK * max(tasks, shuffle_partitions(df.sparkSession)), _MAX_PARTS
    )
    names = [f"value_{i}" for i in range(len(values))]
    sample = df.sample(PROBE_FRACTION, seed=0).select(*values).toDF(*names)
    return sample.approxQuantile(
        names, [i / buckets for i in range(buckets + 1)], 0.25 / buckets
    )


def find_hot_values(boundaries: list[float]) -> dict[int, int]:
    """Map each value that fills a whole `quantile_boundaries` bucket to its boundary count."""
    return {
        int(value): count for value, count in Counter(boundaries).items() if count > 1
    }

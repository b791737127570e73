"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallylog.operators.skew import find_hot_values, quantile_boundaries, key_hash
from tallylog.scratch import materialize, stored_bytes

# Maximum row count and decoded size in bytes of a broadcast lookup table.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Apply `join_null_safe` to a ``lookup`` with few rows per key, as an inner or any left join.

    The lookup is materialized to measure its size. A small one is broadcast, unless the session
    disables broadcast joins. Otherwise the hot keys of ``df`` are salted: their rows are spread
    across several tasks, and the matching lookup rows are replicated to each.
    """
    lookup = materialize_lookup(lookup)
    broadcast_off = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if not broadcast_off and _fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how, condition)

    num_salts = _salts_per_key(df, keys)
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Without the hint, Spark would choose the join strategy from the lookup's compressed size.
    return join_null_safe(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup unless it is already stored, so that several joins can reuse it."""
    return materialize(lookup) if stored_bytes(lookup) is None else lookup


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional ``condition``, keeping the left keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    join_expr = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_expr, how).drop(
        *right_aliases.values()
    )


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Let adaptive query execution (AQE) split hot keys in a join with this aggregate.

    AQE only does so if both sides come directly from a shuffle, which an aggregate on the join key
    doesn't. Use this when both sides are already aggregated, such as the edges of a graph.
    """
    return aggregated.hint("rebalance")


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup is within the broadcast row and size limits.

    Parquet can compress rows 1000x, so the decoded size is checked even when the files are small.
    """
    if stored_bytes(lookup) > BROADCAST_BYTES:
        return False
    size = sum(
        _decoded_bytes(lookup[i], field.dataType)
        for i, field in enumerate(lookup.schema)
    )
    # One row over the limit rules out a broadcast, so a single task can check without a shuffle.
    row_sizes = lookup.select(size.alias("size")).coalesce(1).limit(BROADCAST_ROWS + 1)
    row_count, total_bytes = row_sizes.agg(F.count("*"), F.sum("size")).first()
    return row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES


def _decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte word plus variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(value)).cast("bigint")
    if isinstance(data_type, ArrayType | MapType | StructType):
        # Each nested value takes at least three characters as text, and at most two words in a row.
        return 8 + 6 * F.zeroifnull(F.octet_length(value.cast("string"))).cast("bigint")
    return F.lit(8).cast("bigint")


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    hot_keys = find_hot_values(quantile_boundaries(df, key_hash(keys))[0])
    cases = [
        F.when(
            key_hash(keys).isin([key for key in hot_keys if hot_keys[key] == count]),
            count,
        )
        for count in sorted(set(hot_keys.values()))
    ]
    return F.coalesce(*cases, F.lit(1))

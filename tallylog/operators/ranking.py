"""Row numbering, top-k and deduplication, without sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.scratch import materialize

Order = Sequence[Column | str]


def with_position(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number in the given order, to an input of any size.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    total row count of the preceding partitions.
    """
    # Using the source partition ID as the last key lets a large set of ties span several ranges.
    salted = rows.withColumn("_origin", F.spark_partition_id())
    partitioned = salted.repartitionByRange(*order_by, "_origin")
    # Every job resamples the range boundaries, so materialize to keep the numbering stable.
    numbered = materialize(
        partitioned.sortWithinPartitions(*order_by).select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            index_in_partition().alias("_index")
        )
    )
    # Safe to broadcast: there is one row per shuffle partition, regardless of data volume.
    offsets = numbered.groupBy("_range").agg(F.count("*").alias("_size"))
    preceding_count = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets = offsets.select("_range", preceding_count.alias("_earlier"))
    return numbered.join(F.broadcast(offsets), "_range").select(
        *rows.columns, (F.col("_earlier") + F.col("_index") + 1).alias("position")
    )


def top(rows: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its own top ``k``."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return rows.orderBy(*order_by).limit(k).withColumn("position", position)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the ``row_number`` limit before the shuffle (``WindowGroupLimit``, for ``k``
    up to 1000), so each task shuffles at most ``k`` rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("position", position).filter(F.col("position") <= k)
    return top_rows.withColumn("position", F.col("position").cast("bigint"))


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return top_per_group(rows, keys, [F.desc(name) for name in order_by], 1).drop(
        "position"
    )


def index_in_partition() -> Column:
    """Return the 0-based index in a partition (low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)

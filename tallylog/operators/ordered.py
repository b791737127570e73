"""Running totals and lag/lead values per key, for skewed keys too large for one task.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. Here the rows of a hot key
are split into consecutive time chunks. The window runs within each chunk, and one summary row per
chunk propagates the result across chunks, so it is exact for any choice of boundaries. The number
of chunks and tasks scales with the row count, so per-task memory doesn't grow with the input.
"""

from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylog.functions.times import micros, utc_date
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.skew import (
    find_hot_values,
    quantile_boundaries,
    aggregate_skewed,
    key_hash,
    place,
    estimate_task_count,
)

CHUNK = "_chunk"
TASK = "_task"

# Sentinel chunk id for keys that are not split.
_UNSPLIT_CHUNK = -(2**31)


class CumulativeAggregate(NamedTuple):
    """An aggregate over preceding or following rows, with a function to combine partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    includes_own_row: bool = False
    looks_ahead: bool = False


class _ChunkBoundaries(NamedTuple):
    """Hot key hashes (``busy``) and the time boundaries that split their rows into slots.

    Each slot is its own chunk, unless ``first_slots`` lists the slots at which new chunks begin.
    """

    keys: Sequence[str]
    busy: list[int]
    times: list[float]
    first_slots: Sequence[float] = ()
    numbers_tasks: bool = False

    @property
    def is_busy(self) -> Column:
        """Whether a row has a hot key, which is split into chunks."""
        return key_hash(self.keys).isin(self.busy)

    @property
    def crowded(self) -> bool:
        """Whether a single timestamp of a hot key may have enough rows to fill a chunk."""
        return bool(self.busy and find_hot_values(self.times))

    def slot(self, time_bucket: Column) -> Column:
        """Encode the key and time bucket as one slot id that increases with time within a key."""
        return key_hash(self.keys).cast("bigint") * (len(self.times) + 1) + time_bucket

    def add_chunk(
        self, df: DataFrame, time_col: str, output_col: str = CHUNK
    ) -> DataFrame:
        """Add the id of the chunk that contains each row's ``time_col`` value."""
        if not self.busy:
            return df.withColumn(output_col, F.lit(_UNSPLIT_CHUNK))
        bucketed = _with_bucket(df, micros(F.col(time_col)), self.times)
        if self.first_slots:
            bucketed = _with_bucket(
                bucketed, self.slot(F.col("_bucket")), self.first_slots
            )
        chunk_id = F.when(self.is_busy, F.col("_bucket")).otherwise(_UNSPLIT_CHUNK)
        return bucketed.select(*df.columns, chunk_id.alias(output_col))

    def place(self, chunked: DataFrame, num_tasks: int) -> DataFrame:
        """Repartition into ``num_tasks`` partitions, co-locating each chunk for later steps."""
        if self.numbers_tasks:
            partition_id = F.pmod(key_hash([*self.keys, CHUNK]), F.lit(num_tasks))
            return chunked.withColumn(TASK, partition_id).repartitionById(
                num_tasks, TASK
            )
        # Spark drops a constant from grouping and window keys but not from shuffle keys. The
        # mismatch would trigger another full shuffle, using the session's shuffle partition count.
        is_unsplit = self.keys and not self.busy
        return place(
            chunked, self.keys if is_unsplit else [*self.keys, CHUNK], num_tasks
        )


def cumulative_sum(value: Column) -> CumulativeAggregate:
    """Sum over the current row and all preceding rows."""
    return CumulativeAggregate(
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        value,
        includes_own_row=True,
    )


def max_preceding(value: Column) -> CumulativeAggregate:
    """Take the maximum non-null value of all preceding rows; for a timestamp, the previous one."""
    return CumulativeAggregate(F.max, F.greatest, value)


def min_following(value: Column) -> CumulativeAggregate:
    """Take the minimum non-null value of all following rows; for a timestamp, the next one."""
    return CumulativeAggregate(F.min, F.least, value, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    merge_ties: Sequence[Column] | None = None,
    numbered_tasks: int | None = None,
    **aggs: CumulativeAggregate,
) -> DataFrame:
    """Add a column for each running aggregate per key. ``order_by`` must start with a timestamp.

    With ``merge_ties``, rows with equal ``keys`` and ``order_by`` values are first merged into one
    using those aggregates. They must preserve the results of ``aggs``, as a sum does for a running
    total.

    With ``numbered_tasks``, rows are shuffled into that many partitions and keep their partition id
    as `TASK`. An aggregation that also groups by it gives per-partition subtotals with no shuffle.

    Keys and timestamps must not be null. ``df`` is evaluated several times, so it should be cheap
    to compute.
    """
    num_tasks = numbered_tasks or estimate_task_count(df)
    partition_cols = [TASK] if numbered_tasks else []
    bounds = _compute_chunk_boundaries(df, keys, order_by[0], num_tasks)._replace(
        numbers_tasks=bool(numbered_tasks)
    )
    chunked = bounds.add_chunk(df, order_by[0])
    merged = bounds.place(chunked, num_tasks)
    if merge_ties is not None:
        group_cols = [*keys, CHUNK, *order_by]
        tie_aggs = [F.count("*").alias("_tied"), *merge_ties]
        # The merge and the window can share one shuffle, but ties are then shuffled unaggregated.
        if bounds.crowded:
            merged = bounds.place(
                aggregate_skewed(chunked, group_cols, tie_aggs, num_tasks), num_tasks
            )
        else:
            merged = merged.groupBy(*group_cols, *partition_cols).agg(*tie_aggs)
    return _apply_cumulative_aggregates(
        merged.drop("_tied"), chunked, keys, order_by, aggs, partition_cols
    )


def running_aggregates_over_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    **aggs: CumulativeAggregate,
) -> DataFrame:
    """Like `with_running_aggregates`, with one row per key and ``time`` where spans start or end.

    Aggregates can use ``arrivals``, the number of spans starting at that time, and ``net``, the
    number starting minus the number ending.
    """
    spans = df.select(*keys, start.alias("_start"), end.alias("_end"))
    events = _steps(spans, keys)
    num_tasks = estimate_task_count(events)
    bounds = _compute_chunk_boundaries(events, keys, "time", num_tasks)
    chunked = bounds.add_chunk(events, "time")
    group_cols = [*keys, CHUNK, "time"]
    sums = [F.sum(c).alias(c) for c in ("arrivals", "net")]
    if bounds.crowded:
        merged = bounds.place(
            aggregate_skewed(chunked, group_cols, sums, num_tasks), num_tasks
        )
    else:
        # A wide shuffle buffers each input split's entire output, so explode the spans after it.
        partitioned = bounds.place(_split_spans_by_chunk(spans, bounds), num_tasks)
        merged = _steps(partitioned, [*keys, CHUNK]).groupBy(*group_cols).agg(*sums)
    return _apply_cumulative_aggregates(merged, chunked, keys, ["time"], aggs)


def running_aggregates_over_series(
    series: DataFrame, time_col: str, **aggs: CumulativeAggregate
) -> DataFrame:
    """Like `with_running_aggregates`, for a single aggregated time series, chunked by day.

    The series should have about one row per minute.
    """
    chunked = enable_shuffle_reuse(series).withColumn(
        CHUNK, F.unix_date(utc_date(time_col))
    )
    return _apply_cumulative_aggregates(chunked, chunked, [], [time_col], aggs)


def with_chunks(
    df: DataFrame, keys: Sequence[str], time_col: str = "time"
) -> DataFrame:
    """Add a `CHUNK` id that increases with time within each key.

    Use this for logic that `with_running_aggregates` can't express.
    """
    num_tasks = estimate_task_count(df)
    bounds = _compute_chunk_boundaries(df, keys, time_col, num_tasks)
    chunked = bounds.add_chunk(df, time_col)
    return chunked if bounds.crowded else bounds.place(chunked, num_tasks)


def _compute_chunk_boundaries(
    df: DataFrame, keys: Sequence[str], time_col: str, num_tasks: int
) -> _ChunkBoundaries:
    hashes, times = quantile_boundaries(
        df, key_hash(keys), micros(F.col(time_col)), tasks=num_tasks
    )
    bounds = _ChunkBoundaries(keys, sorted(find_hot_values(hashes)), times)
    if num_tasks == 1 or len(bounds.busy) <= 1:
        return bounds
    # Larger inputs have both more hot keys and more time boundaries. Merging adjacent slots into
    # evenly sized chunks makes the summaries grow as the sum of the two instead of their product.
    slots = bounds.add_chunk(df.filter(bounds.is_busy), time_col)
    return bounds._replace(
        first_slots=quantile_boundaries(
            slots, bounds.slot(F.col(CHUNK)), tasks=num_tasks
        )[0]
    )


def _with_bucket(df: DataFrame, value: Column, bounds: Sequence[float]) -> DataFrame:
    """Set ``_bucket`` to the number of distinct bounds less than or equal to ``value``."""
    splits = [-inf, *sorted(set(bounds)), inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_at", outputCol="_cut")
    bucketed = bucketizer.transform(df.withColumn("_at", value))
    return bucketed.withColumn("_bucket", F.col("_cut").cast("int")).drop("_at", "_cut")


def _split_spans_by_chunk(spans: DataFrame, bounds: _ChunkBoundaries) -> DataFrame:
    """Add `CHUNK`, splitting spans that cross a boundary into two rows, each with one end null."""
    chunked = bounds.add_chunk(
        bounds.add_chunk(spans, "_start", "_first"), "_end", "_last"
    )
    first, last = F.col("_first"), F.col("_last")
    chunk_ids = F.when(first == last, F.array(first)).otherwise(F.array(first, last))
    return chunked.withColumn(CHUNK, F.explode(chunk_ids)).select(
        *bounds.keys,
        CHUNK,
        F.when(F.col(CHUNK) == first, F.col("_start")).alias("_start"),
        F.when(F.col(CHUNK) == last, F.col("_end")).alias("_end"),
    )


def _steps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    events = spans.select(
        *keys, F.posexplode(F.array("_start", "_end")).alias("is_end", "time")
    )
    return events.filter(F.col("time").isNotNull()).select(
        *keys,
        "time",
        (1 - F.col("is_end")).alias("arrivals"),
        (1 - 2 * F.col("is_end")).alias("net"),
    )


def _apply_cumulative_aggregates(
    df: DataFrame,
    unmerged: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, CumulativeAggregate],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    chunk_keys = [*keys, CHUNK]
    chunk_aggs = []
    carry_cols = []
    local_cols = {}
    result_cols = []
    for name, agg in aggs.items():
        carry_window = _window_spec(keys, [CHUNK], agg._replace(includes_own_row=False))
        local_window = _window_spec([*chunk_keys, *partition_cols], order_by, agg)
        chunk_aggs.append(agg.aggregate(agg.value).alias(name))
        carry_cols.append(
            agg.aggregate(F.col(name)).over(carry_window).alias(f"_far_{name}")
        )
        local_cols[f"_near_{name}"] = agg.aggregate(agg.value).over(local_window)
        result_cols.append(
            agg.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
        )

    summaries = (
        unmerged.filter(F.col(CHUNK) != _UNSPLIT_CHUNK)
        .groupBy(*chunk_keys)
        .agg(*chunk_aggs)
    )
    carryover = summaries.select(*chunk_keys, *carry_cols)
    if partition_cols:
        # Broadcast: there is only one row per chunk, and any other join would reshuffle all rows.
        carryover = F.broadcast(carryover)
    joined = df.withColumns(local_cols).join(carryover, chunk_keys, "left")
    return joined.select(*df.drop(CHUNK).columns, *result_cols)


def _window_spec(
    keys: Sequence[str], order_by: Sequence[str], agg: CumulativeAggregate
) -> WindowSpec:
    # Reverse the sort to look ahead, since Spark recomputes an unbounded-following frame per row.
    direction = F.desc if agg.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if agg.includes_own_row else -1
    )

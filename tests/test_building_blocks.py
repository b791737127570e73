"""Compare the skew-resistant operators with naive single-task implementations."""

import random
from collections import Counter
from math import ceil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallylog.functions.times import MINUTE, from_micros
from tallylog.operators import ordered
from tallylog.operators.percentiles import exact_percentiles, histogram
from tallylog.operators.ranking import with_position
from tallylog.operators.series import explode_range, with_trailing_windows
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, create_df


def make_skewed_events(spark, num_rows):
    """Generate events where a third share a hot key and an overlapping third fall in one second."""
    row_id = F.col("id")
    event_micros = F.when(F.pmod(F.hash(row_id), F.lit(3)) == 0, row_id).otherwise(
        row_id * 10**7
    )
    return spark.range(num_rows).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 1000).alias("key"),
        from_micros(event_micros).alias("time"),
        F.when(row_id % 1001 == 0, row_id).alias("rare"),
    )


def test_hot_key_is_split_into_small_chunks(spark):
    chunks = ordered.with_chunks(make_skewed_events(spark, 90_000), ["key"]).groupBy(
        "key", ordered.CHUNK
    )
    assert chunks.count().agg(F.max("count")).first()[0] < 90_000 / 30


def test_running_aggregates_match_per_key_window(spark):
    events = make_skewed_events(spark, 6000)
    sparse_col = F.col("rare")
    actual = ordered.with_running_aggregates(
        events,
        ["key"],
        ["time"],
        total=ordered.cumulative_sum(sparse_col),
        before=ordered.max_preceding(sparse_col),
        after=ordered.min_following(sparse_col),
    )
    key_window = Window.partitionBy("key").orderBy("time")
    expected = events.select(
        "*",
        F.zeroifnull(F.sum(sparse_col).over(key_window)),
        F.max(sparse_col).over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(sparse_col).over(key_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(actual, expected.collect())


def test_positions_are_consecutive_when_ties_span_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [500 if i % 2 else i for i in range(2000)]
    ranked = with_position(
        create_df(spark, zip(values), "value int"), [F.desc("value")]
    )
    assert_same_rows(ranked, zip(sorted(values, reverse=True), range(1, 2001)))
    assert len(ranked.inputFiles()) >= 7


def test_percentiles_are_exact_across_many_buckets(spark):
    rng = random.Random(4)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(301)],
        "band_edges": [
            rng.choice([-65_537, -65_536, -1, 0, 65_535, 65_536]) for _ in range(100)
        ],
        "single": [7],
    }
    df = create_df(
        spark,
        [(g, v) for g in groups for v in [*groups[g], None]],
        "g string, v bigint",
    )
    percentiles = {"p1": 1, "p7": 7, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            name,
            len(v),
            *[sorted(v)[ceil(p * len(v) / 100) - 1] for p in percentiles.values()],
        )
        for name, v in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(histogram(df, ["g"], "v"), ["g"], "v", percentiles), expected
    )


def test_explode_range_handles_long_empty_and_reversed_ranges(spark):
    ranges = [(-5, 25_000), (3, 3), (4, 3), (None, 1)]
    bounds = create_df(spark, ranges, "a bigint, b bigint")
    exploded = explode_range(bounds, F.col("a"), F.col("b"), "n")
    assert Counter(row.n for row in exploded.collect()) == Counter(
        [*range(-5, 25_001), 3]
    )


def test_trailing_windows_include_rows_from_previous_block(spark):
    minutes = sorted(random.Random(5).sample(range(200), 120))
    series = create_df(
        spark, [(timestamp_at(60 * m), m) for m in minutes], "t timestamp_ntz, m int"
    )
    rolling_sums = with_trailing_windows(
        series,
        "t",
        MINUTE,
        3,
        lambda window: {"sum": F.sum("m").over(window.rangeBetween(-3, 0))},
    )
    expected = [
        (m, sum(other for other in minutes if m - 3 <= other <= m)) for m in minutes
    ]
    assert_same_rows(rolling_sums.drop("t"), expected)

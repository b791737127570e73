"""Tests that compare latency smoothing and change point detection with brute-force results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylog.operators.change_points import (
    latency_change_points,
    find_segment_boundaries,
)
from tallylog.operators.latency import smoothed_latency_trend
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, create_logs_df, make_request

IGNORED_REQUESTS = [
    make_request(latency=0),
    make_request(latency=None),
    make_request(None),
    make_request(method=None, url=None),
]


@pytest.mark.parametrize("weight", [0.001, 0.1, 0.9])
def test_smoothing_continues_across_day_boundaries_and_gaps(spark, weight):
    rng = random.Random(9)
    minutes_by_method = {
        "GET": range(3200),
        "": sorted(rng.sample(range(20_000), 30)),
        "PUT": [5],
    }
    requests, expected = list(IGNORED_REQUESTS), []
    for method in minutes_by_method:
        smoothed = None
        for minute in minutes_by_method[method]:
            latencies = [
                rng.choice([1, 50, 2**31 - 1]) for _ in range(rng.randint(1, 2))
            ]
            requests += [
                make_request(60 * minute + 1, method=method, latency=ms)
                for ms in latencies
            ]
            mean = sum(latencies) / len(latencies)
            smoothed = (
                mean if smoothed is None else weight * mean + (1 - weight) * smoothed
            )
            expected.append((method, timestamp_at(60 * minute), mean, smoothed))
    assert_same_rows(
        smoothed_latency_trend(create_logs_df(spark, requests), weight), expected
    )


@settings(database=None, deadline=None)
@given(st.lists(st.floats(0, 10), min_size=1, max_size=9), st.sampled_from([0.1, 3.0]))
def test_segmentation_minimizes_cost(values, penalty):
    def compute_cost(boundaries):
        return sum(
            np.var(values[start:end]) * (end - start) + penalty
            for start, end in pairwise(boundaries)
        )

    size = len(values)
    segmentations = [
        change_points
        for n in range(size)
        for change_points in combinations(range(1, size), n)
    ]
    min_cost = min(
        compute_cost([0, *change_points, size]) for change_points in segmentations
    )
    assert compute_cost(
        find_segment_boundaries(np.array(values), penalty)
    ) == pytest.approx(min_cost, abs=1e-9)


def test_latency_regression_is_detected_as_separate_segment(spark):
    latency_by_hour = {
        0: 100,
        1: 100,
        5: 100,
        6: 3000,
        7: 3000,
        9: 3000,
        10: 100,
        11: 100,
    }
    requests = [
        make_request(3600 * hour, url=f"/item/{hour}", latency=latency)
        for hour, level in latency_by_hour.items()
        for latency in (level // 2, level * 2)
    ]
    assert_same_rows(
        latency_change_points(
            create_logs_df(spark, [*requests, make_request(), *IGNORED_REQUESTS])
        ),
        [
            ("/item/{id}", timestamp_at(0), timestamp_at(5 * 3600), 3, 100.0),
            ("/item/{id}", timestamp_at(6 * 3600), timestamp_at(9 * 3600), 3, 3000.0),
            ("/item/{id}", timestamp_at(10 * 3600), timestamp_at(11 * 3600), 2, 100.0),
            ("/", timestamp_at(0), timestamp_at(0), 1, 10.0),
        ],
    )

"""Compare sketches and samples with exact results, using enough rows to exceed sketch capacity."""

from collections import Counter
from datetime import timedelta
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from tallylog.functions.times import SECOND, duration, time_literal
from tallylog.operators import estimates
from tallylog.operators.parsing import encode_requests
from tallylog.operators.sampling import stratified_sample
from tallylog.streaming import windows
from tests.compare import assert_same_rows
from tests.rows import (
    START_TIME,
    StreamHarness,
    timestamp_at,
    create_logs_df,
    make_request,
)


@pytest.fixture(scope="module")
def logs(spark):
    """Return two hours of heavy traffic, then a few edge-case rows after a gap of over a day."""
    row_id = F.col("id")
    boundary_url = F.when(row_id % 200 == 1, "/at-the-threshold").when(
        row_id % 260 == 2, "/below"
    )
    columns = {
        "host": F.when(row_id % 3 == 0, "").when(
            row_id % 50 > 0, (row_id % 40_001).cast("string")
        ),
        "time": time_literal(START_TIME) + duration((row_id % 100) * 61 * SECOND),
        "method": F.when(row_id % 9 > 0, "GET").otherwise("POST"),
        "url": boundary_url.otherwise(F.concat(F.lit("/"), row_id.cast("string"))),
        "referer": F.when(row_id % 2 == 0, "-"),
        "latency": F.hash(row_id) % 100_000,
    }
    traffic = spark.range(0, 119_997, numPartitions=6).withColumns(columns).drop("id")
    edge_cases = [
        make_request(None),
        make_request(110_000, host=""),
        make_request(120_000, host=None, latency=None),
    ]
    return create_logs_df(spark, edge_cases).unionByName(
        traffic, allowMissingColumns=True
    )


@pytest.fixture(scope="module")
def table(logs):
    return logs.toPandas()


def assert_distinct_estimate(estimate, values):
    exact = values.nunique()
    assert abs(estimate - exact) <= (0.05 * exact if exact > 3 else 0)


def assert_percentile_estimate(estimate, values, percentile):
    sorted_values, size = sorted(values), len(values)
    rank = ceil(percentile * size / 100)
    tolerance = ceil(size / 200)
    assert estimate in sorted_values[max(rank - 1 - tolerance, 0) : rank + tolerance]


def test_distinct_host_and_url_estimates_are_within_tolerance(logs, table):
    rows = estimates.approx_distinct_hosts(logs).collect()
    assert Counter(row.grain for row in rows) == {"hour": 4, "day": 2, "all": 1}
    for row in rows:
        period_logs = table[table.time.notna()]
        if row.grain != "all":
            period_logs = period_logs[
                period_logs.time.dt.floor({"hour": "h", "day": "D"}[row.grain])
                == row[1]
            ]
        assert row.requests == len(period_logs)
        assert_distinct_estimate(row.approx_hosts, period_logs.host)
        assert_distinct_estimate(row.approx_urls, period_logs.url)


def test_rolling_visitors_merges_summaries_from_two_appends(
    spark, logs, table, tmp_path
):
    summaries = estimates.visitor_summary_table(spark, str(tmp_path))
    for method in ("GET", "POST"):
        summaries.append(
            estimates.hourly_visitor_summaries(logs.where(F.col("method") == method))
        )
    rows = estimates.rolling_visitors(summaries.read()).orderBy("time_hour").collect()
    assert [row.time_hour for row in rows] == [
        timestamp_at(3600 * hour) for hour in range(31)
    ]
    for row in rows:
        in_window = table.time.dt.floor("h").between(
            row.time_hour - timedelta(hours=23), row.time_hour
        )
        assert row.requests_24h == table.host[in_window].count()
        assert_distinct_estimate(row.approx_hosts_24h, table.host[in_window])


def test_latency_percentiles_are_within_tolerance(logs, table):
    valid_logs = table.dropna(subset=["time", "latency"])
    groups = dict(
        list(valid_logs.groupby([valid_logs.time.dt.floor("h"), "method"]).latency)
    )
    rows = estimates.approx_latency_percentiles(logs).collect()
    assert len(rows) == len(groups)
    for row in rows:
        latencies = groups[row.time_hour, row.method]
        assert (row.requests, row.max_latency) == (len(latencies), latencies.max())
        for percentile in (50, 95, 99):
            assert_percentile_estimate(row[f"p{percentile}"], latencies, percentile)


def test_heavy_hitter_counts_are_within_tolerance(logs, table):
    rows = estimates.approx_heavy_hitters(logs).collect()
    expected = {("host", ""), ("referer", "-"), ("url", "/at-the-threshold")}
    assert {row[:2] for row in rows} == expected
    for row in rows:
        values = table[row.field]
        assert row.total == values.count()
        assert abs(row.approx_count - (values == row.item).sum()) <= row.total / 1000


def test_streaming_minute_estimates_are_within_tolerance(spark, logs, table, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    estimate_table = windows.minute_estimate_table(spark, harness.path("table"))
    for method in ("GET", "POST"):
        harness.topic.send(encode_requests(logs.where(F.col("method") == method)))
        harness.run(
            lambda messages, **options: windows.track_minute_estimates(
                messages, estimate_table, **options
            )
        )
    groups = dict(list(table.groupby(table.time.dt.floor("min"))))
    rows = estimate_table.read().collect()
    assert len(rows) == len(groups)
    for row in rows:
        minute_logs = groups[row.time_minute]
        assert row.requests == len(minute_logs)
        assert_distinct_estimate(row.approx_hosts, minute_logs.host)
        if minute_logs.latency.count():
            assert_percentile_estimate(
                row.p95_latency, minute_logs.latency.dropna(), 95
            )
        else:
            assert row.p95_latency is None


def test_stratified_sample_has_exact_size_and_weight_per_stratum(spark):
    stratum_sizes = {
        (0, "200"): 700,
        (0, None): 101,
        (0, " 200"): 1,
        (86_400, "200"): 100,
    }
    requests = [
        make_request(offset_seconds + n % 50, response=response)
        for (offset_seconds, response), size in stratum_sizes.items()
        for n in range(size)
    ]
    sample = stratified_sample(
        create_logs_df(spark, [*requests, make_request(None)]), 0.07
    ).collect()
    sample_counts = Counter((row.time.day, row.response, row.weight) for row in sample)
    assert sample_counts == {
        (23, "200", 700 / 49): 49,
        (23, None, 101 / 8): 8,
        (23, " 200", 1.0): 1,
        (24, "200", 100 / 7): 7,
    }
    assert Counter(row[:10] for row in sample) <= Counter(requests)


def test_sampling_is_unbiased_for_duplicates_and_order_independent(spark):
    requests = [make_request(host="copy")] * 15_000 + [
        make_request(n / 10) for n in range(30_000)
    ]
    sample = stratified_sample(create_logs_df(spark, requests), 0.02, seed=1).collect()
    duplicate_fraction = sum(row.host == "copy" for row in sample) / len(sample)
    assert abs(duplicate_fraction - 1 / 3) < 1.5 / sqrt(len(sample))
    assert_same_rows(
        stratified_sample(create_logs_df(spark, requests[::-1]), 0.02, seed=1), sample
    )
    assert set(
        stratified_sample(create_logs_df(spark, requests), 0.02, seed=2).collect()
    ) != set(sample)

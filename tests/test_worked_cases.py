"""Test reports against hand-computed results on small inputs, covering boundary values, ties and nulls."""

from datetime import date

from tallylog.operators import (
    errors,
    incidents,
    latency,
    load,
    navigation,
    quality,
    visitors,
)
from tallylog.schema import MESSAGE_SCHEMA
from tallylog.sources.dataset import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, create_df, create_logs_df, make_request

MICROSECOND = 0.000001
SECONDS_TO_MIDNIGHT = 10_800
SITE = "https://shop.test"
INVALID_REQUESTS = [make_request(None), make_request(5, host=None)]


def test_session_continues_after_exactly_thirty_idle_minutes(spark):
    initial_requests = [
        make_request(0, url="/b"),
        make_request(0, url="/a", response=" 404 "),
        make_request(0, url=None),
    ]
    later_requests = [
        make_request(1800, url=None, response="4o4"),
        *[make_request(3600 + MICROSECOND, response="500")] * 2,
    ]
    assert_same_rows(
        visitors.host_sessions(
            create_logs_df(spark, initial_requests + later_requests + INVALID_REQUESTS)
        ).drop("host"),
        [
            (timestamp_at(0), timestamp_at(1800), 4, 2, 1, "/a", None),
            (*[timestamp_at(3600 + MICROSECOND)] * 2, 2, 1, 2, "/", "/"),
        ],
    )


def test_funnel_requires_successful_steps_in_strict_time_order(spark):
    steps = ["/", "/account/signup", "/account/signin", "/account"]
    times_by_host = {
        "through": [0, 1, 2, 86_400],
        "tied": [0, 1, 1, 2],
        "backwards": [3, 2, 1, 0],
    }
    requests = [
        make_request(t, host=host, url=url)
        for host in times_by_host
        for t, url in zip(times_by_host[host], steps)
    ]
    requests += [
        make_request(4, host="backwards", url=steps[1], response="400"),
        *INVALID_REQUESTS,
    ]
    expected = zip(range(1, 5), steps, [3, 2, 1, 1])
    assert_same_rows(
        visitors.signup_funnel(create_logs_df(spark, requests)),
        [
            (date(2025, 1, 23), step, url, host_count, host_count / 3)
            for step, url, host_count in expected
        ],
    )


def test_back_to_back_requests_are_not_concurrent(spark):
    spans = [
        (10, 1000),
        (11, 1000),
        (50, 130_000),
        (59, 1000),
        (70, 5),
        (70, 5),
        (5, 0),
        (6, None),
    ]
    logs_df = create_logs_df(
        spark, [make_request(start, latency=latency_ms) for start, latency_ms in spans]
    )
    assert_same_rows(
        load.peak_concurrency(logs_df),
        [
            (timestamp_at(0), 4, 2, timestamp_at(59)),
            (timestamp_at(60), 2, 3, timestamp_at(70)),
            (timestamp_at(120), 0, 1, timestamp_at(120)),
        ],
    )


def test_rate_window_excludes_requests_exactly_sixty_seconds_old(spark):
    requests = (
        [make_request(0)] * 20
        + [make_request(60)] * 20
        + [make_request(120 - MICROSECOND), make_request(180 - MICROSECOND)]
    )
    assert_same_rows(
        load.host_rate_peaks(create_logs_df(spark, requests + INVALID_REQUESTS)).drop(
            "host"
        ),
        [(42, 21, timestamp_at(120 - MICROSECOND), 1)],
    )


def test_parent_view_is_strictly_earlier_and_within_thirty_minutes(spark):
    views = [(0, "/a", "https://out.test"), (0, "/a", None), (0, "/tied", f"{SITE}/a")]
    views += [(1800, "/b", f"{SITE}/a"), (1801, "/c", f"{SITE}/b")]
    views += [(1800 + MICROSECOND, "/late", f"{SITE}/a")]
    logs_df = create_logs_df(
        spark,
        [make_request(t, url=url, referer=referer) for t, url, referer in views]
        + INVALID_REQUESTS,
    )
    assert_same_rows(
        navigation.entry_source_attribution(logs_df, SITE).drop("host"),
        [
            (timestamp_at(0), "/a", "https://out.test", 3, 2, timestamp_at(1801)),
            (timestamp_at(0), "/tied", f"{SITE}/a", 1, 0, timestamp_at(0)),
            (
                timestamp_at(1800 + MICROSECOND),
                "/late",
                f"{SITE}/a",
                1,
                0,
                timestamp_at(1800 + MICROSECOND),
            ),
        ],
    )


def test_transitions_break_ties_by_url_and_exclude_gaps_over_thirty_minutes(spark):
    views = [
        (0, "/p/2"),
        (0, "/p/1?x"),
        (0, "/p/2"),
        (9, None),
        (1800, "/q"),
        (3600 + MICROSECOND, "/r"),
    ]
    logs_df = create_logs_df(
        spark, [make_request(t, url=url) for t, url in views] + INVALID_REQUESTS
    )
    assert_same_rows(
        navigation.route_transitions(logs_df),
        [("/p/{id}", "/p/{id}", 1, 0.5, 0.0), ("/p/{id}", "/q", 1, 0.5, 1800.0)],
    )


def test_error_recovery_ignores_success_with_same_timestamp_as_failure(spark):
    responses = [
        (0, "399"),
        (5, "500"),
        (5, "599"),
        (5, "200"),
        (6, "404"),
        (7, "200"),
        (8, "503"),
    ]
    requests = [
        make_request(t, response=code)
        for t, code in [*responses, (9, "600"), (None, "500")]
    ]
    assert_same_rows(
        errors.error_recovery(
            create_logs_df(
                spark, [*requests, make_request(1, url=None, response="500")]
            )
        ),
        [
            ("/", timestamp_at(5), 2, timestamp_at(0), timestamp_at(7), 2_000_000),
            ("/", timestamp_at(8), 1, timestamp_at(7), None, None),
        ],
    )


def test_error_burst_requires_twenty_percent_error_rate_and_spans_midnight(spark):
    counts_by_minute = {-60: (1, 4), 0: (2, 0), 120: (1, 0), 180: (1, 5)}
    requests = [
        make_request(SECONDS_TO_MIDNIGHT + start, response=code)
        for start, (error_count, other_count) in counts_by_minute.items()
        for code in ["500"] * error_count + [None] * other_count
    ]
    assert_same_rows(
        errors.error_bursts(
            create_logs_df(spark, [*requests, make_request(None, response="500")])
        ),
        [
            (
                timestamp_at(SECONDS_TO_MIDNIGHT - 60),
                timestamp_at(SECONDS_TO_MIDNIGHT),
                2,
                7,
                3,
                1.0,
            ),
            (
                timestamp_at(SECONDS_TO_MIDNIGHT + 120),
                timestamp_at(SECONDS_TO_MIDNIGHT + 120),
                1,
                1,
                1,
                1.0,
            ),
        ],
    )


def test_traffic_gap_must_exceed_sixty_seconds(spark):
    logs_df = create_logs_df(
        spark, [make_request(t) for t in (0, 60, 60, 120 + MICROSECOND, 86_400, None)]
    )
    assert_same_rows(
        errors.traffic_gaps(logs_df),
        [
            (timestamp_at(60), timestamp_at(120 + MICROSECOND), 60_000_001, 0),
            (
                timestamp_at(120 + MICROSECOND),
                timestamp_at(86_400),
                86_279_999_999,
                1437,
            ),
        ],
    )


def test_anomaly_requires_ten_baseline_minutes_in_last_hour_and_latency_above_threshold(
    spark,
):
    medians = {
        **dict(enumerate([10, 10, 12, 12, 14, 14, 16, 16, 18, 18])),
        60: 24,
        61: 25,
        63: 99,
    }
    requests = [
        make_request(60 * minute, latency=value) for minute, value in medians.items()
    ]
    requests += [make_request(3601, latency=500), make_request(3720, latency=None)]
    actual = sorted(
        latency.latency_anomalies(create_logs_df(spark, requests)).collect()
    )
    assert actual[9:] == [
        (timestamp_at(540), 18, 9, None, None, False),
        (timestamp_at(3600), 24, 10, 14, 2, False),
        (timestamp_at(3660), 25, 10, 14, 2, True),
        (timestamp_at(3780), 99, 9, None, None, False),
    ]


def test_incident_interval_includes_start_and_excludes_end(spark):
    incident_labels = [
        (1, timestamp_at(0), timestamp_at(10), None),
        (2, timestamp_at(0), None, "/a%"),
        (3, timestamp_at(10), timestamp_at(0), None),
    ]
    requests = [
        make_request(0, url=None, response="500"),
        make_request(10, url="/a%b", latency=None),
    ]
    requests += [make_request(9, url="/ab", host=None, response="500", latency=20)]
    requests += [make_request(-MICROSECOND), make_request(None)]
    incident_labels = create_df(
        spark, incident_labels, TABLE_SCHEMAS["incident_labels"]
    )
    assert_same_rows(
        incidents.incident_impact(create_logs_df(spark, requests), incident_labels),
        [(1, 2, 2, 1, 15.0), (2, 1, 0, 0, None), (3, 0, 0, 0, None)],
    )


def test_topic_partition_report_counts_gaps_and_missing_offsets(spark):
    values_by_offset = {62: b"ab", 63: None, 64: b"", 66: b"c", 200: None}
    rows = [
        (0, offset, timestamp_at(0), value)
        for offset, value in values_by_offset.items()
    ]
    messages_df = create_df(
        spark, [*rows, (7, 5, timestamp_at(0), None)], MESSAGE_SCHEMA
    )
    assert_same_rows(
        quality.topic_partition_report(messages_df),
        [(0, 5, 5 / 6, 62, 200, 2, 134, 3), (7, 1, 1 / 6, 5, 5, 0, 0, 0)],
    )

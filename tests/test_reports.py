"""Check the live and history dashboards against hand-computed results for eight requests."""

import pytest

from tallylog.operators.reports import (
    HISTORY_PANELS,
    LIVE_PANELS,
    history_report,
    live_report,
)
from tests.rows import timestamp_at, create_logs_df, make_request

REQUESTS = [
    make_request(-0.000001, host="1", url="/usr", response="502", latency=900),
    make_request(0, host="2", url="/usr", latency=100),
    make_request(
        10.5, host="3", method="POST", url="/usr/login", response="404", latency=200
    ),
    make_request(20, host="4", url="/usr/login", response="500", latency=600),
    make_request(
        30, host="5", method="PUT", url="/usr/admin", response="304", latency=300
    ),
    make_request(59.999999, host="6", url="/usr", response="404", latency=800),
    make_request(
        185,
        host="7",
        method="DELETE",
        url="/usr/register",
        response="400",
        latency=1000,
    ),
    make_request(195, host="8", url="/usr", response="399", latency=3000),
]


@pytest.fixture
def logs(spark):
    return create_logs_df(spark, REQUESTS)


def get_ordered_rows(panel_df):
    rows = panel_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def test_history_report(logs):
    report = {
        name: get_ordered_rows(panel_df)
        for name, panel_df in history_report(logs, timestamp_at(0)).items()
    }
    assert report == {
        "latency_per_minute": [
            (timestamp_at(0), 400),
            (timestamp_at(60), None),
            (timestamp_at(120), None),
            (timestamp_at(180), 2000),
        ],
        "requests_per_minute": [
            (timestamp_at(0), "GET", 3),
            (timestamp_at(0), "POST", 1),
            (timestamp_at(0), "PUT", 1),
            (timestamp_at(180), "DELETE", 1),
            (timestamp_at(180), "GET", 1),
        ],
        "method_counts": [("GET", 4), ("DELETE", 1), ("POST", 1), ("PUT", 1)],
        "top_urls": [
            ("/usr", 3),
            ("/usr/login", 2),
            ("/usr/admin", 1),
            ("/usr/register", 1),
        ],
        "error_distribution": [("404", 2, 0.5), ("400", 1, 0.25), ("500", 1, 0.25)],
    }


def test_live_report_covers_full_calendar_minute(logs):
    report = {
        name: get_ordered_rows(panel_df)
        for name, panel_df in live_report(logs, timestamp_at(45)).items()
    }
    newest_first = REQUESTS[5:0:-1]
    assert report == {
        "latency_points": [(request.time, request.latency) for request in newest_first],
        "recent_logs": [(*request, timestamp_at(0)) for request in newest_first],
        "requests_per_minute": [
            (timestamp_at(0), "GET", 3),
            (timestamp_at(0), "POST", 1),
            (timestamp_at(0), "PUT", 1),
        ],
        "method_counts": [("GET", 3), ("POST", 1), ("PUT", 1)],
        "top_urls": [("/usr", 2), ("/usr/login", 2), ("/usr/admin", 1)],
        "error_distribution": [("404", 2, 2 / 3), ("500", 1, 1 / 3)],
    }


@pytest.mark.parametrize(
    ("build", "schemas"), [(live_report, LIVE_PANELS), (history_report, HISTORY_PANELS)]
)
def test_panels_without_requests_are_empty_with_expected_schema(logs, build, schemas):
    for name, panel_df in build(logs, timestamp_at(600)).items():
        assert ", ".join(map(" ".join, panel_df.dtypes)) == schemas[name]
        assert panel_df.collect() == []

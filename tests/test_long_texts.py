"""Tests that very long synthetic strings are processed without truncation or regex stack overflow."""

from tallylog.operators import csv_lines, latency, parsing, traffic
from tallylog.schema import LOG_COLUMNS
from tallylog.sources.dataset import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import (
    START_TIME,
    create_df,
    create_logs_df,
    create_messages_df,
    make_request,
)


def test_parses_long_payload(spark):
    request = make_request(url='/"\\é' * 100_000, useragent="x" * 2_000_000)
    assert_same_rows(
        parsing.parse_requests(create_messages_df(spark, [request])).select(
            LOG_COLUMNS
        ),
        [request],
    )


def test_parses_long_and_wide_csv_lines(spark):
    time = START_TIME.isoformat()
    unclosed_field = '"' + 'a,""' * 100_000
    lines = [
        "time,url",
        f'{time},{unclosed_field}"',
        f"{time},{unclosed_field}",
        f"{time},/" + ",x" * 50_000,
    ]
    numbered_lines = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    fields = csv_lines.extract_export_fields(
        create_df(spark, numbered_lines, TABLE_SCHEMAS["export_lines"])
    )
    accepted_df = parsing.filter_accepted(csv_lines.parse_fields(fields))
    assert_same_rows(
        accepted_df.select("line_no", "url"), [(2, 'a,"' * 100_000), (4, "/")]
    )


def test_handles_deep_path_and_long_user_agent(spark):
    logs = create_logs_df(
        spark, [make_request(url="/7" * 2000, useragent="É " * 100_000 + "Tablet")]
    )
    assert [row.route for row in latency.endpoint_scorecard(logs).collect()] == [
        "/{id}" * 2000
    ]
    assert_same_rows(traffic.path_tree_rollup(logs).select("depth"), zip(range(2001)))
    assert traffic.useragent_breakdown(logs).first().device == "tablet"

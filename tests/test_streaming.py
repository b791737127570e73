"""Test streaming jobs across batches, restarts and crashes. Malformed payloads are intentional."""

import os
import random
import time
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallylog.operators.reports import history_report
from tallylog.schema import LOG_COLUMNS
from tallylog.sources import archive, stores
from tallylog.sources.tables import FileTable
from tallylog.streaming import alerts, dashboards, ingest, retries, sessions, windows
from tests.compare import assert_same_rows
from tests.odd_data import make_edge_case_request
from tests.rows import (
    StreamHarness,
    timestamp_at,
    create_logs_df,
    create_messages_df,
    make_request,
)

JOBS = {
    "upsert": (ingest.upsert_requests, stores.keyed_serving_table),
    "drop_resends": (ingest.ingest_without_resends, stores.serving_table),
    "minute_windows": (windows.track_minute_windows, windows.minute_window_table),
    "minute_estimates": (windows.track_minute_estimates, windows.minute_estimate_table),
    "error_alerts": (alerts.track_error_alerts, alerts.error_alert_table),
    "denied_streaks": (alerts.alert_denied_streaks, alerts.denied_streak_table),
    "sessions": (sessions.track_sessions, sessions.session_table),
    "retries": (retries.track_retry_outcomes, retries.retry_outcome_table),
}


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def set_up_job(feed, name):
    job, open_table = JOBS[name]
    table = open_table(feed.spark, feed.path("table"))
    return partial(job, table=table), table


def set_up_ingestion(feed, job=ingest.ingest, **kwargs):
    table = stores.serving_table(feed.spark, feed.path("table"))
    quarantine = ingest.quarantine_table(feed.spark, feed.path("quarantine"))
    return partial(job, table=table, quarantine=quarantine, **kwargs), table, quarantine


@contextmanager
def crash_at(path, after_commit):
    """Inject a job failure just before or after the commit to the table at `path`."""
    original_commit = FileTable._commit

    def failing_commit(table, *args):
        if table.path != path or after_commit:
            original_commit(table, *args)
        if table.path == path:
            raise ConnectionError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileTable, "_commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            yield


@pytest.mark.parametrize("name", JOBS)
def test_batch_boundaries_and_crashes_do_not_change_the_result(
    spark, tmp_path, many_chunks, name
):
    rng = random.Random(3)
    requests = [make_edge_case_request(rng) for _ in range(700)]
    requests += requests[::7]
    baseline_feed = StreamHarness(spark, tmp_path / "whole")
    incremental_feed = StreamHarness(spark, tmp_path / "pieces")
    job, expected = set_up_job(baseline_feed, name)
    baseline_feed.run(job, requests)

    job, table = set_up_job(incremental_feed, name)
    incremental_feed.run(job, requests[:300])
    with crash_at(incremental_feed.path("table"), after_commit=False):
        incremental_feed.run(job, requests[300:750])
    with crash_at(incremental_feed.path("table"), after_commit=True):
        incremental_feed.run(job)
    incremental_feed.run(job, requests[750:])

    assert not expected.read().isEmpty()
    assert_same_rows(table.read(), expected.read().collect())


def test_ingestion_recovers_partially_committed_batch(feed):
    lake = stores.lake_table(feed.spark, feed.path("lake"))
    job, table, quarantine = set_up_ingestion(feed, lake=lake)
    requests = [make_request(5), make_request(5), make_request(-86_400)]
    with crash_at(lake.path, after_commit=False):
        feed.run(job, [*requests, b"\xff{"])
    assert (table.read().count(), lake.read().count()) == (3, 0)

    feed.run(job)
    feed.run(job)

    for target in (table, lake):
        assert_same_rows(target.read().select(*LOG_COLUMNS), requests)
    assert_same_rows(
        quarantine.read().select("value", "reason"), [(b"\xff{", "not_json_object")]
    )


def test_backlog_is_skipped_only_on_first_start(feed):
    job, table, _ = set_up_ingestion(feed)
    feed.run(job, [make_request(1)], "latest")
    feed.run(job, [make_request(2)], "latest")
    paths_before = sorted(Path(table.path).rglob("*"))
    feed.run(job, starting="latest")
    assert sorted(Path(table.path).rglob("*")) == paths_before
    assert_same_rows(table.read().select(*LOG_COLUMNS), [make_request(2)])


def test_late_committed_file_is_not_skipped_as_backlog(feed):
    job, table, _ = set_up_ingestion(feed)
    feed.send([make_request(1)])
    for index, file in enumerate(Path(feed.topic.path).glob("part-*")):
        file.rename(file.with_name(f"a b+c%41 é{index}.parquet"))
    feed.run(job, starting="latest")
    feed.send([make_request(2)])
    for file in Path(feed.topic.path).glob("part-*"):
        os.utime(file, (1e9, 1e9))
    feed.run(job, starting="latest")
    assert_same_rows(table.read().select(*LOG_COLUMNS), [make_request(2)])


def test_job_with_new_checkpoint_is_not_treated_as_replay(feed):
    job, table, _ = set_up_ingestion(feed)
    feed.run(job, [make_request(1)])
    feed.checkpoint = feed.path("new-checkpoint")
    feed.run(job)
    assert table.read().count() == 2


def test_ingestion_keeps_running_with_processing_time_trigger(feed):
    job, table, _ = set_up_ingestion(feed)
    messages_df = feed.topic.subscribe(feed.checkpoint)
    query = job(messages_df, checkpoint=feed.checkpoint, trigger="100 milliseconds")
    try:
        for expected_count in (1, 2):
            feed.send([make_request(expected_count)])
            query.processAllAvailable()
            query.processAllAvailable()
            assert table.read().count() == expected_count
    finally:
        query.stop()


def test_archive_preserves_raw_payload_bytes(feed):
    job = partial(archive.archive_stream, path=feed.path("archive"))
    feed.run(job, [None, b"", b"\xff\x00"])
    feed.run(job, [make_request(-86_400)])
    day = date(2025, 1, 23)
    archived_df = archive.read_archive(
        feed.spark, feed.path("archive"), day, day
    ).orderBy("msg_offset")
    assert [row.value for row in archived_df.collect()][:3] == [None, b"", b"\xff\x00"]
    parsed_df = archive.reprocess_archive(feed.spark, feed.path("archive"), day, day)
    assert_same_rows(parsed_df.select(*LOG_COLUMNS), [make_request(-86_400)])
    assert archive.read_archive(
        feed.spark, feed.path("archive"), end=date(2025, 1, 22)
    ).isEmpty()


def test_upsert_keeps_latest_record_across_out_of_order_batches(feed):
    table = stores.keyed_serving_table(feed.spark, feed.path("table"), keys=["host"])
    job = partial(ingest.upsert_requests, table=table)
    for offset, request in [
        (9, make_request(0.0019, url=None)),
        (3, make_request(86_400)),
    ]:
        feed.topic.deliver(create_messages_df(feed.spark, [request], [offset]))
        feed.run(job)
    assert_same_rows(
        stores.read_bucket(table, "2025-01-23-21-00"), [make_request(0.001, url=None)]
    )
    assert table.read().count() == 1


def test_closed_windows_are_emitted_once_and_evicted_from_state(feed):
    table = windows.closed_minute_table(feed.spark, feed.path("table"))
    job = partial(windows.append_closed_minutes, table=table)
    feed.run(job, [make_request(5), make_request(30), make_request(190)])
    assert_same_rows(
        table.read().select("time_minute", "count"), [(timestamp_at(0), 2)]
    )

    too_late = [make_request(45), make_request(119)]
    late_in_open_window = make_request(121)
    query = feed.run(job, [*too_late, late_in_open_window, make_request(300)])

    expected = [(timestamp_at(0), 2), (timestamp_at(120), 1), (timestamp_at(180), 1)]
    assert_same_rows(table.read().select("time_minute", "count"), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_windows_before_unix_epoch_are_emitted(feed):
    table = windows.closed_minute_table(feed.spark, feed.path("table"))
    minutes = [datetime(1, 1, 1), datetime(1969, 12, 31, 23, 58)]
    requests = [*(make_request(time=minute) for minute in minutes), make_request(0)]
    feed.run(partial(windows.append_closed_minutes, table=table), requests)
    assert_same_rows(
        table.read().select("time_minute", "count"), [(minute, 1) for minute in minutes]
    )


@pytest.mark.parametrize(
    ("name", "most_touched"),
    [("upsert", 1), ("sessions", 1), ("retries", 2), ("denied_streaks", 1)],
)
def test_small_batch_rewrites_only_affected_partitions(
    feed, tmp_path, name, most_touched
):
    def make_signin_attempts(host_id):
        signin_fields = {
            "host": f"h{host_id}",
            "method": "POST",
            "url": "/account/signin",
        }
        failed_request = make_request(3600 * host_id, response="500", **signin_fields)
        return [
            failed_request,
            make_request(3600 * host_id + 1, response="401", **signin_fields),
        ]

    job, _ = set_up_job(feed, name)
    feed.run(
        job,
        [request for host_id in range(30) for request in make_signin_attempts(host_id)],
    )
    existing_dirs = set(tmp_path.rglob("write=*"))
    feed.run(job, make_signin_attempts(7))
    new_dirs = set(tmp_path.rglob("write=*")) - existing_dirs
    assert len(existing_dirs) >= 15 and 1 <= len(new_dirs) <= most_touched


def test_stateful_job_writes_small_batch_to_single_file(feed):
    job, table = set_up_job(feed, "minute_windows")
    feed.run(job, [make_request(60 * minute) for minute in range(50)])
    assert (table.read().count(), len(table.read().inputFiles())) == (50, 1)


def test_alert_is_retracted_when_late_requests_lower_error_rate(feed):
    job, table = set_up_job(feed, "error_alerts")
    feed.run(job, [make_request(0, response="500")] * 3 + [make_request(0)] * 27)
    assert table.read().count() == 5
    feed.run(job, [make_request(-60)])
    assert_same_rows(table.read(), [(timestamp_at(0), timestamp_at(300), 30, 3, 0.1)])


def test_late_request_merges_sessions_across_midnight(feed):
    job, table = set_up_job(feed, "sessions")
    feed.run(
        job,
        [
            make_request(9000),
            make_request(12_600, bytes=None),
            make_request(14_400.000001),
        ],
    )
    assert table.read().count() == 3
    feed.run(job, [make_request(10_800)])
    assert_same_rows(
        table.read().drop("host"),
        [
            (timestamp_at(9000), timestamp_at(12_600), 3, 200),
            (timestamp_at(14_400.000001), timestamp_at(14_400.000001), 1, 100),
        ],
    )


def test_denied_streak_persists_across_restarts_and_alerts_once(feed):
    job, table = set_up_job(feed, "denied_streaks")
    statuses = [401, 200, 401, 403, 500, 401, 401, 401, 401, 401, 303, *[401] * 5]
    attempts = [
        make_request(
            -second, method="POST", url="/account/signin", response=str(status)
        )
        for second, status in enumerate(statuses)
    ]
    for batch in (attempts[:4], attempts[4:9], attempts[9:11], attempts[11:]):
        feed.run(job, batch)
    assert_same_rows(
        table.read().select("msg_offset", "time", "first_time"),
        [
            (7, timestamp_at(-7), timestamp_at(-2)),
            (15, timestamp_at(-15), timestamp_at(-11)),
        ],
    )


def test_outcome_uses_earliest_retry_regardless_of_arrival_order(feed):
    job, table = set_up_job(feed, "retries")
    midnight = 10_800
    steps = [
        ([make_request(midnight + 50)], []),
        (
            [make_request(midnight - 10, response="500")],
            [(timestamp_at(midnight + 50), "recovered")],
        ),
        (
            [make_request(midnight, response="404")],
            [(timestamp_at(midnight), "failed_again")],
        ),
        (
            [make_request(midnight), make_request(midnight - 10)],
            [(timestamp_at(midnight), "recovered")],
        ),
    ]
    for batch, expected in steps:
        feed.run(job, batch)
        assert_same_rows(table.read().select("retry_at", "outcome"), expected)


def test_live_panels_cover_full_minute_and_are_idempotent_on_replay(feed):
    panel_dir = feed.path("panels")
    job, _, _ = set_up_ingestion(
        feed, dashboards.live_refresh, panel_folder=panel_dir, as_of=timestamp_at(45)
    )
    feed.run(job, [make_request(1), make_request(61)])
    with crash_at(f"{panel_dir}/top_urls", after_commit=False):
        feed.run(job, [make_request(59)])
    feed.run(job)
    panels = dashboards.read_panels(dashboards.live_panel_tables(feed.spark, panel_dir))
    assert_same_rows(panels["top_urls"], [("2025-01-23-21-00", 1, "/", 2)])
    assert panels["error_distribution"].isEmpty()


def test_live_panels_advance_with_clock_when_stream_is_idle(feed):
    panel_dir = feed.path("panels")
    now = [timestamp_at(45)]
    job, _, _ = set_up_ingestion(
        feed, dashboards.live_refresh, panel_folder=panel_dir, clock=lambda: now[0]
    )
    panels = dashboards.live_panel_tables(feed.spark, panel_dir)
    feed.send([make_request(1, response="500")])
    messages_df = feed.topic.subscribe(feed.checkpoint, "earliest")
    query = job(messages_df, checkpoint=feed.checkpoint, trigger="100 milliseconds")
    try:
        for expected_count, deadline in [
            (1, time.monotonic() + 120),
            (0, time.monotonic() + 240),
        ]:
            while any(
                table.read().count() != expected_count for table in panels.values()
            ):
                assert query.isActive and time.monotonic() < deadline
            now[0] = timestamp_at(60)
    finally:
        query.stop()


def test_quarantine_replay_recovers_from_crash_between_writes(feed, monkeypatch):
    job, table, quarantine = set_up_ingestion(feed)
    feed.run(
        job,
        [
            make_request(30),
            b'{"url": "/a"}',
            b'{"time": "noon", "latency": 5}',
            b"junk",
        ],
    )

    def append_then_fail(df, batch):
        FileTable.append(table, df, batch)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "append", append_then_fail)
        ingest.replay_quarantine(quarantine, table)
    feed.run(job, [b'{"url": "/a"}'])
    for _ in range(2):
        ingest.replay_quarantine(quarantine, table)

    assert_same_rows(
        table.read().select("time", "url", "latency"),
        [
            (timestamp_at(30), "/", 10),
            (timestamp_at(1), "/a", None),
            (timestamp_at(2), None, 5),
            (timestamp_at(4), "/a", None),
        ],
    )
    assert_same_rows(quarantine.read().select("value", "recovery"), [(b"junk", None)])


def test_history_panels_are_rewritten_from_the_earliest_changed_date(feed):
    panel_dir, day = feed.path("panels"), 86_400
    job = partial(dashboards.track_history_panels, panel_folder=panel_dir)
    tables = dashboards.history_panel_tables(feed.spark, panel_dir)
    batches = [[0, day], [day + 60], [4 * day], [2 * day], [-day]]
    sent_requests, first_date_dirs = [], []
    for batch_id, batch in enumerate(batches):
        requests = [make_request(second, method=f"M{batch_id % 2}") for second in batch]
        feed.run(job, requests)
        sent_requests += requests
        first_date_dirs.append(tables["requests_per_minute"].folders(["2025-01-23"]))
        if batch_id >= 2:
            stored_panels = dashboards.read_panels(tables)
            for name, expected_df in history_report(
                create_logs_df(feed.spark, sent_requests)
            ).items():
                assert_same_rows(stored_panels[name], expected_df.collect())
    assert [dirs == first_date_dirs[0] for dirs in first_date_dirs] == [True] * 4 + [
        False
    ]


def test_history_top_urls_are_ranked_by_total_across_batches(feed):
    panel_dir = feed.path("panels")
    job = partial(dashboards.track_history_panels, panel_folder=panel_dir)

    def make_batch(batch_id):
        batch_top_requests = [
            make_request(url=f"/{batch_id}/{name}") for name in "abcde"
        ]
        return batch_top_requests * 3 + [make_request(url="/steady")] * 2

    feed.run(job, make_batch(1))
    with crash_at(f"{panel_dir}/totals", after_commit=True):
        feed.run(job, make_batch(2))
    feed.run(job)

    panels = dashboards.read_panels(
        dashboards.history_panel_tables(feed.spark, panel_dir)
    )
    lower_ranked_rows = [(rank, f"/1/{name}", 3) for rank, name in enumerate("abcd", 2)]
    assert_same_rows(panels["top_urls"], [(1, "/steady", 4), *lower_ranked_rows])
    assert_same_rows(panels["method_counts"], [(1, "GET", 34)])

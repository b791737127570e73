"""End-to-end CLI tests that chain commands the way an operator would run them."""

import pytest

from tallylog import cli
from tallylog.schema import LOG_COLUMNS
from tallylog.sources import exports, stores
from tallylog.streaming import sessions
from tests.compare import assert_same_rows
from tests.rows import StreamHarness, make_request

REQUESTS = [
    make_request(1),
    make_request(2, url="/a", response="500"),
    make_request(-86_400),
]
STREAM_ARGS = "--topic-folder @topics --trigger available-now --starting earliest"
DATE_RANGE_ARGS = "--archive @archive --start 2025-01-23 --end 2025-01-23"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Seed a topic and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    StreamHarness(spark, tmp_path).send([*REQUESTS, b"made-up junk"])
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_topic_round_trip_with_live_and_history_dashboards(spark, run, tmp_path):
    run(
        f"ingest {STREAM_ARGS} --checkpoint @c --table @table --quarantine @bad --grain hour"
    )
    run("replay-quarantine --table @table --quarantine @bad")
    run("live --table @table --as-of 2025-01-23T22:00:45+01:00 --output @live")
    run("export-csv --table @table --exports @csv")
    run("history --exports @csv --since 2025-01-23 --output @history")
    run("import-csv --exports @csv --table @copy --quarantine @bad-lines")
    run("repair-buckets --table @copy")
    run("compact --table @copy")
    run("publish --table @copy --topic-folder @topics --topic again")
    run(f"ingest-distinct {STREAM_ARGS} --topic again --checkpoint @c2 --table @last")

    for report in ("live", "history"):
        top_urls = spark.read.parquet(f"{tmp_path}/{report}/top_urls")
        assert_same_rows(top_urls, [(1, "/", 1), (2, "/a", 1)])
    final_table = stores.serving_table(spark, f"{tmp_path}/last")
    assert_same_rows(final_table.read().select(*LOG_COLUMNS), REQUESTS)


def test_archive_backfill_and_lake_maintenance(spark, run, tmp_path, capsys):
    run(f"archive {STREAM_ARGS} --checkpoint @c --archive @archive")
    run(f"reprocess {DATE_RANGE_ARGS} --output @typed")
    run(f"backfill --lake @lake {DATE_RANGE_ARGS}")
    run(f"restore-referers --lake @lake {DATE_RANGE_ARGS}")
    run("expire --lake @lake --keep-from 2025-01-23")
    run("history --lake @lake --since 2025-01-23T21:00:02 --output @history")

    assert spark.read.parquet(f"{tmp_path}/typed").count() == 3
    lake = stores.lake_table(spark, f"{tmp_path}/lake")
    assert_same_rows(lake.read().select(*LOG_COLUMNS), REQUESTS[:2])
    assert "lake/log_date=2025-01-22/" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(f"{tmp_path}/history/top_urls"), [(1, "/a", 1)])

    (tmp_path / "hosts.txt").write_text(f"{REQUESTS[0].host}\n")
    run("erase --lake @lake --archive @archive --hosts @hosts.txt")
    assert lake.read().isEmpty()
    assert "archive/log_date=2025-01-23/" in capsys.readouterr().out


@pytest.mark.parametrize("keys", ["time_bucket time", "host"])
def test_commands_read_only_latest_upsert_per_key(spark, run, tmp_path, keys):
    harness = StreamHarness(spark, tmp_path / "own")
    upsert_command = f"upsert {STREAM_ARGS} --topic-folder @own/topics --checkpoint @c --table @table"
    upsert_command += f" --keys {keys}"
    for url in ("/old", "/new"):
        harness.send([make_request(1, url=url)])
        run(upsert_command)

    for step, command in enumerate(["compact", "repair-buckets", "compact"]):
        run(f"live --table @table --as-of 2025-01-23T21:00:45 --output @live{step}")
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/live{step}/top_urls"), [(1, "/new", 1)]
        )
        run("export-csv --table @table --exports @csv")
        assert_same_rows(
            exports.read_csv(spark, f"{tmp_path}/csv"), [make_request(1, url="/new")]
        )
        run(f"{command} --table @table")


def test_monitor_writes_session_table(spark, run, tmp_path):
    run(
        f"monitor sessions {STREAM_ARGS} --topic-option maxFilesPerTrigger=1 --checkpoint @c --table @t"
    )
    assert sessions.session_table(spark, f"{tmp_path}/t").read().count() == 2


@pytest.mark.parametrize(
    "command",
    [
        "upsert --table @out --keys host",
        "live-refresh --table @t --quarantine @bad --panels @out",
        "history-refresh --panels @out",
        "flag-slow --lake @lake --table @out",
    ],
)
def test_streaming_commands_commit_to_output_tables(run, tmp_path, command):
    run(f"{command} {STREAM_ARGS} --checkpoint @c")
    assert list((tmp_path / "out").rglob("_commits/*/*"))


def test_run_command_prints_plan_result(run, small_data, capsys):
    run(f"run method_counts {small_data}")
    assert "GET" in capsys.readouterr().out

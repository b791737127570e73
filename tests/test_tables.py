from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylog.files import Files
from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA
from tallylog.sources import stores, tables
from tallylog.sources.keyed import KeyedTable, partition_by_hash
from tallylog.sources.tables import Batch, ConnectorTable
from tests.compare import assert_same_rows
from tests.rows import create_df, create_logs_df, make_request

TODAY = make_request(0)
TOMORROW = make_request(86_400)
TIMELESS = make_request(None)


@pytest.fixture
def open_lake(spark, tmp_path):
    """Opens the same lake anew, as a later run would."""
    return lambda: stores.lake_table(spark, str(tmp_path))


def read_log_rows(table):
    return table.read().select(*LOG_COLUMNS)


def test_a_new_table_is_empty_and_typed(spark, open_lake):
    assert read_log_rows(open_lake()).dtypes == create_logs_df(spark, []).dtypes
    assert read_log_rows(open_lake()).collect() == []


def test_each_date_has_one_folder_and_is_read_alone(spark, open_lake, tmp_path):
    open_lake().append(create_logs_df(spark, [TODAY, TOMORROW, TIMELESS]))
    open_lake().append(create_logs_df(spark, [TODAY]))
    today = stores.read_dates(open_lake(), end=date(2025, 1, 23))
    assert_same_rows(today.drop("log_date"), [TODAY, TODAY])
    assert all(
        f"{tmp_path}/log_date=2025-01-23/" in file for file in today.inputFiles()
    )
    assert_same_rows(read_log_rows(open_lake()), [TODAY, TODAY, TOMORROW, TIMELESS])


def test_a_replayed_batch_is_skipped_but_another_writers_is_not(spark, open_lake):
    for batch in [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ]:
        open_lake().append(create_logs_df(spark, [TODAY]), batch)
    assert open_lake().read().count() == 3


def test_an_interrupted_change_leaves_the_table_as_it_was(
    spark, open_lake, monkeypatch
):
    open_lake().append(create_logs_df(spark, [TODAY, TODAY]))

    def lose_connection(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Files, "publish_text", lose_connection)
        open_lake().rewrite(["2025-01-23"], lambda rows: rows.distinct())

    assert_same_rows(read_log_rows(open_lake()), [TODAY, TODAY])
    assert len(open_lake().unused_folders()) == 1


def test_rows_appended_during_a_rewrite_are_kept(spark, open_lake):
    open_lake().append(create_logs_df(spark, [TODAY, TODAY]))

    def compact_while_ingestion_runs(rows):
        open_lake().append(create_logs_df(spark, [make_request(1)]))
        return rows.distinct()

    open_lake().rewrite(["2025-01-23"], compact_while_ingestion_runs)
    assert_same_rows(read_log_rows(open_lake()), [TODAY, make_request(1)])


def test_a_reader_that_overlaps_a_rewrite_misses_no_rows(spark, open_lake, monkeypatch):
    open_lake().append(create_logs_df(spark, [TODAY, TOMORROW]))
    names = Files.names
    pending = [partial(open_lake().rewrite, None, lambda rows: rows)]

    def list_then_rewrite(*args, **settings):
        found = names(*args, **settings)
        while pending:
            pending.pop()()
        return found

    monkeypatch.setattr(Files, "names", list_then_rewrite)
    both_days = open_lake().read(["2025-01-23", "2025-01-24"])
    assert_same_rows(both_days.select(*LOG_COLUMNS), [TODAY, TOMORROW])


def test_a_table_that_is_replaced_over_and_over_leaves_no_trail(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    table = tables.FileTable(spark, str(tmp_path), "id bigint")
    for size in (1, 0, 3, 2):
        table.replace(spark.range(size))
        assert table.read().count() == size
    assert len([*tmp_path.glob("write=*"), *tmp_path.glob("_commits/*/[!.]*")]) == 2


def test_of_two_rewrites_of_the_same_files_the_second_fails(spark, open_lake):
    open_lake().append(create_logs_df(spark, [TODAY]))

    def overtaken(rows):
        open_lake().rewrite(["2025-01-23"], lambda same: same)
        return rows

    with pytest.raises(RuntimeError, match="another job"):
        open_lake().rewrite(["2025-01-23"], overtaken)
    assert_same_rows(read_log_rows(open_lake()), [TODAY])


def test_only_what_the_same_run_wrote_is_deleted(spark, open_lake):
    open_lake().append(create_logs_df(spark, [TODAY]))
    lake = open_lake()
    lake.append(create_logs_df(spark, [TOMORROW]))
    running_query = read_log_rows(lake)
    lake.replace(create_logs_df(spark, []))
    assert_same_rows(running_query, [TODAY, TOMORROW])

    lake.delete_replaced()

    assert [Path(folder).parent.name for folder in lake.unused_folders()] == [
        "log_date=2025-01-23"
    ]
    assert lake.read().isEmpty()


def test_a_table_refuses_to_be_opened_with_another_layout(spark, open_lake, tmp_path):
    open_lake().append(create_logs_df(spark, [TODAY]))
    with pytest.raises(ValueError, match="log_date"):
        stores.serving_table(spark, str(tmp_path)).read()


def test_a_rewrite_that_would_lose_columns_is_refused(spark, open_lake, tmp_path):
    wider = stores.lake_table(spark, str(tmp_path), f"{LOG_SCHEMA}, node int")
    wider.append(create_logs_df(spark, [TODAY]).withColumn("node", F.lit(7)))
    assert_same_rows(read_log_rows(open_lake()), [TODAY])
    with pytest.raises(ValueError, match="node int"):
        open_lake().rewrite(None, lambda rows: rows)


def test_a_minute_costs_the_same_after_any_number_of_batches(
    spark, tmp_path, monkeypatch
):
    table = stores.serving_table(spark, str(tmp_path))
    traffic = []

    def counting(method):
        def counted(*args, **settings):
            result = method(*args, **settings)
            traffic.append(
                (method.__name__, len(result) if isinstance(result, list | str) else 0)
            )
            return result

        return counted

    def store_and_read(minute):
        traffic.clear()
        table.append(
            create_logs_df(spark, [make_request(60 * minute)]), Batch("job", minute)
        )
        (file,) = stores.read_bucket(
            table, make_request(60 * minute).time_bucket
        ).inputFiles()
        assert make_request(60 * minute).time_bucket in file
        return list(traffic)

    for name in ("names", "exists", "read_text", "move"):
        monkeypatch.setattr(Files, name, counting(getattr(Files, name)))
    costs = [store_and_read(minute) for minute in range(12)]
    assert costs[-1] == costs[1]
    assert {marker.stat().st_size for marker in tmp_path.glob("_commits/*/[!.]*")} == {
        0
    }


@pytest.mark.parametrize("grain", ["day", "hour", "minute"])
def test_a_bucket_is_read_from_its_own_folder(spark, tmp_path, grain):
    misfiled = TOMORROW._replace(time_bucket=TODAY.time_bucket)
    table = stores.serving_table(spark, str(tmp_path), grain)
    malformed = make_request(time_bucket="../")
    table.append(
        create_logs_df(spark, [TODAY, make_request(60), TOMORROW, misfiled, malformed])
    )
    minute = stores.read_bucket(table, TODAY.time_bucket)
    assert_same_rows(minute, [TODAY, misfiled])
    assert len({Path(file).parent for file in minute.inputFiles()}) == 1


def test_keyed_table_through_updates_and_deletes(spark, tmp_path):
    schema = "key string, value int"
    expected = {}
    steps = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": 0},
        {"c": 0},
        {"b": 3, None: 4},
        {"a": 0},
    ]
    for number, step in enumerate(steps):
        table = KeyedTable(
            spark, str(tmp_path), schema, ["key"], partition_by_hash(["key"], 2)
        )
        table.upsert(
            create_df(spark, step.items(), schema),
            Batch("job", number),
            F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | step).items() if value}
        assert_same_rows(table.read(), expected.items())
        assert len(table.read().inputFiles()) <= 2

    table.upsert(create_df(spark, steps[1].items(), schema), Batch("job", 1))
    assert_same_rows(table.read(), expected.items())


def test_a_connector_gets_its_options_and_times_as_instants(spark, tmp_path):
    table = ConnectorTable(spark, "orc", LOG_SCHEMA, {"path": str(tmp_path)})
    table.append(create_logs_df(spark, [TODAY]).withColumn("other", F.lit(1)))
    stored = spark.read.orc(str(tmp_path))
    assert stored.columns == LOG_COLUMNS
    assert stored.select(F.unix_seconds("time")).first()[0] == 1_737_666_000
    assert_same_rows(stores.read_bucket(table, TODAY.time_bucket), [TODAY])


def test_cassandra_options(spark):
    consistency = "spark.cassandra.input.consistency.level"
    assert stores.cassandra_table(
        spark, "web", "requests", {consistency: "ONE"}
    ).options == {
        "keyspace": "web",
        "table": "requests",
        consistency: "ONE",
        "spark.cassandra.output.consistency.level": "LOCAL_QUORUM",
    }

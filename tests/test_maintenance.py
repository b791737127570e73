from datetime import date
from functools import partial

import pytest

from tallylog.operators import erasure, maintenance
from tallylog.schema import LOG_COLUMNS
from tallylog.sources import archive, stores
from tallylog.sources.tables import FileTable
from tests.compare import assert_same_rows
from tests.rows import (
    timestamp_at,
    create_logs_df,
    create_messages_df,
    serialize_request,
    make_request,
)

SECONDS_PER_DAY = 86_400
OLD_DATE = date(2025, 1, 1)
UNAFFECTED_REQUEST = make_request(-3 * SECONDS_PER_DAY)


@pytest.fixture(params=[stores.lake_table, partial(stores.serving_table, grain="day")])
def table(spark, tmp_path, request):
    return request.param(spark, str(tmp_path))


def assert_idempotent_correction(table, apply_correction, expected):
    """Assert that a correction is idempotent and does not rewrite an unaffected date partition."""
    unaffected_folders = table.folders(["2025-01-20"])
    apply_correction()
    first_run_folders = table.folders()
    apply_correction()
    assert_same_rows(table.read().select(*LOG_COLUMNS), [UNAFFECTED_REQUEST, *expected])
    assert table.folders() == first_run_folders
    assert table.folders(["2025-01-20"]) == unaffected_folders


def test_backfill(spark, table):
    existing = [
        make_request(0, host=None),
        make_request(1, time_bucket="2025-01-24-02-30"),
    ]
    table.append(create_logs_df(spark, [UNAFFECTED_REQUEST, *existing]))
    messages = [
        make_request(0, host=None, latency=5),
        make_request(1),
        make_request(SECONDS_PER_DAY),
        make_request(SECONDS_PER_DAY, latency=7),
    ]
    assert_idempotent_correction(
        table,
        lambda: maintenance.backfill_missing_requests(
            table, create_messages_df(spark, messages)
        ),
        [*existing, make_request(SECONDS_PER_DAY, latency=7)],
    )


def test_restore_referers(spark, table):
    null_referer = make_request(0, url=None, referer=None)
    unchanged = [make_request(1, referer=""), make_request(2, referer=None)]
    table.append(
        create_logs_df(
            spark, [UNAFFECTED_REQUEST, null_referer, null_referer, *unchanged]
        )
    )
    messages = [
        null_referer._replace(referer="first"),
        null_referer._replace(referer="last"),
        null_referer,
        make_request(1),
    ]
    assert_idempotent_correction(
        table,
        lambda: maintenance.restore_lost_referers(
            table, create_messages_df(spark, messages)
        ),
        [messages[1], messages[1], *unchanged],
    )


def test_repair_buckets(spark, table):
    expected = [
        make_request(0),
        make_request(1),
        make_request(None),
        make_request(SECONDS_PER_DAY),
    ]
    buckets = ["2025-01-24-02-30", None, "2025-01-23-21-00", expected[3].time_bucket]
    corrupted = [
        row._replace(time_bucket=bucket) for row, bucket in zip(expected, buckets)
    ]
    table.append(create_logs_df(spark, [UNAFFECTED_REQUEST, *corrupted]))
    assert_idempotent_correction(
        table, lambda: maintenance.repair_time_buckets(table), expected
    )


def test_interrupted_compaction_can_be_retried(spark, tmp_path, monkeypatch):
    lake = stores.lake_table(spark, str(tmp_path))
    retained = [
        make_request(0),
        make_request(0, bytes=None),
        make_request(SECONDS_PER_DAY, bytes=None),
    ]
    for _ in range(2):
        lake.append(create_logs_df(spark, [make_request(-SECONDS_PER_DAY), *retained]))

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileTable, "_commit", raise_connection_error)
        maintenance.expire_and_compact(lake, OLD_DATE)
    report = maintenance.expire_and_compact(lake, date(2025, 1, 23))
    lake.delete_replaced()

    assert_same_rows(
        report,
        [
            (date(2025, 1, 22), True, 2, 0, 0, 0),
            (date(2025, 1, 23), False, 4, 2, 100, 1),
            (date(2025, 1, 24), False, 2, 1, 0, 1),
        ],
    )
    assert_same_rows(lake.read().select(*LOG_COLUMNS), retained)
    uncommitted_folders = lake.unused_folders()
    assert len(uncommitted_folders) == 3
    assert (
        len(
            [
                f
                for f in tmp_path.rglob("*.parquet")
                if str(f.parent) not in uncommitted_folders
            ]
        )
        == 2
    )


def test_only_partitions_with_new_rows_are_recompacted(spark, tmp_path):
    lake = stores.lake_table(spark, str(tmp_path))
    lake.append(
        create_logs_df(spark, [UNAFFECTED_REQUEST, UNAFFECTED_REQUEST, make_request(0)])
    )
    maintenance.expire_and_compact(lake, OLD_DATE)
    lake.append(create_logs_df(spark, [make_request(0), make_request(1)]))
    assert_idempotent_correction(
        lake,
        lambda: maintenance.expire_and_compact(lake, OLD_DATE),
        [make_request(0), make_request(1)],
    )


def test_merge_load_is_idempotent_and_includes_late_rows(spark, tmp_path):
    summary = maintenance.minute_summary_table(spark, str(tmp_path))
    loads = {
        "monday": [
            make_request(0, latency=10),
            make_request(1, latency=None, response="500"),
        ],
        "tuesday": [
            make_request(2, latency=20),
            make_request(3, latency=60),
            make_request(SECONDS_PER_DAY, latency=None),
        ],
    }
    for load_id in ["monday", "tuesday", "monday", "tuesday"]:
        maintenance.merge_load(
            summary, create_messages_df(spark, loads[load_id]), load_id
        )
    assert_same_rows(
        maintenance.read_minute_summary(summary),
        [
            (timestamp_at(0), "GET", 4, 1, 30.0, 60, 2),
            (timestamp_at(SECONDS_PER_DAY), "GET", 1, 0, None, None, 1),
        ],
    )


def test_erase_clients_deletes_rows_from_table_and_archive(spark, tmp_path):
    table = stores.lake_table(spark, str(tmp_path / "table"))
    raw_archive = archive.archive_table(spark, str(tmp_path / "archive"))
    retained = [
        UNAFFECTED_REQUEST,
        make_request(0, host=None),
        make_request(0, host="1.2.3.44"),
    ]
    table.append(
        create_logs_df(
            spark,
            [*retained, make_request(0, host="1.2.3.4"), make_request(None, host="é")],
        )
    )
    # Synthetic payloads, some deliberately malformed.
    escaped_host = rb'"host": "\u0031.2.3.4"'
    time_field = b'"time": "2025-01-23T21:00:00"'
    erased_payloads = [
        b"{%b, %b}" % (escaped_host, time_field),
        b'\xff{"via": "1.2.3.4" cut',
        '"x"é"y"'.encode(),
    ]
    retained_payloads = [
        None,
        b"",
        serialize_request(retained[2]),
        b"{%b}" % escaped_host,
    ]
    retained_payloads += [b'1.2.3.4"', b'"1.2.3.4', b'"\xe9"']
    raw_archive.append(create_messages_df(spark, erased_payloads + retained_payloads))

    for hosts in (["1.2.3.4", "1.2.3.4", None], ["é", "1.2.3.4"], []):
        erasure.erase_clients(
            table,
            raw_archive,
            create_logs_df(spark, [make_request(host=host) for host in hosts]),
        )

    assert_same_rows(table.read().select(*LOG_COLUMNS), retained)
    assert_same_rows(
        raw_archive.read().select("value"), [(value,) for value in retained_payloads]
    )
    assert table.unused_folders() == raw_archive.unused_folders() == []

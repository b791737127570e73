"""Tests for CSV export and import. All lines are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import random
from pathlib import Path

from tallylog.operators.csv_lines import extract_export_fields
from tallylog.sources import exports
from tallylog.sources.dataset import TABLE_SCHEMAS
from tallylog.sources.stores import serving_table
from tests.compare import assert_same_rows
from tests.rows import Request, timestamp_at, create_df, create_logs_df, make_request

SPECIAL_TOKENS = [
    '"',
    '""',
    ",",
    "\\",
    " ",
    "\t",
    "#",
    "a",
    "é",
    "🐌",
    "'",
    "null",
    "\0",
    "\uffff",
]


def make_random_text(rng, tokens):
    return "".join(rng.choices(tokens, k=rng.randrange(5)))


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*SPECIAL_TOKENS, "\n", "\r", "\r\n"]
    columns = ["host", "time_bucket", "url", "useragent"]
    requests = [
        make_request(
            second + 0.000001,
            **{name: make_random_text(rng, tokens) for name in columns},
        )
        for second in range(1500)
    ]
    requests += [
        make_request(0, url="x" * 100_000, bytes=None, latency=None),
        make_request(None),
    ]

    exports.export_csv(create_logs_df(spark, requests), str(tmp_path))

    expected = [
        [None if value == "" else value for value in row]
        for row in requests
        if row.time
    ]
    assert_same_rows(exports.read_csv(spark, str(tmp_path)), expected)


def test_export_is_readable_by_stdlib_csv(spark, tmp_path):
    logs = create_logs_df(spark, [make_request(0.5, url='/a,"b"\n\\')]).coalesce(1)
    exports.export_csv(logs, str(tmp_path))
    with next(tmp_path.rglob("*.csv")).open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert list(row) == list(Request._fields)
    assert (row["time"], row["url"]) == (
        "2025-01-23T21:00:00.500000+00:00",
        '/a,"b"\n\\',
    )


def test_rerun_overwrites_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    exports.export_csv(
        create_logs_df(spark, [make_request(1), make_request(2)]), str(tmp_path)
    )
    exports.export_csv(create_logs_df(spark, [make_request(3)]), str(tmp_path))
    assert_same_rows(exports.read_csv(spark, str(tmp_path)), [make_request(3)])
    assert (tmp_path / "notes.txt").exists()
    for csv_files in (tmp_path.glob("*.csv"), tmp_path.rglob("*.csv")):
        assert sum(len(file.read_text().splitlines()) - 1 for file in csv_files) == 1


def test_reads_external_csv_files_in_export_directory(spark, tmp_path):
    export_dir = tmp_path / "a b%41"
    exports.export_csv(
        create_logs_df(spark, [make_request(1, url="/two\nlines")]), str(export_dir)
    )
    (export_dir / "from elsewhere.csv").write_text(
        "url,time\n/other,2025-01-23T21:00:02\n"
    )
    result_df = exports.read_csv(spark, str(export_dir)).select("time", "url")
    assert_same_rows(
        result_df, [(timestamp_at(1), "/two\nlines"), (timestamp_at(2), "/other")]
    )


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    # Truncate a large gzip file so that reading it to the end fails.
    compressed = gzip.compress(
        b"time,url\n" + b"2025-01-23T21:00:00,/\n" * 5_000_000, 1
    )
    (tmp_path / "large.csv.gz").write_bytes(compressed[:-1000])
    assert "url" in exports.read_csv_fields(spark, str(tmp_path)).columns


def test_field_splitting_matches_stdlib_csv(spark):
    rng = random.Random(2)
    records = [
        [make_random_text(rng, SPECIAL_TOKENS) for _ in range(3)] for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [["url", "host", "method"], *records]
    )
    lines = [
        (1, line_no, line)
        for line_no, line in enumerate(buffer.getvalue().split("\n")[:-1], 1)
    ]

    fields = extract_export_fields(
        create_df(spark, lines, TABLE_SCHEMAS["export_lines"])
    )

    expected = [[value or None for value in record] for record in records]
    assert_same_rows(fields.select("url", "host", "method"), expected)


def test_malformed_lines_do_not_fail_job_or_affect_other_lines(spark):
    rng = random.Random(3)
    tokens = [*SPECIAL_TOKENS, '"', '"', ",", "\r"]
    malformed = [
        "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(10_000)
    ]
    raw_lines = [
        "latency,url,host",
        *[f"{line_no},{suffix}" for line_no, suffix in enumerate(malformed, 2)],
    ]
    lines = [(1, line_no, line) for line_no, line in enumerate(raw_lines, 1)]
    fields = extract_export_fields(
        create_df(spark, lines, TABLE_SCHEMAS["export_lines"])
    )
    assert_same_rows(
        fields.select("line_no", "latency"), [(n, str(n)) for _, n, _ in lines[1:]]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_bytes(
        b"time,url,latency\r\n"
        b'2025-01-23 21:00:01+0000,"/a,b",-88.75\r\n'
        b'2025-01-23 21:00:02,"cut off\r\n'
        b"time,url,latency\r\n"
        b"2025-01-23 21:00:03\r\n"
        b"some time,/\r\n"
    )
    (export_dir / "b.csv").write_text(
        'node,"latency",time\nx,1e10,2025-01-23T21:00:04Z,surplus\n'
    )
    (export_dir / "c.csv").write_text("Time\ntime\n2025-01-23T21:00:05Z\n")
    table = serving_table(spark, str(tmp_path / "table"))
    quarantine = exports.line_quarantine_table(spark, str(tmp_path / "quarantine"))

    for _ in range(2):
        exports.import_lines(
            exports.read_csv_fields(spark, str(export_dir)), table, quarantine, "first"
        )

    assert_same_rows(
        table.read().select("time", "url", "latency"),
        [
            (timestamp_at(1), "/a,b", -88),
            (timestamp_at(3), None, None),
            (timestamp_at(4), None, None),
        ],
    )
    assert_same_rows(
        [(Path(row.file).name, *row[1:]) for row in quarantine.read().collect()],
        [
            ("a.csv", '2025-01-23 21:00:02,"cut off', "unclosed_quote"),
            ("a.csv", "some time,/", "bad_time"),
            ("c.csv", "Time", "no_time_column"),
            ("c.csv", "time", "no_time_column"),
            ("c.csv", "2025-01-23T21:00:05Z", "no_time_column"),
        ],
    )


def test_header_applies_regardless_of_input_splits(spark, configure, tmp_path):
    lines = [f"{latency},2025-01-23T21:00:00,/timetable" for latency in range(500)]
    (tmp_path / "large.csv").write_text("\n".join(["latency,time,url", *lines]))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    fields = exports.read_csv_fields(spark, str(tmp_path))

    # Input splits change between the two passes when a cluster gains or loses executors.
    configure({"spark.sql.files.maxPartitionBytes": "1700"})

    assert_same_rows(
        fields.select("latency"), [(str(latency),) for latency in range(500)]
    )

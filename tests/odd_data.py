"""A small synthetic dataset with many ties, nulls, duplicates and boundary values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tallylog.plans.defaults import SITE
from tallylog.sources.dataset import TABLE_SCHEMAS
from tests.rows import Request, timestamp_at, create_df, serialize_request, make_request

HOSTS = ["10.0.7.7"] * 5 + [
    "10.1.0.1",
    "10.1.0.2",
    "10.2.0.1",
    "2001:db8::1",
    "-",
    "",
    None,
]
METHODS = ["GET"] * 4 + ["POST"] * 4 + ["get", "GET ", "", None]
PAGES = ["/", "/", "/account/signup", "/account/signin", "/account/signin", "/account"]
PAGES += [
    "/a/1",
    "/a/22?x=/3",
    "/a/1#top",
    "/A/1",
    "//a//b/",
    "/a/٣",
    "/é",
    "/🐌",
    "/Ａ",
    "7",
    "",
]
BROKEN_LINK_URLS = [f"/old/{name}.zip" for name in "abcdefgh"]
STATUS_CODES = (
    ["200"] * 4 + ["401"] * 4 + ["500", "500", "599", "600", "403", "399", "400", "304"]
)
STATUS_CODES += [
    " 404",
    "+0503",
    "-500",
    "500.0",
    "abc",
    "",
    "0",
    "999",
    "2147483648",
    None,
]
REFERERS = [
    "-",
    "",
    None,
    None,
    "HTTPS://WWW.Search.test:8/x",
    "http://www./",
    "ftp://x",
    SITE,
]
USER_AGENTS = [
    "Web/1 (desktop)",
    " WEB/2 mobile tablet",
    "Robot 3",
    "É/1",
    "/x",
    "-",
    "",
    None,
]
RESPONSE_SIZES = [0, 5, 1000, -1, 2**31 - 1, None]
LATENCIES = [1, 2, 7, 8, 500, 10_000, 20_000, 60_000, 200_000, 0, -1, None]

# Whole multiples of ten seconds make gaps of exactly one and exactly thirty minutes common.
BASE_OFFSETS_SECONDS = [
    -5 * 86_400,
    -86_400 - 600,
    -36_000,
    -600,
    0,
    0,
    2_400,
    10_200,
    10_800,
    30_000,
]
JITTER_SECONDS = [0] * 6 + [0.000001, -0.000001, 0.0005]


def make_edge_case_request(rng: random.Random) -> Request:
    seconds = (
        rng.choice(BASE_OFFSETS_SECONDS)
        + 10 * rng.randrange(70)
        + rng.choice(JITTER_SECONDS)
    )
    request = make_request(
        None if rng.random() < 0.02 else seconds,
        host=rng.choice(HOSTS),
        method=rng.choice(METHODS),
        url=rng.choice([*PAGES, None]),
        response=rng.choice(STATUS_CODES),
        bytes=rng.choice(RESPONSE_SIZES),
        referer=(
            rng.choice(REFERERS) if rng.random() < 0.4 else SITE + rng.choice(PAGES)
        ),
        useragent=rng.choice(USER_AGENTS),
        latency=rng.choice(LATENCIES),
    )
    scenario_draw = rng.random()
    if scenario_draw < 0.02:
        return request._replace(
            time_bucket=rng.choice([None, "x/y", "2025-01-23-21-00"])
        )
    if scenario_draw < 0.03:
        scanner_host = f"10.9.0.{rng.randrange(12)}"
        return request._replace(
            host=scanner_host, url=rng.choice(BROKEN_LINK_URLS), response="404"
        )
    if scenario_draw < 0.2:
        signin_status = rng.choice(["401", "401", "403", request.response])
        return request._replace(
            method="POST", url="/account/signin", response=signin_status
        )
    return request


def write_edge_case_dataset(
    spark, folder: Path, seed: int = 7, size: int = 1500
) -> str:
    rng = random.Random(seed)
    requests = [make_edge_case_request(rng) for _ in range(size)]
    requests += rng.choices(requests, k=size // 10) + [Request(*[None] * 10)]
    redelivered = rng.choices(requests, k=size // 2)
    published = [
        request._replace(referer=rng.choice(REFERERS)) for request in redelivered
    ] + redelivered[: size // 10]
    published += [make_edge_case_request(rng) for _ in range(size // 3)]
    tables = {
        "access_logs": requests,
        "log_messages": _make_message_rows(rng, published),
        "export_lines": _make_export_lines(rng, requests[: size // 5]),
        "host_labels": [
            (
                host,
                rng.choice([True, False, None]),
                datetime(2025, 1, rng.choice([25, 26, 27])),
            )
            for host in HOSTS[:-1] * 2
        ],
        "incident_labels": [
            (1, timestamp_at(0), timestamp_at(300), None),
            (2, timestamp_at(100), timestamp_at(11_000), "/a"),
            (3, timestamp_at(10_800), None, ""),
            (4, timestamp_at(600), timestamp_at(0), None),
            (5, datetime(1999, 1, 1), datetime(2999, 1, 1), "/%"),
            (6, datetime(2030, 1, 1), None, None),
        ],
    }
    tables["api_logs"] = requests
    tables["api_incidents"] = [incident[:3] for incident in tables["incident_labels"]]
    return write_dataset(spark, folder, tables)


def write_dataset(spark, folder: Path, tables: dict[str, list]) -> str:
    """Write each table as up to four Parquet files. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        df = create_df(spark, tables.get(name, []), schema)
        df.coalesce(4).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _make_message_rows(rng: random.Random, requests: list[Request]) -> list[tuple]:
    # Synthetic payloads that are deliberately malformed.
    malformed_payloads = [
        None,
        b"",
        b"null",
        b"[{}]",
        b"{}",
        b'{"time": 1',
        b"\xff\xfe",
        b'{"time": "12:30"}',
    ]
    malformed_payloads += [
        b'{"x": [1], "x": true, "latency": 1.5, "time": "2025-01-23 23:00:05+0200"}'
    ]
    lags = [timedelta(seconds=lag) for lag in (0, 0, 10, 60, -10, 20_000, 100_000)]
    arrivals = [
        (
            (request.time or timestamp_at(0)) + rng.choice(lags),
            serialize_request(request),
        )
        for request in requests
    ]
    arrivals += [(timestamp_at(0), payload) for payload in malformed_payloads]
    offsets = [-70, 0, 2**40]
    messages = []
    for arrived_at, payload in arrivals:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 8 + [2, 64, 200])
        messages.append((partition, offsets[partition], arrived_at, payload))
    return messages


def _make_export_lines(rng: random.Random, requests: list[Request]) -> list[tuple]:
    headers = [
        list(Request._fields),
        ["latency", "node", "url", "time"],
        ["host", "Time"],
    ]
    rows = []
    for export_id, header in enumerate(headers):
        # Deliberately malformed synthetic lines precede the regular records.
        lines = [
            ",".join(header),
            "",
            ",".join(header),
            '1,2,"/open,2025-01-23T21:00:00',
        ]
        for request in requests:
            fields = request._asdict() | {"node": 'web "a", left', "Time": request.time}
            fields["latency"] = rng.choice(
                [request.latency, " 88.75 ", "-1.2e3", "NaN", "9ms", "1e10"]
            )
            cells = [_format_csv_field(fields[name]) for name in header] + ["surplus"]
            lines.append(",".join(cells[: len(header) + rng.choice([0, 0, 0, 1, -1])]))
        rows += [
            (export_id, line_number, line) for line_number, line in enumerate(lines, 1)
        ]
    return [*rows, (9, 2, "a line of a file without a header,2025-01-23T21:00:00")]


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

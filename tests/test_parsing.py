"""Tests for the wire format. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tallylog.operators.parsing import encode_requests, parse_messages, parse_requests
from tallylog.operators.quality import payload_schema_drift
from tallylog.schema import LOG_COLUMNS
from tests.compare import assert_same_rows
from tests.rows import (
    START_TIME,
    Request,
    create_logs_df,
    create_messages_df,
    serialize_request,
    make_request,
)

TIME_JSON_FIELD = '"time": "2025-01-23T21:00:00Z"'

texts = st.none() | st.text(max_size=12)
integers = st.none() | st.integers(-(2**31), 2**31 - 1)
timestamps = st.datetimes(datetime(1000, 1, 1), datetime(9999, 1, 1))
any_request = st.builds(
    Request,
    texts,
    timestamps,
    st.none(),
    texts,
    texts,
    texts,
    integers,
    texts,
    texts,
    integers,
).map(
    lambda request: request._replace(
        time_bucket=request.time.strftime("%Y-%m-%d-%H-%M")
    )
)


def parse_payloads(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return (
        parse_messages(create_messages_df(spark, encoded))
        .orderBy("msg_offset")
        .collect()
    )


def test_rejection_reasons(spark):
    valid = f"{{{TIME_JSON_FIELD}}}"
    not_objects = [
        " ",
        "null",
        "7",
        '"text"',
        "plain text",
        f"[{valid}]",
        valid[:-1],
        "{oops",
    ]
    not_objects += [
        f"{valid} tail",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid}]}}",
    ]
    not_objects += [
        f"{{{TIME_JSON_FIELD},}}",
        f'{{{TIME_JSON_FIELD}, "x": NaN}}',
        f"{{{TIME_JSON_FIELD}, 'x': 1}}",
    ]
    not_objects += [
        f'{{"url": "a\\q, {TIME_JSON_FIELD}}}',
        f'{{{TIME_JSON_FIELD}, "url": "a\tb"}}',
    ]
    not_objects += [
        b"\x1f\x8b\x08\xff",
        f'{{{TIME_JSON_FIELD}, "url": "é"}}'.encode("latin-1"),
    ]
    not_objects += [
        f'{valid}],"x":[1',
        f'{valid}],"complete":true}} junk',
        f"{valid},{{}}]}}",
    ]
    not_objects += [f'{valid}],"items":[{{}},{valid}']
    not_objects += [
        f'{{{TIME_JSON_FIELD}, "x": 01.5}}',
        f"{{{TIME_JSON_FIELD}, 1e3: 2}}",
    ]
    missing_time = ["{}", '{"time": null}', valid.title(), f'{{"x": {valid}}}']
    cases = {
        **dict.fromkeys([valid, f" {valid}\n", f'{{"time": 1, {TIME_JSON_FIELD}}}']),
        **dict.fromkeys([None, ""], "empty"),
        **dict.fromkeys(not_objects, "not_json_object"),
        **dict.fromkeys(missing_time, "missing_time"),
        **dict.fromkeys(
            ['{"time": 1737700000}', '{"time": ""}', '{"time": {}}'], "bad_time"
        ),
    }
    assert (
        dict(zip(cases, (row.reason for row in parse_payloads(spark, cases)))) == cases
    )


def test_invalid_field_is_nulled_without_affecting_other_fields(spark):
    cases = [
        ('"bytes": "7"', "bytes", 7),
        ('"bytes": -7', "bytes", -7),
        ('"bytes": "12.7"', "bytes", None),
        ('"bytes": 48.5', "bytes", None),
        ('"bytes": "3000000000"', "bytes", None),
        ('"latency": -2147483648', "latency", -(2**31)),
        ('"latency": 2147483648', "latency", None),
        ('"latency": "3"', "latency", None),
        ('"latency": 3.0', "latency", None),
        ('"latency": 1e999', "latency", None),
        ('"latency": true', "latency", None),
        ('"latency": {"ms": [3]}', "latency", None),
        ('"latency": {"ms": 3, "ms": 4}', "latency", None),
        ('"latency": 3, "latency": "slow"', "latency", None),
        ('"latency": "slow", "latency": 3', "latency", 3),
        ('"latency": {"a": 1, "a": 2}, "latency": 7', "latency", 7),
        ('"latency": {"a": 1, "a": 2}, "latency": "7"', "latency", None),
        (f'"bytes": {"9" * 1200}', "bytes", None),
        (f'"x": [1.5], "other": {"9" * 1200}, "latency": 3', "latency", 3),
        ('"response": 1e3', "response", "1e3"),
        ('"x": 2.50, "response": -1E+999 ', "response", "-1E+999"),
        ('"url": 0.12345678901234567890123', "url", "0.12345678901234567890123"),
        ('"url": "a\\": 1e3, b", "x": 1e3', "url", 'a": 1e3, b'),
        ('"response": 404', "response", "404"),
        ('"response": 500.0', "response", "500.0"),
        ('"url": ["/", true]', "url", '["/",true]'),
        ('"url": ""', "url", ""),
        ('"Method": "GET"', "method", None),
        ('"referrer": "a"', "referer", "a"),
        ('"referrer": "a", "referer": ""', "referer", ""),
        ('"referrer": "a", "referer": null', "referer", "a"),
        ('"broken": "x", "complete": false', "reason", None),
    ]
    rows = parse_payloads(
        spark,
        [f'{{{fragment}, {TIME_JSON_FIELD}, "host": "h"}}' for fragment, _, _ in cases],
    )
    for row, (fragment, column, expected) in zip(rows, cases, strict=True):
        assert (row[column], row.time, row.host) == (
            expected,
            START_TIME,
            "h",
        ), fragment


def test_json_validation_matches_stdlib_on_fuzzed_payloads(spark):
    rng = random.Random(12)
    valid = f'{{{TIME_JSON_FIELD}, "url": "/\\u00e9é", "x": [1.5e3, {{"y": null}}], "latency": 10}}'.encode()
    replacements = [bytes([byte]) for byte in b"{}[]\",:\\ \n\t\0-+.e01u/'\xc3\xff"] + [
        b""
    ] * 5

    def make_fuzzed_payload():
        payload = valid
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(replacements)
                + payload[index + rng.randrange(3) :]
            )
        return payload

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    for payload, row in zip(payloads, parse_payloads(spark, payloads), strict=True):
        assert (row.reason != "not_json_object") == is_json_object(payload), payload
    drift_rows = payload_schema_drift(create_messages_df(spark, payloads)).collect()
    object_counts = {
        row.log_date: round(row.messages / row.share) for row in drift_rows
    }
    assert sum(object_counts.values()) == sum(map(is_json_object, payloads))


def test_encoding_matches_producer_format(spark):
    requests = [
        make_request(0),
        make_request(0.25, url='/"é"\n'),
        Request(*[None] * 10),
    ]
    for row, request in zip(
        encode_requests(create_logs_df(spark, requests)).collect(), requests
    ):
        assert list(json.loads(row.value).items()) == list(
            json.loads(serialize_request(request)).items()
        )
        assert "\n" not in row.value


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(any_request, min_size=10, max_size=30))
def test_encode_parse_round_trip(spark, requests):
    payloads_df = encode_requests(create_logs_df(spark, requests))
    assert_same_rows(parse_requests(payloads_df).select(*LOG_COLUMNS), requests)


def test_schema_drift_infers_types_and_uses_last_duplicate_key(spark):
    payloads = [
        rb'{"a": "7", "a": 7, "\"": "[", "": {"a": 1, "a": 2}, "latency": -1e3, "url": null}',
        b'{"long": "' + rb"\"\\" * 20_000 + b'"}',
        b"{}",
        b'{"cut": "off',
    ]
    drift_df = payload_schema_drift(create_messages_df(spark, payloads))
    expected = [("a", "number"), ('"', "string"), ("", "object"), ("url", "null")]
    expected += [("long", "string")]
    assert_same_rows(
        drift_df.select("field", "json_type", "share", "expected"),
        [(*pair, 1 / 3, False) for pair in expected]
        + [("latency", "number", 1 / 3, True)],
    )

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallylog.functions import clients, numbers, times, urls
from tests.rows import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Assert that an expression maps each key of a dict to its value, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, cases, schema="response string"):
        df = create_df(spark, [(case,) for case in cases], schema)
        assert dict(df.select("*", expression(df[0])).collect()) == cases

    return assert_cases


def test_parse_int(check):
    valid = {"404": 404, " 404\t": 404, "+007": 7, "-1": -1, "2147483647": 2**31 - 1}
    invalid = [
        "",
        "-",
        "abc",
        "500.0",
        "12.7",
        "1e3",
        "5,120",
        "2147483648",
        "٤٠٤",
        "\x01404",
        None,
    ]
    check(numbers.parse_int, valid | dict.fromkeys(invalid))


def test_coerce_numeric(check):
    valid = {"120.0": 120.0, " 88.75 ": 88.75, "1.2e3": 1200.0, ".5": 0.5, "-7.": -7.0}
    invalid = ["NaN", "Infinity", "95ms", "1d", "0x10", "1e999", "", ".", None]
    check(numbers.coerce_numeric, valid | dict.fromkeys(invalid))


def test_status_classes_match_parsed_status(check):
    statuses = {
        "199": 199,
        "200": 200,
        " 399 ": 399,
        "400": 400,
        "+0500": 500,
        "599": 599,
    }
    statuses |= {"600": 600, "-500": -500, "5000": 5000, "500.0": 0, "": 0, None: 0}
    check(lambda _: numbers.is_error(), {k: v >= 400 for k, v in statuses.items()})
    check(
        lambda _: numbers.is_server_error(),
        {k: 500 <= v < 600 for k, v in statuses.items()},
    )
    check(
        lambda _: numbers.is_success(), {k: 200 <= v < 400 for k, v in statuses.items()}
    )


def test_parse_time(check):
    base_time = datetime(2025, 1, 23, 21, 0)
    valid = {
        "2025-01-23T21:00:00": base_time,
        "2025-01-23 21:00:00Z": base_time,
        "2025-01-24T02:30:00+05:30": base_time,
        "2025-01-23T17:30:00-0330": base_time,
        "2025-01-23T20:30:00-00:30": base_time,
        "2025-01-23T21:00:00.5+00:00": base_time.replace(microsecond=500_000),
        "2025-01-23T21:00:00.9999999999": base_time.replace(microsecond=999_999),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    invalid = [
        "2025-01-23",
        "12:30",
        "2025",
        "2025-01-23T21:00",
        "2025-02-30T00:00:00",
        "",
        None,
    ]
    invalid += [
        "2025-01-23T24:00:00",
        "2025-01-23T21:00:60",
        "2025-01-23T21:00:00.",
        "1737700000",
    ]
    invalid += [
        " 2025-01-23T21:00:00",
        "2025-01-23T21:00:00\n",
        "2025-01-23T21:00:00+02",
    ]
    check(times.parse_time, valid | dict.fromkeys(invalid))


def test_time_functions_are_unaffected_by_session_timezone_dst(check):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999_999),
        datetime(2025, 11, 2, 1, 30, 0, 120_000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 1, 23, 21, 0),
    ]

    def assert_matches_python(expression, reference_fn):
        check(
            expression,
            {t: reference_fn(t) for t in timestamps} | {None: None},
            "t timestamp_ntz",
        )

    assert_matches_python(
        times.floor_minute, lambda t: t.replace(second=0, microsecond=0)
    )
    assert_matches_python(times.minute_bucket, lambda t: t.strftime("%Y-%m-%d-%H-%M"))
    assert_matches_python(
        times.format_time, lambda t: t.replace(tzinfo=UTC).isoformat()
    )
    assert_matches_python(
        times.micros, lambda t: (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    )
    assert_matches_python(
        lambda t: times.from_instant(times.to_instant(t)), lambda t: t
    )
    assert_matches_python(
        lambda t: times.floor_time(t, times.MILLISECOND),
        lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000),
    )
    hours = {t: t.replace(minute=0, second=0, microsecond=0) for t in timestamps}
    check(lambda _: times.period_start(times.HOUR), hours, "time timestamp_ntz")


def test_current_bucket_is_in_utc():
    india_tz = timezone(timedelta(hours=5, minutes=30))
    local_time = datetime(2025, 1, 24, 2, 30, 45, tzinfo=india_tz)
    assert times.current_bucket(local_time) == "2025-01-23-21-00"
    before = times.current_bucket(datetime.now(UTC))
    assert before <= times.current_bucket() <= times.current_bucket(datetime.now(UTC))


def test_route(check):
    cases = {
        "/a/12/34/b?x=/5": "/a/{id}/{id}/b",
        "/a/12#x?y": "/a/{id}",
        "/v2/1a/ 1/٣/1\n": "/v2/1a/ 1/٣/1\n",
        "7/": "{id}/",
        "": "",
        None: None,
    }
    check(urls.route, cases)


def test_referer_site(check):
    cases = {
        "HTTPS://WWW.www.Example.test:8/x": "www.example.test",
        "http://É.test?x": "É.test",
        "http://www.": "(other)",
        " http://example.test": "(other)",
        "-": "(none)",
        None: "(none)",
    }
    check(clients.referer_site, cases)


def test_user_agents(check):
    def describe_agent(agent):
        return F.concat_ws(
            " on ", clients.agent_family(agent), clients.device_kind(agent)
        )

    cases = {
        "  Web/1 (Mobile; Tablet)": "web on tablet",
        "RoBot 2 desktop": "robot on bot",
        "/1": "(none) on other",
        None: "(none) on other",
    }
    check(describe_agent, cases)


def test_client_network(check):
    cases = {"10.2.3.4": "10.2.0.0/16", "2001:DB8::1": "2001:db8::/32"}
    cases |= {"x": "(other)", "": "(none)"}
    check(clients.client_network, cases)

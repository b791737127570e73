"""Test that template mining and root cause analysis recover known patterns in synthetic traffic."""

import random
from uuid import UUID

from tallylog.operators.explanations import explain_incidents
from tallylog.operators.templates import url_templates, with_template
from tallylog.sources.dataset import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, create_df, create_logs_df, make_request


def make_urls_with_templates():
    """Return ``(url, expected_template)`` pairs."""
    rng = random.Random(10)

    def random_word():
        return "".join(rng.choices("klmnopqrstuvwxyz", k=8))

    pairs = [
        (None, None),
        ("", "/"),
        ("/Help//Contact /", "/help/contact"),
        ("/x" * 900,) * 2,
    ]
    for n in range(40):
        pairs += [
            (
                f"/users/{random_word()}/posts/{random_word()}?page={n}",
                "/users/{*}/posts/{*}",
            ),
            (f"/users/{random_word()}/likes", "/users/{*}/likes"),
            (f"/api/v2/orders/{n}", "/api/v2/orders/{id}"),
            (f"/api/v2/carts/{UUID(int=rng.getrandbits(128))}", "/api/v2/carts/{id}"),
            (f"/shop{n}/{random_word()}.zip", "/shop{n}/{*}"),
            (f"/{random_word()}", "/{*}"),
            *[
                (f"/help/{page}",) * 2
                for page in ("contact", "terms", "jobs", "faq", "press")
            ],
            ("/help",) * 2,
        ]
    return pairs


def test_assigns_expected_template_to_each_url(spark):
    pairs = make_urls_with_templates()
    actual = with_template(
        create_logs_df(spark, [make_request(url=url) for url, _ in pairs])
    )
    assert_same_rows(actual.select("url", "template"), pairs)


def test_template_report_counts_every_request_with_a_url(spark):
    pairs = make_urls_with_templates()
    report = url_templates(
        create_logs_df(spark, [make_request(url=url) for url, _ in pairs])
    ).collect()
    assert sum(row.requests for row in report) == len(pairs) - 1
    by_template = {
        row.template: (row.variables, row.paths, row.requests) for row in report
    }
    assert by_template["/users/{*}/posts/{*}"] == (2, 40, 40)
    assert by_template["/help/contact"] == (0, 2, 41)


def test_finds_injected_root_causes_and_none_for_false_alarm(spark):
    rng = random.Random(11)
    requests = [
        make_request(None),
        make_request(3700, host=None, url=None, method=None, latency=None),
    ]
    for second in range(6 * 3600):
        request = make_request(
            second,
            host=f"10.{rng.randrange(4)}.0.{rng.randrange(200)}",
            method=rng.choice(["GET", "GET", "POST"]),
            url=f"/{rng.choice(['cart', 'help', 'shop'])}/{rng.choice('abc')}/{second}",
            useragent=rng.choice(["Red/1", "Green/2", "Blue/3"]),
            latency=round(rng.lognormvariate(5, 0.4)),
        )
        hour = second // 3600
        is_cart_write = request.method == "POST" and request.url.startswith("/cart")
        is_affected = {1: is_cart_write or request.useragent == "Blue/3", 4: True}.get(
            hour, False
        )
        if rng.random() < (0.6 if is_affected else 0.01):
            request = request._replace(response="503")
        if hour == 2 and request.host.startswith("10.3."):
            request = request._replace(latency=request.latency * 10)
        requests.append(request)
    incidents = [
        (hour, timestamp_at(3600 * hour), timestamp_at(3600 * (hour + 1)), None)
        for hour in (1, 2, 3, 4)
    ]

    findings = explain_incidents(
        create_logs_df(spark, requests),
        create_df(spark, incidents, TABLE_SCHEMAS["incident_labels"]),
    )

    assert_same_rows(
        findings.select("incident_id", "symptom", "position", "slice"),
        [
            (1, "server_errors", 1, "software=blue"),
            (1, "server_errors", 2, "section=/cart, method=POST"),
            (2, "slow_requests", 1, "network=10.3.0.0/16"),
            (3, "none", 1, None),
            (4, "server_errors", 1, "all traffic"),
        ],
    )


def test_consistently_slow_endpoint_is_not_reported_as_root_cause(spark):
    rng = random.Random(12)
    requests = []
    for second in range(2 * 3600):
        name = "".join(rng.choices("ghijklmn", k=8))
        url, mean_log_latency = (
            (f"/reports/{name}", 8) if second % 20 == 0 else ("/search", 4)
        )
        requests.append(
            make_request(
                second, url=url, latency=int(rng.lognormvariate(mean_log_latency, 0.4))
            )
        )
    logs = with_template(create_logs_df(spark, requests))
    incidents = create_df(
        spark, [(1, timestamp_at(3600), None, None)], TABLE_SCHEMAS["incident_labels"]
    )
    findings = explain_incidents(logs, incidents, endpoint=logs["template"])
    assert_same_rows(findings.select("symptom"), [("none",)])

"""Invariant checks on realistic data for plans whose output is only partly specified."""

import json
from collections import Counter
from math import ceil, sqrt

import pytest

from tallylog.plans import clients, dashboards, defaults, ingestion, upkeep
from tallylog.sources.dataset import access_logs
from tests.compare import assert_same_rows
from tests.page_rank import solve_exact_page_rank
from tests.rows import Request, serialize_request


@pytest.fixture(scope="module")
def stored(spark, small_data):
    return [Request(*row) for row in access_logs(spark, small_data).collect()]


def test_every_stored_request_is_published_once(spark, small_data, stored):
    rows = ingestion.publish_topic(spark, small_data).collect()
    for row in rows:
        assert list(json.loads(row.value).items()) == list(row.asDict().items())[1:]
    expected = [json.loads(serialize_request(request)).values() for request in stored]
    assert_same_rows([row[1:] for row in rows], expected)


def test_lake_retention_and_compaction_report(spark, small_data, stored):
    requests_by_date = {}
    for request in stored:
        if request.time:
            requests_by_date.setdefault(request.time.date(), []).append(request)
    report = upkeep.lake_expire_and_compact(spark, small_data).collect()
    assert sorted(row.log_date for row in report) == sorted(requests_by_date)
    for row in report:
        retained = (
            set(requests_by_date[row.log_date])
            if row.log_date >= defaults.KEEP_FROM
            else set()
        )
        assert row.expired == (not retained) == (row.files_after == 0)
        assert (row.rows_before, row.rows_after) == (
            len(requests_by_date[row.log_date]),
            len(retained),
        )
        assert row.bytes_after == sum(request.bytes or 0 for request in retained)


def test_weighted_sample_approximates_population_distribution(
    spark, small_data, stored
):
    population = [request for request in stored if request.time]
    sample = dashboards.demo_sample_export(spark, small_data, fraction=0.25).collect()
    strata = Counter((request.time.date(), request.response) for request in population)
    assert Counter((row.time.date(), row.response) for row in sample) == {
        stratum: ceil(size / 4) for stratum, size in strata.items()
    }
    for key_fn in (
        lambda row: row.method,
        lambda row: row.host,
        lambda row: row.time.hour,
    ):
        for value, count in Counter(map(key_fn, population)).items():
            estimate = sum(row.weight for row in sample if key_fn(row) == value)
            assert abs(estimate - count) / len(population) < 1.5 / sqrt(len(sample))


def test_page_rank_matches_exact_solution_within_tolerance(spark, small_data, stored):
    def extract_path(url):
        return url.split("?")[0].split("#")[0]

    clicks = Counter(
        (
            extract_path(request.referer.removeprefix(defaults.SITE)),
            extract_path(request.url),
        )
        for request in stored
        if request.url is not None
        and (request.referer or "").startswith(f"{defaults.SITE}/")
    )
    expected = solve_exact_page_rank(
        [(src, dst, count) for (src, dst), count in clicks.items() if src != dst]
    )
    actual = {
        row.page: row.score
        for row in clients.page_importance(spark, small_data).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-3)

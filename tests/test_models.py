"""Tests for model accuracy on holdout data and for leakage of holdout data into training."""

import warnings
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylog.functions.times import time_literal
from tallylog.models import hosts, linear, periods, requests
from tallylog.plans import defaults
from tallylog.sources import dataset
from tests.rows import timestamp_at, create_df, create_logs_df, make_request


@pytest.fixture
def logs(spark, medium_data):
    return dataset.access_logs(spark, medium_data)


def compute_roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def overwrite_holdout_column(logs, column, value):
    """Return the logs with ``column`` set to ``value`` in every holdout row."""
    is_holdout = F.col("time") >= time_literal(defaults.CUTOFF)
    return logs.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def assert_same_scores(actual, expected):
    assert sorted(actual) == pytest.approx(sorted(expected), rel=1e-6)


def test_latency_model(logs):
    scored = requests.latency_model(logs, defaults.CUTOFF).toPandas()
    logs_pdf = logs.toPandas()
    assert len(scored) == (logs_pdf.time >= defaults.CUTOFF).sum()
    assert (
        np.isfinite(scored.predicted_latency) & (scored.predicted_latency > 0)
    ).all()

    training = logs_pdf[(logs_pdf.time < defaults.CUTOFF) & (logs_pdf.latency > 0)]
    median = training.latency.median()
    labeled = scored[scored.latency > 0]
    error = np.log(labeled.predicted_latency / labeled.latency).abs().mean()
    assert error < 0.8 * np.log(median / labeled.latency).abs().mean()

    rescored = requests.latency_model(
        overwrite_holdout_column(logs, "latency", 1), defaults.CUTOFF
    ).toPandas()
    assert_same_scores(rescored.predicted_latency, scored.predicted_latency)


def test_error_risk_model(logs):
    scored = requests.error_risk_model(logs, defaults.CUTOFF).toPandas()
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.is_error, scored.risk) > 0.63

    rescored = requests.error_risk_model(
        overwrite_holdout_column(logs, "response", "500"), defaults.CUTOFF
    )
    assert_same_scores(rescored.toPandas().risk, scored.risk)


def test_request_models_with_empty_or_single_outcome_training_data(spark):
    unseen = make_request(
        5, method=None, url=None, bytes=-1, referer=None, useragent=None
    )
    for history, latency, risk in [
        ([], 1, 0.5),
        ([make_request(-5, latency=30)], 30, 0),
    ]:
        logs = create_logs_df(spark, [*history, unseen])
        assert requests.latency_model(logs, timestamp_at(0)).first()[
            -1
        ] == pytest.approx(latency)
        assert requests.error_risk_model(logs, timestamp_at(0)).first().risk == risk


def test_bot_classifier(spark, logs, medium_data):
    labels = dataset.host_labels(spark, medium_data)
    scored = hosts.bot_host_classifier(logs, labels, defaults.BOT_TEST_FROM).toPandas()
    assert scored.bot_score.between(0, 1).all()
    holdout = scored[scored.split == "test"]
    assert compute_roc_auc(holdout.is_bot, holdout.bot_score) > 0.85

    is_holdout = F.col("reviewed_at") >= time_literal(defaults.BOT_TEST_FROM)
    flipped_labels = labels.withColumn("is_bot", F.col("is_bot") != is_holdout)
    rescored = hosts.bot_host_classifier(
        logs, flipped_labels, defaults.BOT_TEST_FROM
    ).toPandas()
    assert_same_scores(rescored.bot_score, scored.bot_score)


def test_host_label_comes_from_latest_non_null_review(spark):
    reviews = [
        ("a", True, timestamp_at(0)),
        ("a", False, timestamp_at(1)),
        ("a", None, timestamp_at(99)),
    ]
    reviews += [
        ("", False, timestamp_at(10)),
        ("", True, timestamp_at(10)),
        ("c", None, timestamp_at(0)),
        ("gone", True, timestamp_at(0)),
    ]
    logs = create_logs_df(
        spark, [make_request(None, host=host) for host in ("a", "a", "", "c", None)]
    )
    labels = create_df(spark, reviews, dataset.TABLE_SCHEMAS["host_labels"])
    assert {
        row[:4]
        for row in hosts.bot_host_classifier(logs, labels, timestamp_at(10)).collect()
    } == {
        ("a", 2, False, "train"),
        ("", 1, True, "test"),
        ("c", 1, None, "unlabeled"),
    }


def test_host_clusters_are_compact_and_converged(logs):
    clustered = hosts.host_clusters(logs).toPandas()
    points = np.column_stack(
        [np.log1p(clustered.requests), np.log1p(clustered.urls), clustered.error_rate]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clustered.cluster == k].mean(axis=0) for k in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), clustered.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(("names", "kinds"), [("abc", 1), ("aabc", 2)])
def test_host_clusters_with_fewer_distinct_points_than_clusters(spark, names, kinds):
    clustered = hosts.host_clusters(
        create_logs_df(spark, [make_request(host=name) for name in names])
    ).collect()
    assert (len(clustered), len({row.cluster for row in clustered})) == (3, kinds)


def test_traffic_forecast(logs):
    hours = periods.traffic_forecast(logs, defaults.FORECAST_DATE).toPandas()
    forecast_start = pd.Timestamp(defaults.FORECAST_DATE)
    times = logs.toPandas().time
    baseline = (times < forecast_start).sum() / (
        (forecast_start - times.min().floor("h")) / pd.Timedelta(hours=1)
    )
    assert hours.requests.sum() == (times.dt.date == defaults.FORECAST_DATE).sum()
    error = (hours.forecast - hours.requests).abs().mean()
    assert error < 0.85 * (baseline - hours.requests).abs().mean()


def test_forecast_counts_empty_hours_and_excludes_target_date_from_history(spark):
    daily_counts = {-2: 9, -1: 0, 0: 4, 1: 50}
    logs = create_logs_df(
        spark,
        [
            make_request(day * 86_400)
            for day, n in daily_counts.items()
            for _ in range(n)
        ],
    )
    hours = (
        periods.traffic_forecast(logs, date(2025, 1, 24)).orderBy("time_hour").collect()
    )
    assert [row[1:] for row in hours] == [(0, 0.0)] * 21 + [(50, 4.0)] + [(0, 0.0)] * 2


def test_forecast_uses_history_of_any_age(spark):
    logs = create_logs_df(
        spark, [make_request(-day * 86_400) for day in range(30, 70) for _ in range(3)]
    )
    hours = periods.traffic_forecast(logs, date(2025, 1, 24)).where("forecast > 0")
    assert [(row.time_hour.hour, row.forecast) for row in hours.collect()] == [
        (21, 3.0)
    ]


def test_fit_classifier_warns_when_not_converged(spark, monkeypatch):
    training_df = spark.range(200).selectExpr(
        "id AS x",
        "id % 7 AS y",
        "id + 9 * (id % 7) + 30 * (id % 3) > 150 AS label",
        "1 AS weight",
    )
    with warnings.catch_warnings(action="error", category=linear.ConvergenceWarning):
        linear.fit_classifier(
            training_df, linear.numeric_encoder(["x", "y"]), prior_rows=1
        )
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.warns(linear.ConvergenceWarning):
        linear.fit_classifier(
            training_df, linear.numeric_encoder(["x", "y"]), prior_rows=1
        )


def test_incident_detector(spark, logs, medium_data):
    labels = dataset.incident_labels(spark, medium_data)
    test_from = defaults.INCIDENT_TEST_FROM
    scored = periods.incident_detector(logs, labels, test_from).toPandas()
    assert scored.score.between(0, 1).all()
    holdout = scored[(scored.split == "test") & (scored.requests >= 20)]
    assert compute_roc_auc(holdout.in_incident, holdout.score) > 0.75

    rescored = periods.incident_detector(
        logs.where(F.col("time") < time_literal(defaults.CUTOFF)),
        labels.where(F.col("started_at") < time_literal(test_from)),
        test_from,
    )
    assert_same_scores(
        rescored.toPandas().score, scored.score[scored.slot_start < defaults.CUTOFF]
    )

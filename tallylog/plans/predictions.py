"""Models trained on earlier data and applied to the rest, using a time-based split."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylog.models import hosts, periods, requests
from tallylog.plans import defaults
from tallylog.sources.dataset import access_logs, host_labels, incident_labels


def latency_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Predict the latency of requests from ``cutoff`` onward, training on earlier requests."""
    return requests.latency_model(access_logs(spark, data_dir), cutoff)


def error_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Predict the error risk of requests from ``cutoff`` onward, training on earlier requests."""
    return requests.error_risk_model(access_logs(spark, data_dir), cutoff)


def bot_host_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = defaults.BOT_TEST_FROM
) -> DataFrame:
    """Predict each client's probability of being a bot, training on analyst labels."""
    logs = access_logs(spark, data_dir)
    labels = host_labels(spark, data_dir)
    return hosts.bot_host_classifier(logs, labels, test_from)


def host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by request volume, diversity and error rate."""
    return hosts.host_clusters(access_logs(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = defaults.FORECAST_DATE
) -> DataFrame:
    """Return actual hourly request counts for ``day`` with a forecast based on earlier traffic."""
    return periods.traffic_forecast(access_logs(spark, data_dir), day)


def incident_detector(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = defaults.INCIDENT_TEST_FROM,
) -> DataFrame:
    """Predict the incident probability of each ten-minute window, training on past incidents."""
    logs = access_logs(spark, data_dir)
    incidents = incident_labels(spark, data_dir)
    return periods.incident_detector(logs, incidents, test_from)

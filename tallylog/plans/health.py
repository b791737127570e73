"""Plans that analyze errors, latency and incidents in historical logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators import (
    change_points,
    errors,
    estimates,
    explanations,
    incidents,
    latency,
)
from tallylog.operators.templates import with_template
from tallylog.sources.dataset import (
    access_logs,
    api_incidents,
    api_logs,
    incident_labels,
)


def endpoint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume, error rate, bytes and exact latency percentiles per endpoint."""
    return latency.endpoint_scorecard(access_logs(spark, data_dir))


def rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per minute and over trailing 5- and 60-minute windows."""
    return errors.rolling_error_rate(access_logs(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of minutes with a server error rate of at least 20%."""
    return errors.error_bursts(access_logs(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic gaps longer than a minute, which indicate a site or ingestion outage."""
    return errors.traffic_gaps(access_logs(spark, data_dir))


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server error with the previous and next success times for its URL."""
    return errors.error_recovery(access_logs(spark, data_dir))


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly latency histogram that can be plotted at any data volume."""
    return latency.latency_heatmap(access_logs(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median latency per minute and flag spikes relative to the preceding hour."""
    return latency.latency_anomalies(access_logs(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per hour and method."""
    return estimates.approx_latency_percentiles(access_logs(spark, data_dir))


def slowest_requests_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest requests per day and endpoint."""
    return latency.slowest_requests_per_route(access_logs(spark, data_dir))


def smoothed_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency per minute and method, smoothed to reduce noise."""
    return latency.smoothed_latency_trend(access_logs(spark, data_dir))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each endpoint's hourly latency into stable segments at its change points."""
    return change_points.latency_change_points(access_logs(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requests, failures and affected clients for each recorded incident."""
    logs = access_logs(spark, data_dir)
    tickets = incident_labels(spark, data_dir)
    return incidents.incident_impact(logs, tickets)


def error_spike_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top traffic slices that explain each incident's excess errors and latency."""
    logs = access_logs(spark, data_dir)
    tickets = incident_labels(spark, data_dir)
    return explanations.explain_incidents(logs, tickets)


def api_incident_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the traffic slices that explain each API incident, using inferred endpoint templates."""
    logs = with_template(api_logs(spark, data_dir))
    tickets = api_incidents(spark, data_dir)
    findings = explanations.explain_incidents(logs, tickets, endpoint=F.col("template"))
    return findings.drop("ticket_prefix")

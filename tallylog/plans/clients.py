"""Client behavior plans: sessions, site navigation and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from tallylog.operators import load, navigation, scanners, visitors
from tallylog.plans.defaults import SITE
from tallylog.sources.dataset import access_logs


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return visitors.host_sessions(access_logs(spark, data_dir))


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients reaching each funnel step: home page, sign-up, sign-in and account."""
    return visitors.signup_funnel(access_logs(spark, data_dir))


def host_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak 60-second window and how often it exceeds a rate limit of 20."""
    return load.host_rate_peaks(access_logs(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily client retention, with cohorts defined by first-seen date."""
    return visitors.host_retention(access_logs(spark, data_dir))


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize client transitions between endpoints and the time between the requests."""
    return navigation.route_transitions(access_logs(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Score pages by a random walk over the observed click graph."""
    return navigation.page_importance(access_logs(spark, data_dir), site)


def click_depth(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Compute each page's click depth from the home page, if it is reachable."""
    return navigation.click_depth(access_logs(spark, data_dir), site)


def entry_source_attribution(
    spark: SparkSession, data_dir: str, site: str = SITE
) -> DataFrame:
    """Return each site entry request with the page views attributed to it."""
    return navigation.entry_source_attribution(access_logs(spark, data_dir), site)


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients by the nonexistent URLs they probe to detect coordinated scans."""
    return scanners.scanner_groups(access_logs(spark, data_dir))

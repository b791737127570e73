"""Reports on traffic volume, requested URLs and traffic sources."""

from pyspark.sql import DataFrame, SparkSession

from tallylog.operators import estimates, load, templates, traffic
from tallylog.scratch import scratch_path
from tallylog.sources.dataset import access_logs


def top_urls_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live dashboard's top ten URLs for every historical minute."""
    return traffic.top_urls_per_minute(access_logs(spark, data_dir))


def daily_url_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten URLs with the largest day-over-day change in traffic."""
    return traffic.daily_url_movers(access_logs(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by date, method and status class, including all subtotals."""
    return traffic.traffic_cube(access_logs(spark, data_dir))


def path_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, errors and bytes along the URL path hierarchy, from pages to the root."""
    return traffic.path_tree_rollup(access_logs(spark, data_dir))


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer URL templates from the logs and aggregate traffic per template."""
    return templates.url_templates(access_logs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per minute, for capacity planning."""
    return load.peak_concurrency(access_logs(spark, data_dir))


def referer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and clients per referring site."""
    return traffic.referer_sites(access_logs(spark, data_dir))


def useragent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency by client software and device type."""
    return traffic.useragent_breakdown(access_logs(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and URLs per hour, per day and overall."""
    return estimates.approx_distinct_hosts(access_logs(spark, data_dir))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients over a rolling 24-hour window from stored hourly summaries."""
    summaries = estimates.visitor_summary_table(spark, scratch_path(spark, "visitors"))
    summaries.append(estimates.hourly_visitor_summaries(access_logs(spark, data_dir)))
    return estimates.rolling_visitors(summaries.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs, clients and referers that each account for at least 0.5% of traffic."""
    return estimates.approx_heavy_hitters(access_logs(spark, data_dir))

"""Detection of coordinated scans, where clients probe the same nonexistent URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_success, status_code
from tallylog.operators.filters import filter_not_null
from tallylog.operators.graphs import connected_components
from tallylog.operators.joins import enable_skew_join
from tallylog.scratch import materialize


def dead_url_probes(logs: DataFrame) -> DataFrame:
    """Return ``(host, url, probes)``, counting 404s for URLs with no successful response."""
    successful_urls = logs.filter(is_success()).select("url").distinct()
    not_found_logs = filter_not_null(logs, "host", "url").filter(status_code() == 404)
    probes = not_found_logs.groupBy("host", "url").agg(F.count("*").alias("probes"))
    return probes.join(enable_skew_join(successful_urls), "url", "left_anti")


def scanner_groups(logs: DataFrame) -> DataFrame:
    """Assign each probing host to a connected component of hosts linked by shared dead URLs."""
    probes = materialize(dead_url_probes(logs))
    # Linking each host to the URL's minimum host connects them all without generating every pair.
    leaders = probes.groupBy("url").agg(F.min("host").alias("leader"))
    probes_with_leader = probes.join(enable_skew_join(leaders), "url")
    components = connected_components(
        probes_with_leader.select(
            F.col("host").alias("source"), F.col("leader").alias("target")
        )
    )
    host_stats = materialize(
        probes_with_leader.groupBy("host")
        .agg(
            F.sum("probes").alias("probes"),
            F.count_if(F.col("host") == F.col("leader")).alias("urls_led"),
        )
        .join(components.withColumnRenamed("node", "host"), "host", "left")
        .withColumn("group_host", F.coalesce("component", "host"))
    )
    group_stats = host_stats.groupBy("group_host").agg(
        F.count("*").alias("group_size"), F.sum("urls_led").alias("group_urls")
    )
    return host_stats.join(enable_skew_join(group_stats), "group_host").select(
        "host", "group_host", "group_size", "group_urls", "probes"
    )

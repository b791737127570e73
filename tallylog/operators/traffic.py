"""Traffic aggregations by time, URL, referer and user agent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import agent_family, device_kind, referer_site
from tallylog.functions.numbers import is_error, status_code
from tallylog.functions.times import MINUTE, period_start, utc_date
from tallylog.functions.urls import path_segments, url_path
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.filters import filter_not_null
from tallylog.operators.ranking import top_per_group


def top_urls_per_minute(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` URLs per minute, each with its share of that minute's requests."""
    minute = period_start(MINUTE).alias("time_minute")
    counts = filter_not_null(logs, "url").groupBy(minute, "url").count()
    totals = counts.groupBy("time_minute").agg(F.sum("count").alias("total"))
    top_urls = top_per_group(counts, ["time_minute"], [F.desc("count"), "url"], k)
    share = (F.col("count") / F.col("total")).alias("share")
    return top_urls.join(totals, "time_minute").select(
        "time_minute", "position", "url", "count", share
    )


def daily_url_movers(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` URLs per date by absolute day-over-day change in request count.

    A date is included only if both it and the previous day have requests.
    """
    counts = enable_shuffle_reuse(
        filter_not_null(logs, "time", "url")
        .groupBy(utc_date().alias("day"), "url")
        .count()
    )
    # Emit each count twice: as its own day's value and as the next day's previous value.
    offset_counts = counts.withColumn(
        "days_later", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    paired_counts = offset_counts.groupBy(
        F.date_add("day", "days_later").alias("log_date"), "url"
    ).agg(
        F.sum(F.col("count") * (1 - F.col("days_later"))).alias("requests"),
        F.sum(F.col("count") * F.col("days_later")).alias("previous_requests"),
    )
    changes = paired_counts.withColumn(
        "change", F.col("requests") - F.col("previous_requests")
    )
    top_changes = top_per_group(
        changes.filter(F.col("change") != 0),
        ["log_date"],
        [F.abs("change").desc(), "url"],
        k,
    )
    dates = counts.select(F.col("day").alias("log_date")).distinct()
    comparable_dates = dates.intersect(dates.select(F.date_add("log_date", 1)))
    return top_changes.join(comparable_dates, "log_date").select(
        "log_date", "position", "url", "requests", "previous_requests", "change"
    )


def traffic_cube(logs: DataFrame) -> DataFrame:
    """Aggregate traffic by date, method and status class, including all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (date = 4, method = 2,
    status class = 1). It distinguishes a subtotal from a group with a null key.
    """
    dimensions = ["log_date", "method", "status_class"]
    status_class = F.when(
        status_code().between(100, 599), (status_code() / 100).cast("int")
    )
    # Pre-aggregate by host and dimensions, since the cube expands each input row into eight.
    per_host = logs.groupBy(
        utc_date().alias("log_date"),
        "method",
        status_class.alias("status_class"),
        "host",
    ).agg(
        F.count("*").alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.sum("latency").alias("latency_sum"),
        F.count("latency").alias("latency_count"),
    )
    cube = per_host.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("requests").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum("bytes").alias("total_bytes"),
        F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias("avg_latency"),
    )
    return cube.select(
        "level", *dimensions, "requests", "hosts", "total_bytes", "avg_latency"
    )


def path_tree_rollup(logs: DataFrame) -> DataFrame:
    """Roll up requests, errors and bytes for each URL path prefix, including its descendants."""
    path_stats = (
        logs.filter(F.col("url").startswith("/"))
        .groupBy(url_path(F.col("url")).alias("path"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            F.sum("bytes").alias("bytes"),
        )
        .withColumn("segments", path_segments(F.col("path")))
    )
    exploded_paths = path_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("segments")))
    )
    prefix = F.concat(
        F.lit("/"), F.array_join(F.slice("segments", 1, F.col("depth")), "/")
    )
    own_requests = F.when(
        F.col("depth") == F.size("segments"), F.col("requests")
    ).otherwise(0)
    return exploded_paths.groupBy(prefix.alias("prefix"), "depth").agg(
        F.sum("requests").alias("requests"),
        F.sum(own_requests).alias("own_requests"),
        F.sum("errors").alias("errors"),
        F.sum("bytes").alias("total_bytes"),
    )


def referer_sites(logs: DataFrame) -> DataFrame:
    """Return the request count, distinct clients and share of all requests per referring site."""
    site_stats = logs.groupBy(referer_site(F.col("referer")).alias("site")).agg(
        F.count("*").alias("requests"), F.count_distinct("host").alias("hosts")
    )
    return site_stats.withColumn(
        "share", F.col("requests") / logs.agg(F.count("*")).scalar()
    )


def useragent_breakdown(logs: DataFrame) -> DataFrame:
    """Return requests, clients, error rate and mean latency by user agent family and device."""
    useragent = F.col("useragent")
    return logs.groupBy(
        agent_family(useragent).alias("family"), device_kind(useragent).alias("device")
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
        F.avg("latency").alias("avg_latency"),
    )

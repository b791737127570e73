"""Impact analysis for recorded incidents.

``incidents`` has ``incident_id``, ``started_at``, ``ended_at`` (null while open) and ``url_prefix``
(null for the whole site).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_server_error
from tallylog.functions.times import HOUR, from_micros, period_number, period_start
from tallylog.operators.joins import join_lookup
from tallylog.operators.series import explode_range


def join_open_incidents(
    df: DataFrame, incidents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the incidents that were open at its ``time``.

    Each incident is exploded into one row per hour that overlaps the time range of ``df``, which
    turns the range join into an equi-join. Rows with a null ``time`` are dropped.
    """
    bounds = df.agg(F.struct(F.min("time").alias("start"), F.max("time").alias("end")))
    bounded = incidents.withColumn("_span", bounds.scalar()).filter(
        F.col("_span.end").isNotNull()
    )
    first_hour = period_number(F.greatest("started_at", "_span.start"), HOUR)
    last_hour = period_number(F.least("ended_at", "_span.end"), HOUR)
    incident_hours = explode_range(bounded, first_hour, last_hour, "_hour").drop(
        "_span"
    )
    incident_hours = incident_hours.withColumn(
        "_hour", from_micros(F.col("_hour") * HOUR)
    )

    time, ended_at = F.col("time"), F.col("ended_at")
    is_open = (time >= F.col("started_at")) & (ended_at.isNull() | (time < ended_at))
    binned = df.withColumn("_hour", period_start(HOUR))
    return join_lookup(binned, incident_hours, ["_hour"], how, is_open).drop("_hour")


def incident_impact(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return requests, server errors, clients with a server error and mean latency per incident."""
    is_affected = F.col("url_prefix").isNull() | F.col("url").startswith(
        F.col("url_prefix")
    )
    affected_requests = join_open_incidents(logs, incidents).filter(is_affected)
    totals = affected_requests.groupBy("incident_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_distinct(F.when(is_server_error(), F.col("host"))).alias("hosts_hit"),
        F.avg("latency").alias("avg_latency"),
    )
    all_incidents = incidents.select("incident_id").join(totals, "incident_id", "left")
    return all_incidents.fillna(0, ["requests", "server_errors", "hosts_hit"])

"""Readers for a dataset directory, with one ``<name>.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.schema import LOG_SCHEMA, MESSAGE_SCHEMA

TABLE_SCHEMAS = {
    "access_logs": LOG_SCHEMA,
    "log_messages": MESSAGE_SCHEMA,
    "export_lines": "export_id bigint, line_no bigint, line string",
    "host_labels": "host string, is_bot boolean, reviewed_at timestamp_ntz",
    "incident_labels": (
        "incident_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, url_prefix string"
    ),
    "api_logs": LOG_SCHEMA,
    "api_incidents": "incident_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz",
}


def access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of parsed requests."""
    return _read_table(spark, data_dir, "access_logs")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log topic messages, as captured by a consumer."""
    return repartition_small_scan(_read_table(spark, data_dir, "log_messages"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, with one row per line of each file."""
    return _read_table(spark, data_dir, "export_lines")


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst labels indicating whether a host is a bot."""
    return _read_table(spark, data_dir, "host_labels")


def incident_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the outages and slowdowns recorded by operators."""
    return _read_table(spark, data_dir, "incident_labels")


def api_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed requests of a separate API service."""
    return _read_table(spark, data_dir, "api_logs")


def api_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API service's outages and slowdowns. ``url_prefix`` isn't recorded and is null."""
    incidents = _read_table(spark, data_dir, "api_incidents")
    return incidents.withColumn("url_prefix", F.lit(None).cast("string"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits.

    Even a few compressed megabytes can take seconds to parse. Large scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

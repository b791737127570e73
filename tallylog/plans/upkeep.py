"""Table maintenance and data quality audits. Repairs run on a stored copy of ``access_logs``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators import erasure, maintenance, quality
from tallylog.operators.filters import filter_not_null
from tallylog.plans import defaults
from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_COLUMNS, column_names
from tallylog.scratch import scratch_path
from tallylog.sources.archive import (
    archive_batch,
    archive_table,
    archived_dates,
    read_archive,
)
from tallylog.sources.dataset import access_logs, host_labels, log_messages
from tallylog.sources.stores import lake_table, serving_table


def backfill_missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table with missing requests backfilled from the topic and flagged ``inserted``."""
    table = lake_table(
        spark, scratch_path(spark, "table"), f"{LOG_SCHEMA}, inserted boolean"
    )
    table.append_bulk(access_logs(spark, data_dir).withColumn("inserted", F.lit(False)))
    maintenance.backfill_missing_requests(table, log_messages(spark, data_dir))
    return table.read().drop("log_date")


def restore_lost_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table with missing referers backfilled from the topic and flagged ``restored``."""
    table = lake_table(
        spark, scratch_path(spark, "table"), f"{LOG_SCHEMA}, restored boolean"
    )
    table.append_bulk(access_logs(spark, data_dir).withColumn("restored", F.lit(False)))
    maintenance.restore_lost_referers(table, log_messages(spark, data_dir))
    return table.read().drop("log_date")


def repair_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with incorrect minute buckets fixed and flagged ``repaired``."""
    schema = f"{LOG_SCHEMA}, old_bucket string, repaired boolean"
    table = serving_table(
        spark, scratch_path(spark, "table"), defaults.BULK_GRAIN, schema
    )
    audit_columns = {"old_bucket": F.col("time_bucket"), "repaired": F.lit(False)}
    table.append_bulk(access_logs(spark, data_dir).withColumns(audit_columns))
    maintenance.repair_time_buckets(table)
    return table.read().select(*column_names(schema))


def lake_expire_and_compact(
    spark: SparkSession, data_dir: str, keep_from: date = defaults.KEEP_FROM
) -> DataFrame:
    """Expire a lake's old date partitions, compact the rest and return a per-date report."""
    lake = lake_table(spark, scratch_path(spark, "lake"))
    lake.append_bulk(filter_not_null(access_logs(spark, data_dir), "time"))
    report = maintenance.expire_and_compact(lake, keep_from)
    lake.delete_replaced()
    return report


def erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all labeled hosts from the request table and raw archive; return the remaining rows."""
    table = lake_table(spark, scratch_path(spark, "table"))
    archive = archive_table(spark, scratch_path(spark, "raw-lake"))
    table.append_bulk(access_logs(spark, data_dir))
    archive.append_bulk(log_messages(spark, data_dir))
    hosts = host_labels(spark, data_dir).filter(~F.col("host").isin("-", ""))
    erasure.erase_clients(table, archive, hosts)
    requests = table.read().select(F.lit("table").alias("store"), *LOG_COLUMNS)
    messages = archive.read().select(F.lit("archive").alias("store"), *MESSAGE_COLUMNS)
    return requests.unionByName(messages, allowMissingColumns=True)


def minute_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute summary from one load per arrival date, submitting the last load twice."""
    archive_path = scratch_path(spark, "raw-lake")
    archive_batch(log_messages(spark, data_dir), archive_path)
    summary = maintenance.minute_summary_table(spark, scratch_path(spark, "summary"))
    days = archived_dates(spark, archive_path)
    for day in days + days[-1:]:
        maintenance.merge_load(
            summary, read_archive(spark, archive_path, day, day), day.isoformat()
        )
    return maintenance.read_minute_summary(summary)


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the requests delivered by the topic, per hour."""
    messages = log_messages(spark, data_dir)
    logs = access_logs(spark, data_dir)
    return quality.reconcile_topic_and_table(messages, logs)


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing fields, invalid values and incorrect buckets per day."""
    return quality.daily_quality_report(access_logs(spark, data_dir))


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests a keyed serving table would overwrite under each candidate key."""
    return quality.key_collision_audit(access_logs(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types to detect renamed, new and mistyped fields."""
    return quality.payload_schema_drift(log_messages(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message arrival lag, to help choose a watermark delay."""
    return quality.arrival_lag_report(log_messages(spark, data_dir))


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and skew across the topic's partitions."""
    return quality.topic_partition_report(log_messages(spark, data_dir))

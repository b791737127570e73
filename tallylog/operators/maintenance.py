"""Table maintenance jobs: backfill, repair, compaction, retention and incremental merges.

Each job is atomic and idempotent, and only modifies the affected partitions. The audit columns
named below are populated if the table has them.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_error
from tallylog.functions.times import MINUTE, minute_bucket, period_start
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup, join_null_safe
from tallylog.operators.parsing import parse_requests
from tallylog.operators.ranking import latest_by_key
from tallylog.schema import ARRIVAL_ORDER, REQUEST_KEY
from tallylog.scratch import materialize, release
from tallylog.sources.tables import NULL_PARTITION, Batch, FileTable, partition_by_date

_SUMMARY_SCHEMA = (
    "time_minute timestamp_ntz, method string, requests bigint, errors bigint, "
    "latency_sum bigint, latency_count bigint, max_latency int, loads bigint"
)


def backfill_missing_requests(table: FileTable, messages: DataFrame) -> None:
    """Insert requests that are missing from the table, using the latest message for each.

    Audit column: ``inserted``.
    """
    requests = materialize(
        latest_by_key(parse_requests(messages), REQUEST_KEY, ARRIVAL_ORDER)
    )
    existing_keys = (
        _read_candidate_rows(table, requests).select(*REQUEST_KEY).distinct()
    )
    missing = join_null_safe(requests, existing_keys, REQUEST_KEY, "left_anti")
    table.append(table.balance(missing.withColumn("inserted", F.lit(True))))
    release(requests)


def restore_lost_referers(table: FileTable, messages: DataFrame) -> None:
    """Fill in null referers from each request's latest message with a non-null referer.

    Audit column: ``restored``.
    """
    is_missing = F.col("referer").isNull()
    requests = filter_not_null(parse_requests(messages), "referer")
    latest = latest_by_key(requests, REQUEST_KEY, ARRIVAL_ORDER)
    referers = materialize(latest.select(*REQUEST_KEY, F.col("referer").alias("found")))

    def fill_referers(df: DataFrame) -> DataFrame:
        filled = join_lookup(
            df.filter(is_missing), referers, REQUEST_KEY, "left"
        ).withColumns(
            {"referer": F.col("found"), "restored": F.col("found").isNotNull()}
        )
        return df.filter(~is_missing).unionByName(filled.select(*df.columns))

    restorable = join_lookup(
        _read_candidate_rows(table, referers).filter(is_missing),
        referers,
        REQUEST_KEY,
        "left_semi",
    )
    table.rewrite(table.partitions_of(restorable), fill_referers)
    release(referers)


def repair_time_buckets(table: FileTable) -> None:
    """Move rows stored in the wrong minute bucket to the bucket for their UTC time.

    Audit columns: ``old_bucket`` and ``repaired``.
    """
    expected_bucket = minute_bucket(F.col("time"))
    has_wrong_bucket = ~F.col("time_bucket").eqNullSafe(expected_bucket)

    def repair(df: DataFrame) -> DataFrame:
        audit_values = {"old_bucket": F.col("time_bucket"), "repaired": F.lit(True)}
        audit_updates = {
            name: F.when(has_wrong_bucket, value).otherwise(F.col(name))
            for name, value in audit_values.items()
            if name in df.columns
        }
        return df.withColumns({**audit_updates, "time_bucket": expected_bucket})

    table.rewrite(table.partitions_of(table.read().filter(has_wrong_bucket)), repair)


def compact(table: FileTable) -> None:
    """Compact the small files in partitions that have received multiple writes."""
    fragmented = [
        partition for partition, folders in table.folders().items() if len(folders) > 1
    ]
    table.rewrite(fragmented, lambda df: df)


def expire_and_compact(lake: FileTable, cutoff_date: date) -> DataFrame:
    """Drop date partitions before ``cutoff_date``, then deduplicate and compact the rest.

    Partitions with no new rows since their last compaction are not compacted again. Returns each
    date's row counts before and after, and its remaining ``bytes`` total and data file count.
    """
    before = materialize(
        lake.read().groupBy("log_date").agg(F.count("*").alias("rows_before"))
    )
    folders = lake.folders()
    batch_id = Batch("compaction", time.time_ns())
    expired = {
        day
        for day in folders.keys() - {NULL_PARTITION}
        if day < cutoff_date.isoformat()
    }
    compacted = {
        day
        for day in folders
        if all(batch_id.mark in folder for folder in folders[day])
    }
    non_empty = {str(row.log_date) for row in before.select("log_date").collect()}
    lake.rewrite(expired & non_empty, lambda df: df.limit(0))
    lake.rewrite(
        folders.keys() - expired - compacted, lambda df: df.distinct(), batch_id
    )

    after = (
        lake.read()
        .withColumn("file", F.input_file_name())
        .groupBy("log_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("bytes").alias("bytes_after"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return join_null_safe(before, after, ["log_date"], "left").select(
        "log_date",
        (F.col("log_date") < cutoff_date).eqNullSafe(True).alias("expired"),
        "rows_before",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("rows_after", "bytes_after", "files_after")
        ],
    )


def minute_summary_table(spark: SparkSession, path: str) -> FileTable:
    """Return the table that `merge_load` maintains: mergeable aggregates per minute and method."""
    return FileTable(spark, path, _SUMMARY_SCHEMA, partition_by_date("time_minute"))


def merge_load(summary: FileTable, messages: DataFrame, load_name: str) -> None:
    """Merge a batch of messages into the summary, unless ``load_name`` was already merged."""
    batch_id = Batch(f"load {load_name}", 0)
    if summary.holds(batch_id):
        return
    batch_totals = materialize(
        filter_not_null(parse_requests(messages), "method")
        .groupBy(period_start(MINUTE).alias("time_minute"), "method")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            F.sum("latency").alias("latency_sum"),
            F.count("latency").alias("latency_count"),
            F.max("latency").alias("max_latency"),
            F.lit(1).cast("bigint").alias("loads"),
        )
    )

    def merge_totals(existing: DataFrame) -> DataFrame:
        sum_cols = ["requests", "errors", "latency_sum", "latency_count", "loads"]
        return (
            batch_totals.unionByName(existing.select(*batch_totals.columns))
            .groupBy("time_minute", "method")
            .agg(
                F.max("max_latency").alias("max_latency"),
                *[F.sum(c).alias(c) for c in sum_cols],
            )
        )

    summary.rewrite(summary.partitions_of(batch_totals), merge_totals, batch_id)
    release(batch_totals)


def read_minute_summary(summary: FileTable) -> DataFrame:
    """Read the summary, deriving mean latency from the stored sum and count."""
    avg_latency = F.try_divide("latency_sum", "latency_count").alias("avg_latency")
    return summary.read().select(
        "time_minute",
        "method",
        "requests",
        "errors",
        avg_latency,
        "max_latency",
        "loads",
    )


def _read_candidate_rows(table: FileTable, requests: DataFrame) -> DataFrame:
    """Read the partitions that could contain these requests.

    Partition pruning is only safe for a lake: a serving table may store a request in the wrong
    bucket.
    """
    is_date_partitioned = table.layout is not None and table.layout.column == "log_date"
    return table.read(table.partitions_of(requests) if is_date_partitioned else None)

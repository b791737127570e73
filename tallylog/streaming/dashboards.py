"""Materialized dashboard panels refreshed by streaming jobs."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import current_bucket, time_literal
from tallylog.operators.filters import filter_since, filter_not_null
from tallylog.operators.panels import most_frequent_first_order
from tallylog.operators.parsing import parse_requests
from tallylog.operators.ranking import latest_by_key
from tallylog.operators.reports import (
    HISTORY_PANELS,
    HISTORY_TOP_URLS,
    LIVE_PANELS,
    TOTALS_KEYS,
    TOTALS_SCHEMA,
    Report,
    history_from_totals,
    panel_totals,
)
from tallylog.scratch import materialize, scratch_scope
from tallylog.session import run_concurrently
from tallylog.sources.stores import read_live_report
from tallylog.sources.tables import (
    NULL_PARTITION,
    Batch,
    FileTable,
    Table,
    partition_by_date,
)
from tallylog.streaming.ingest import parse_for_storage, store_batch
from tallylog.streaming.runner import (
    DEFAULT_TRIGGER,
    start_foreach_batch,
    with_cached_rows,
    with_heartbeat,
)

Clock = Callable[[], datetime]

# Per-minute history panels, which grow over time.
_MINUTE_PANELS = ["latency_per_minute", "requests_per_minute"]


def live_panel_tables(spark: SparkSession, folder: str) -> dict[str, FileTable]:
    """Return one table per live panel, with a ``bucket`` column for detecting stale data."""
    return {
        name: FileTable(spark, f"{folder}/{name}", f"bucket string, {schema}")
        for name, schema in LIVE_PANELS.items()
    }


def history_panel_tables(spark: SparkSession, folder: str) -> dict[str, FileTable]:
    """Return one table per history panel. Per-minute panels are partitioned by date."""
    layouts = dict.fromkeys(_MINUTE_PANELS, partition_by_date("time_minute"))
    return {
        name: FileTable(spark, f"{folder}/{name}", schema, layouts.get(name))
        for name, schema in HISTORY_PANELS.items()
    }


def replace_panels(tables: Mapping[str, FileTable], report: Report) -> None:
    """Overwrite each panel table with the matching DataFrame from ``report``."""
    spark = next(iter(tables.values())).spark
    run_concurrently(
        spark, [partial(table.replace, report[name]) for name, table in tables.items()]
    )


def read_panels(tables: Mapping[str, FileTable]) -> Report:
    return {name: table.read().drop("log_date") for name, table in tables.items()}


def refresh_live_panels(
    table: Table, panels: Mapping[str, FileTable], as_of: datetime | None = None
) -> None:
    """Recompute the live panels from all rows in ``table`` for the minute containing ``as_of``."""
    report_time = as_of or datetime.now(UTC)
    bucket = current_bucket(report_time)
    with scratch_scope():
        report = read_live_report(table, report_time)
        with_bucket = {
            name: df.withColumn("bucket", F.lit(bucket)) for name, df in report.items()
        }
        replace_panels(panels, with_bucket)


def live_refresh(
    messages: DataFrame,
    table: Table,
    panel_folder: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    quarantine: Table,
    as_of: datetime | None = None,
    clock: Clock = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Ingest each micro-batch, then refresh the `live_panel_tables`.

    This runs on every trigger, even without messages, so an outage appears as an empty minute.
    The panels show the current minute according to ``clock``, unless ``as_of`` pins the time.
    """
    panels = live_panel_tables(messages.sparkSession, panel_folder)

    @with_cached_rows
    def store_and_refresh(parsed: DataFrame, batch_id: Batch) -> None:
        store_batch(parsed, batch_id, [table], quarantine)
        refresh_live_panels(table, panels, as_of or clock())

    parsed = parse_for_storage(with_heartbeat(messages))
    return start_foreach_batch(parsed, store_and_refresh, checkpoint, trigger)


def track_history_panels(
    messages: DataFrame,
    panel_folder: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    since: datetime | None = None,
) -> StreamingQuery:
    """Update the `history_panel_tables` from running totals, without rereading messages.

    Per-URL counts are kept in Spark's state store, and only the top URLs are written out. Counts
    only increase, so the new top URLs are always among the previous top URLs and those in this
    batch. Per-minute metrics are rewritten from the earliest date the batch affects.
    """
    spark = messages.sparkSession
    panels = history_panel_tables(spark, panel_folder)
    totals = FileTable(
        spark, f"{panel_folder}/totals", TOTALS_SCHEMA, partition_by_date("time_minute")
    )
    is_url_total = F.col("counted_by") == "url"

    @with_cached_rows
    def refresh_panels(updates_df: DataFrame, _: Batch) -> None:
        def merge_totals(existing_df: DataFrame) -> DataFrame:
            combined_df = updates_df.unionByName(existing_df.drop("log_date"))
            latest_df = latest_by_key(combined_df, TOTALS_KEYS, ["count"])
            ranked_urls = filter_not_null(
                latest_df.filter(is_url_total), "url"
            ).orderBy(*most_frequent_first_order("url"))
            return latest_df.filter(~is_url_total).unionByName(
                ranked_urls.limit(HISTORY_TOP_URLS)
            )

        if partitions := totals.partitions_of(updates_df):
            totals.rewrite(partitions, merge_totals)
            # Gap-fill empty minutes starting from the latency panel's last populated date.
            latency_table = panels["latency_per_minute"]
            populated_days = (
                day
                for day in reversed(latency_table.partitions())
                if latency_table.folders([day])
            )
            _refresh_history(
                panels, totals, min(partitions[0], next(populated_days, partitions[0]))
            )

    requests = parse_requests(messages)
    filtered_df = filter_since(requests, since) if since else requests
    return start_foreach_batch(
        panel_totals(filtered_df), refresh_panels, checkpoint, trigger, "update"
    )


def _refresh_history(
    panels: Mapping[str, FileTable], totals: FileTable, first_day: str
) -> None:
    """Rewrite per-minute panels from ``first_day`` onward, and all other panels in full."""
    spark = totals.spark
    days = set(totals.partitions()) - {NULL_PARTITION}
    prior_days = {day for day in days if day < first_day}
    totals_df = totals.read([NULL_PARTITION, *days - prior_days]).drop("log_date")
    if prior_days:
        # Earlier days contribute only per-method counts and a row to start the series at midnight.
        by_method = totals.read(prior_days).groupBy("counted_by", "method")
        by_method = by_method.agg(F.sum("count").alias("count"))
        start = time_literal(datetime.fromisoformat(first_day)).alias("time_minute")
        midnight_df = spark.range(1).select(F.lit("minute").alias("counted_by"), start)
        totals_df = materialize(
            totals_df.unionByName(by_method, True).unionByName(midnight_df, True)
        )
    report = history_from_totals(totals_df)

    def write_panel(name: str) -> None:
        table = panels[name]
        df = report[name]
        replaced_days = None
        if name in _MINUTE_PANELS:
            unchanged_days = [day for day in table.partitions() if day < first_day]
            offset = (
                table.read(unchanged_days[-1:])
                .agg(F.zeroifnull(F.max("position")))
                .scalar()
            )
            df = df.withColumn("position", F.col("position") + offset)
            replaced_days = {first_day, *table.partitions()} - set(unchanged_days)
        table.replace(df, replaced_days)

    run_concurrently(spark, [partial(write_panel, name) for name in panels])

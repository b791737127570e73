"""CLI commands for batch jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylog.cli import arguments as shared
from tallylog.cli.arguments import (
    argument,
    open_serving_table,
    open_topic,
    required_argument,
)
from tallylog.operators import erasure, maintenance
from tallylog.operators.reports import Report
from tallylog.plans import (
    clients,
    dashboards,
    health,
    ingestion,
    monitoring,
    predictions,
    records,
    traffic,
    upkeep,
)
from tallylog.sources import archive, exports, stores
from tallylog.streaming import ingest

PLANS = {
    name: function
    for module in (
        ingestion,
        records,
        dashboards,
        upkeep,
        health,
        traffic,
        clients,
        monitoring,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def live(spark: SparkSession, args: Namespace) -> None:
    """Compute the six live panels from the serving table."""
    _write_or_show_report(
        stores.read_live_report(open_serving_table(spark, args), args.as_of),
        args.output,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Compute the five history panels from the lake or a directory of CSV exports."""
    read_history = stores.history_of_lake if args.lake else exports.history_of_exports
    _write_or_show_report(
        read_history(spark, args.lake or args.exports, args.since), args.output
    )


def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Parse raw archived messages in a date range into typed records."""
    _write_or_show(
        archive.reprocess_archive(spark, args.archive, args.start, args.end),
        args.output,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay the serving table's requests into a topic."""
    ingest.publish(open_serving_table(spark, args).read(), open_topic(spark, args))


def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV files into the serving table."""
    quarantine = exports.line_quarantine_table(spark, args.quarantine)
    fields_df = exports.read_csv_fields(spark, args.exports)
    exports.import_lines(
        fields_df, open_serving_table(spark, args), quarantine, args.name
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the serving table as CSV files, overwriting the previous export."""
    exports.export_csv(open_serving_table(spark, args).read(), args.exports)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the lake with missing requests from the raw archive."""
    messages = archive.read_archive(spark, args.archive, args.start, args.end)
    maintenance.backfill_missing_requests(stores.lake_table(spark, args.lake), messages)


def restore_referers(spark: SparkSession, args: Namespace) -> None:
    """Restore the lake's missing referers from the raw archive."""
    messages = archive.read_archive(spark, args.archive, args.start, args.end)
    maintenance.restore_lost_referers(stores.lake_table(spark, args.lake), messages)


def repair_buckets(spark: SparkSession, args: Namespace) -> None:
    """Move the rows of a Parquet serving table to their correct UTC minute buckets."""
    maintenance.repair_time_buckets(stores.open_serving_table(spark, args.table))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a Parquet serving table and print the unused directories."""
    table = stores.open_serving_table(spark, args.table)
    maintenance.compact(table)
    print(*table.unused_folders(), sep="\n")


def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop expired lake partitions, compact the rest, and print the unused directories."""
    lake = stores.lake_table(spark, args.lake)
    _write_or_show(maintenance.expire_and_compact(lake, args.keep_from), args.output)
    print(*lake.unused_folders(), sep="\n")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase clients from the lake or serving table and the archive; print directories to delete."""
    open_table = stores.lake_table if args.lake else stores.open_serving_table
    table = open_table(spark, args.lake or args.table)
    raw_archive = archive.archive_table(spark, args.archive)
    hosts = spark.read.text(args.hosts).toDF("host").filter("host <> ''")
    erasure.erase_clients(table, raw_archive, hosts)
    print(*table.unused_folders(), *raw_archive.unused_folders(), sep="\n")


def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined messages missing only a timestamp to the serving table, using arrival time."""
    quarantine = ingest.quarantine_table(spark, args.quarantine)
    ingest.replay_quarantine(quarantine, open_serving_table(spark, args))


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a dataset directory."""
    _write_or_show(PLANS[args.plan](spark, args.dataset), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _write_or_show_report(report: Report, output_path: str | None) -> None:
    for name, df in report.items():
        print(name)
        _write_or_show(df.orderBy("position"), output_path and f"{output_path}/{name}")


def _history_source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lake", help="the typed lake")
    source_group.add_argument("--exports", help="the folder of CSV files")


def _request_store(parser: ArgumentParser) -> None:
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--lake", help="the typed lake")
    store_group.add_argument("--table", help="the serving table's path")


_ARCHIVE_ARG = required_argument("--archive", "the raw archive")
_HOSTS_ARG = required_argument(
    "--hosts", "a text file with one client address on each line"
)
_OUTPUT_ARG = argument(
    "--output", "a new folder for the result as Parquet; else its top is printed"
)
_EXPORTS_ARG = required_argument("--exports", "the folder of CSV files")
_NAME_ARG = argument(
    "--name", "names this import, so that running it again stores nothing twice"
)
_PARQUET_TABLE_ARGS = [required_argument("--table", "the serving table's path")]
_KEEP_FROM_ARG = required_argument(
    "--keep-from", "the oldest date to keep", type=date.fromisoformat
)
_PLAN_ARG = argument(
    "plan", f"one of {', '.join(PLANS)}", choices=list(PLANS), metavar="plan"
)

COMMANDS = {
    live: [*shared.SERVING_TABLE_ARGS, shared.AS_OF_ARG, _OUTPUT_ARG],
    history: [_history_source, shared.SINCE_ARG, _OUTPUT_ARG],
    reprocess: [*shared.ARCHIVE_RANGE_ARGS, _OUTPUT_ARG],
    publish: [*shared.SERVING_TABLE_ARGS, *shared.TOPIC_ARGS],
    import_csv: [
        _EXPORTS_ARG,
        *shared.SERVING_TABLE_ARGS,
        shared.QUARANTINE_ARG,
        _NAME_ARG,
    ],
    export_csv: [*shared.SERVING_TABLE_ARGS, _EXPORTS_ARG],
    backfill: [shared.LAKE_ARG, *shared.ARCHIVE_RANGE_ARGS],
    restore_referers: [shared.LAKE_ARG, *shared.ARCHIVE_RANGE_ARGS],
    repair_buckets: _PARQUET_TABLE_ARGS,
    compact: _PARQUET_TABLE_ARGS,
    expire: [shared.LAKE_ARG, _KEEP_FROM_ARG, _OUTPUT_ARG],
    erase: [_request_store, _ARCHIVE_ARG, _HOSTS_ARG],
    replay_quarantine: [*shared.SERVING_TABLE_ARGS, shared.QUARANTINE_ARG],
    run: [_PLAN_ARG, argument("dataset", "the folder of Parquet tables"), _OUTPUT_ARG],
}

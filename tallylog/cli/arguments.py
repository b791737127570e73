"""Shared CLI arguments and helpers that open the topics and tables they refer to."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylog.sources import stores
from tallylog.sources.tables import GRAINS, Table
from tallylog.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from tallylog.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER

Argument = Callable[[ArgumentParser], object]

_CASSANDRA_PREFIX = "cassandra:"


def argument(name: str, description: str, **kwargs: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def required_argument(name: str, description: str, **kwargs: object) -> Argument:
    return argument(name, description, required=True, **kwargs)


def options(name: str, description: str) -> Argument:
    def key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return argument(
        name, description, type=key_value, action="append", default=[], metavar="K=V"
    )


def _add_broker_arguments(parser: ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument("--brokers", help="Kafka bootstrap servers")
    broker_group.add_argument(
        "--topic-folder", help="a folder that stands in for the broker"
    )


TOPIC_ARGS = [
    _add_broker_arguments,
    argument("--topic", "the topic's name", default=DEFAULT_TOPIC),
    options("--topic-option", "an option for the Kafka connector or the file source"),
]
STREAM_ARGS = [
    *TOPIC_ARGS,
    required_argument("--checkpoint", "this job's own checkpoint folder"),
    argument(
        "--trigger", f"the batch interval, or {AVAILABLE_NOW}", default=DEFAULT_TRIGGER
    ),
    argument(
        "--starting",
        "a new job's start",
        choices=["latest", "earliest"],
        default="latest",
    ),
]
GRAIN_ARG = argument(
    "--grain", "a new table's folders", choices=list(GRAINS), default="minute"
)
SERVING_TABLE_ARGS = [
    required_argument(
        "--table", f"the serving table: a path, or {_CASSANDRA_PREFIX}KEYSPACE.TABLE"
    ),
    GRAIN_ARG,
    options(
        "--table-option", "an option for the Cassandra connector or the Parquet writer"
    ),
]
ARCHIVE_RANGE_ARGS = [
    required_argument("--archive", "the raw archive"),
    required_argument("--start", "the first arrival date", type=date.fromisoformat),
    required_argument("--end", "the last arrival date", type=date.fromisoformat),
]
LAKE_ARG = required_argument("--lake", "the typed lake")
QUARANTINE_ARG = required_argument(
    "--quarantine", "the table for input that can't be stored"
)
AS_OF_ARG = argument(
    "--as-of", "show this moment's minute, not now", type=datetime.fromisoformat
)
SINCE_ARG = argument(
    "--since", "leave out earlier requests", type=datetime.fromisoformat
)


def open_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic, dict(args.topic_option))
    return FolderTopic(spark, args.topic_folder, args.topic, dict(args.topic_option))


def subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args).subscribe(args.checkpoint, args.starting)


def open_serving_table(spark: SparkSession, args: Namespace) -> Table:
    if args.table.startswith(_CASSANDRA_PREFIX):
        keyspace, table = args.table.removeprefix(_CASSANDRA_PREFIX).split(".")
        return stores.cassandra_table(spark, keyspace, table, dict(args.table_option))
    return stores.open_serving_table(
        spark, args.table, args.grain, dict(args.table_option)
    )

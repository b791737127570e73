"""The log topic, backed by Kafka or by a folder that emulates a broker.

Both return messages in `MESSAGE_SCHEMA`, so jobs are independent of the backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.files import Files
from tallylog.functions.times import from_instant
from tallylog.operators.ranking import index_in_partition
from tallylog.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA

DEFAULT_TOPIC = "logs"

# Payloads are expensive to parse, and small row groups let Spark split a file across tasks.
_ROW_GROUP_BYTES = 2 * 2**20


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(self, checkpoint: str, starting: str = "latest") -> DataFrame:
        """Return a stream of messages for the job that uses ``checkpoint``.

        ``latest`` skips the backlog and ``earliest`` reads it. This only applies to the job's
        first run; later runs resume from the checkpoint.
        """

    def send(self, payloads: DataFrame) -> None:
        """Publish the ``value`` of each row as one unkeyed message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka `Topic`. Passes ``options`` to Spark's Kafka connector, whose JAR must be loaded."""

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return _kafka_records_to_messages(
            self.spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def subscribe(self, checkpoint: str, starting: str = "latest") -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=starting)
        return _kafka_records_to_messages(
            self.spark.readStream.load(format="kafka", **options)
        )

    def send(self, payloads: DataFrame) -> None:
        writer = payloads.select(F.col("value").cast("binary")).write
        writer.save(format="kafka", mode="append", **self._options(topic=self.name))

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_instant(F.col("timestamp")).alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A `Topic` stored as Parquet in ``<folder>/<name>``. Passes ``options`` to the file source."""

    spark: SparkSession
    folder: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.name}"

    def __post_init__(self) -> None:
        Files(self.spark, self.path).make_folder(self.path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )

    def subscribe(self, checkpoint: str, starting: str = "latest") -> DataFrame:
        if starting not in ("latest", "earliest"):
            raise ValueError(f"starting must be latest or earliest, not {starting!r}")
        fs = Files(self.spark, checkpoint)
        backlog_path = f"{checkpoint}/backlog.json"
        if not fs.exists(backlog_path):
            backlog = (
                Files(self.spark, self.path).names(self.path)
                if starting == "latest"
                else []
            )
            fs.publish_text(backlog_path, json.dumps(backlog))

        # By default, Spark ignores files more than a week older than the newest it has seen.
        options = {"maxFileAge": "36500d", **self.options}
        stream = (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )
        if backlog := json.loads(fs.read_text(backlog_path)):
            # Filters on file metadata prune whole files, so the backlog is never opened.
            name = F.url_decode(
                F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
            )
            stream = stream.filter(~name.isin(backlog))
        return stream

    def send(self, payloads: DataFrame) -> None:
        """Append each Spark partition's payloads to the topic partition with the same ID."""
        indexed_df = payloads.select(
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            index_in_partition().alias("index"),
            from_instant(F.current_timestamp()).alias("arrived_at"),
            F.col("value").cast("binary"),
        )
        # Safe to broadcast: one row per topic partition, at most one per task of the largest send.
        end_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        joined_df = indexed_df.join(F.broadcast(end_offsets), "msg_partition", "left")
        self.deliver(
            joined_df.withColumn("msg_offset", F.zeroifnull("end") + F.col("index"))
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        writer = messages.select(*MESSAGE_COLUMNS).write.mode("append")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self.path)

"""Builders for synthetic requests and messages."""

import json
from collections import namedtuple
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_SCHEMA
from tallylog.sources.topics import FolderTopic
from tallylog.streaming.runner import AVAILABLE_NOW

START_TIME = datetime(2025, 1, 23, 21, 0)

Request = namedtuple("Request", LOG_COLUMNS)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_request(seconds: float | None = 0, **overrides) -> Request:
    """Build a default request `seconds` after `START_TIME`, applying any field overrides."""
    time = None if seconds is None else timestamp_at(seconds)
    bucket = time and time.strftime("%Y-%m-%d-%H-%M")
    default_request = Request(
        "10.0.0.1", time, bucket, "GET", "/", "200", 100, "-", "Agent/1.0", 10
    )
    return default_request._replace(**overrides)


def serialize_request(request: Request) -> bytes:
    """Serialize a request to the JSON payload a producer would send."""
    record = {
        "host": request.host,
        "time": request.time and f"{request.time.isoformat()}+00:00",
        "method": request.method,
        "url": request.url,
        "response": request.response,
        "bytes": None if request.bytes is None else str(request.bytes),
        "referrer": request.referer,
        "useragent": request.useragent,
        "latency": request.latency,
    }
    return json.dumps(record).encode()


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_logs_df(spark, requests) -> DataFrame:
    return create_df(spark, requests, LOG_SCHEMA)


def create_messages_df(spark, values, offsets=None) -> DataFrame:
    """Create a DataFrame of messages arriving one second apart from requests or raw payloads."""
    rows = [
        (
            offset % 3,
            offset,
            timestamp_at(offset),
            serialize_request(value) if isinstance(value, Request) else value,
        )
        for value, offset in zip(values, offsets or count())
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


class StreamHarness:
    """Provides a topic and a checkpoint for running a streaming job one batch at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.topic = FolderTopic(spark, str(folder / "topics"))
        self.checkpoint = str(folder / "checkpoint")
        self._folder = folder
        self._offsets = count()

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def send(self, values) -> None:
        self.topic.deliver(
            create_messages_df(self.spark, values, self._offsets).coalesce(2)
        )

    def run(self, job, values=(), starting="earliest"):
        """Publish the values, then run the job until it has processed all available messages."""
        if values:
            self.send(values)
        messages = self.topic.subscribe(self.checkpoint, starting)
        query = job(messages, checkpoint=self.checkpoint, trigger=AVAILABLE_NOW)
        query.awaitTermination()
        return query

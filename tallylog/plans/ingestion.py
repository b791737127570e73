"""Plans that move requests between the topic, the serving table, the lakes and CSV exports.

Streaming plans replay ``log_messages`` through a topic, stopping and restarting mid-stream.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import current_bucket, utc_date
from tallylog.functions.wire import (
    TEXT_KEYS,
    decode_payload,
    parse_record,
    unquoted_int,
)
from tallylog.operators.csv_lines import extract_export_fields
from tallylog.plans import defaults
from tallylog.schema import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    column_names,
)
from tallylog.scratch import scratch_path
from tallylog.sources import archive, exports, stores
from tallylog.sources.dataset import (
    TABLE_SCHEMAS,
    access_logs,
    export_lines,
    log_messages,
    repartition_small_scan,
)
from tallylog.sources.tables import FileTable
from tallylog.sources.topics import FolderTopic
from tallylog.streaming import ingest
from tallylog.streaming.replay import Replay


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the serving table, with one typed row per accepted message."""
    table, _ = _ingest_recording(spark, data_dir)
    return table.read().select(*LOG_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the quarantined messages with their rejection reasons."""
    _, quarantine = _ingest_recording(spark, data_dir)
    return quarantine.read().drop("log_date", "recovery")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined messages that lack a valid timestamp and return every message's state."""
    schema = f"{MESSAGE_ID_SCHEMA}, reason string, {LOG_SCHEMA}"
    table, quarantine = _ingest_recording(spark, data_dir, schema=schema)
    ingest.replay_quarantine(quarantine, table)
    state = F.when(F.col("reason").isNull(), "ingested").otherwise("recovered")
    still_quarantined = quarantine.read().withColumn("state", F.lit("quarantined"))
    combined = (
        table.read()
        .withColumn("state", state)
        .unionByName(still_quarantined, allowMissingColumns=True)
    )
    return combined.select(*MESSAGE_ID, "state", "reason", *LOG_COLUMNS)


def ingest_resume_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = defaults.FIRST_START,
    stop: datetime = defaults.RESTART,
) -> DataFrame:
    """Ingest from the latest offsets, stop, then resume from the checkpoint.

    Return the stored rows with their message ID and run number.
    """
    replay = Replay(log_messages(spark, data_dir))
    schema = f"{MESSAGE_ID_SCHEMA}, run int, {LOG_SCHEMA}"
    table = stores.serving_table(
        spark, replay.path("table"), defaults.BULK_GRAIN, schema
    )
    quarantine = ingest.quarantine_table(spark, replay.path("quarantine"))

    def start_query(
        run_number: int, messages: DataFrame, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        tagged_messages = messages.withColumn("run", F.lit(run_number))
        return ingest.ingest(
            tagged_messages, table, checkpoint, trigger, quarantine=quarantine
        )

    replay.arrive(end=first_start)
    replay.subscribe("latest")
    replay.arrive(first_start, stop)
    replay.catch_up(partial(start_query, 1), "latest")
    replay.arrive(start=stop)
    replay.catch_up(partial(start_query, 2), "latest")
    replay.catch_up(partial(start_query, 3), "latest")
    return table.read().select(*column_names(schema))


def ingest_to_table_and_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one stream to a serving table and a lake, and return per-minute totals for each."""
    lake = stores.lake_table(spark, scratch_path(spark, "lake"))
    table, _ = _ingest_recording(spark, data_dir, lake)
    serving_logs = table.read().select(*LOG_COLUMNS, utc_date().alias("log_date"))
    combined = serving_logs.withColumn("target", F.lit("table")).unionByName(
        lake.read().withColumn("target", F.lit("lake"))
    )
    return combined.groupBy("target", "time_bucket", "log_date").agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum("bytes").alias("total_bytes"),
        F.sum("latency").alias("total_latency"),
    )


def serving_table_upsert(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("time_bucket", "time")
) -> DataFrame:
    """Upsert the topic into a keyed serving table and return the last row written for each key."""
    replay = Replay(log_messages(spark, data_dir))
    table = stores.keyed_serving_table(
        spark, replay.path("table"), keys, defaults.BULK_GRAIN
    )
    replay.run(partial(ingest.upsert_requests, table=table), [defaults.RESTART])
    return table.read().select(*LOG_COLUMNS)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with request deduplication and return the serving table."""
    replay = Replay(log_messages(spark, data_dir))
    table = stores.serving_table(spark, replay.path("table"), defaults.BULK_GRAIN)
    replay.run(partial(ingest.ingest_without_resends, table=table), [defaults.RESTART])
    return table.read().select(*LOG_COLUMNS)


def archive_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages to the raw archive, partitioned by arrival date, and read them back."""
    replay = Replay(log_messages(spark, data_dir))
    replay.run(
        partial(archive.archive_stream, path=replay.path("lake")), [defaults.RESTART]
    )
    return archive.read_archive(spark, replay.path("lake"))


def query_raw_lake(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.FIRST_DATE,
    end: date = defaults.LAST_DATE,
) -> DataFrame:
    """Reprocess a range of arrival dates from the raw archive into typed requests."""
    lake_path = scratch_path(spark, "raw-lake")
    archive.archive_batch(log_messages(spark, data_dir), lake_path)
    return archive.reprocess_archive(spark, lake_path, start, end)


def read_lake(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.FIRST_DATE,
    end: date = defaults.LAST_DATE,
) -> DataFrame:
    """Read a range of request dates from a typed lake using partition pruning."""
    lake = stores.lake_table(spark, scratch_path(spark, "lake"))
    lake.append_bulk(access_logs(spark, data_dir))
    return stores.read_dates(lake, start, end)


def read_table(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Read one minute bucket from an hourly partitioned serving table using partition pruning."""
    table = stores.serving_table(spark, scratch_path(spark, "table"), "hour")
    table.append(table.balance(access_logs(spark, data_dir)))
    return stores.read_bucket(table, current_bucket(as_of))


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored requests to a topic and read back each payload with its parsed fields."""
    topic = FolderTopic(spark, scratch_path(spark, "topics"))
    ingest.publish(repartition_small_scan(access_logs(spark, data_dir)), topic)
    payloads = topic.read().select(decode_payload(F.col("value")).alias("value"))
    return payloads.withColumn("record", parse_record(F.col("value"))).select(
        "value",
        *[f"record.{key}" for key in TEXT_KEYS if key != "referer"],
        unquoted_int(F.col("record.latency")).alias("latency"),
    )


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports and return typed requests with their export ID and line number."""
    schema = f"export_id bigint, line_no bigint, {LOG_SCHEMA}"
    table = stores.lake_table(spark, scratch_path(spark, "table"), schema)
    quarantine = FileTable(
        spark,
        scratch_path(spark, "quarantine"),
        f"{TABLE_SCHEMAS['export_lines']}, reason string",
    )
    exports.import_lines(
        extract_export_fields(repartition_small_scan(export_lines(spark, data_dir))),
        table,
        quarantine,
    )
    return table.read().drop("log_date")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the exports to a directory of CSV files and read them as typed requests."""
    export_dir = scratch_path(spark, "exports")
    exports.unpack_exports(export_lines(spark, data_dir), export_dir)
    return exports.read_csv(spark, export_dir)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored requests as CSV files and read them back."""
    export_dir = scratch_path(spark, "export")
    exports.export_csv(repartition_small_scan(access_logs(spark, data_dir)), export_dir)
    return exports.read_csv(spark, export_dir)


def _ingest_recording(
    spark: SparkSession,
    data_dir: str,
    lake: FileTable | None = None,
    schema: str = LOG_SCHEMA,
) -> tuple[FileTable, FileTable]:
    """Replay the topic through the ingestion job and return the serving and quarantine tables."""
    replay = Replay(log_messages(spark, data_dir))
    table = stores.serving_table(
        spark, replay.path("table"), defaults.BULK_GRAIN, schema
    )
    quarantine = ingest.quarantine_table(spark, replay.path("quarantine"))
    job = partial(ingest.ingest, table=table, lake=lake, quarantine=quarantine)
    replay.run(job, [defaults.RESTART])
    return table, quarantine

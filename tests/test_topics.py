from types import SimpleNamespace

from pyspark.sql import DataFrameWriter

from tallylog.operators.parsing import parse_requests
from tallylog.schema import LOG_COLUMNS, MESSAGE_ID
from tallylog.sources.topics import FolderTopic, KafkaTopic
from tallylog.streaming.ingest import publish
from tests.compare import assert_same_rows
from tests.rows import START_TIME, StreamHarness, create_logs_df, make_request


def test_published_requests_round_trip_with_unique_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    requests = [
        make_request(0),
        make_request(0),
        make_request(1.5, url="/é", latency=None),
    ]
    for _ in range(2):
        publish(create_logs_df(spark, requests).coalesce(1), topic)
    assert_same_rows(parse_requests(topic.read()).select(*LOG_COLUMNS), requests * 2)
    assert_same_rows(
        topic.read().select(*MESSAGE_ID), [(0, offset) for offset in range(6)]
    )


def test_publish_supports_streaming_dataframes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    target_topic = FolderTopic(spark, str(tmp_path), "copy")

    def republish(messages, **options):
        return publish(parse_requests(messages), target_topic, **options)

    harness.run(republish, [make_request(0)])
    harness.run(republish, [make_request(1)])
    assert_same_rows(
        parse_requests(target_topic.read()).select(*LOG_COLUMNS),
        [make_request(0), make_request(1)],
    )


def test_kafka_subscribe_passes_options_and_maps_records_to_messages(spark):
    # A mock record with the columns returned by Spark's Kafka source.
    kafka_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, TIMESTAMP '2025-01-23 21:00:00Z' AS timestamp, "
        "X'7B7D' AS value, 'logs' AS topic"
    )
    captured = {}
    reader = SimpleNamespace(
        load=lambda **options: captured.update(options) or kafka_df
    )
    topic = KafkaTopic(
        SimpleNamespace(readStream=reader), "b:9092", options={"minPartitions": "9"}
    )

    assert_same_rows(topic.subscribe("unused"), [(2, 7, START_TIME, b"{}")])
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "logs",
        "startingOffsets": "latest",
        "minPartitions": "9",
    }


def test_kafka_publish_writes_messages_without_keys(spark, monkeypatch):
    captured = {}

    def mock_save(writer, **options):
        captured.update(options, columns=writer._df.dtypes)

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    publish(
        create_logs_df(spark, [make_request()]), KafkaTopic(spark, "b:9092", "replays")
    )
    assert (captured["format"], captured["topic"]) == ("kafka", "replays")
    assert captured["columns"] == [("value", "binary")]

"""Tests for physical plan properties that affect job performance on a cluster."""

import pytest
from pyspark.sql import functions as F

from tallylog.operators import (
    errors,
    filters,
    joins,
    latency,
    panels,
    parsing,
    quality,
    traffic,
)
from tallylog.operators.joins import join_lookup, enable_skew_join
from tallylog.plans import defaults, ingestion
from tallylog.scratch import stored_bytes
from tallylog.sources import dataset, stores
from tests.compare import assert_same_rows


@pytest.fixture
def logs(spark, small_data):
    return dataset.access_logs(spark, small_data)


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_payload_is_parsed_once_despite_downstream_filters(spark, small_data):
    messages_df = spark.read.parquet(f"{small_data}/log_messages.parquet")
    requests_df = filters.filter_not_null(
        parsing.parse_requests(messages_df), "host", "latency"
    )
    plan = get_final_plan(
        filters.filter_errors(filters.filter_since(requests_df, defaults.CUTOFF))
    )
    (parsing_node,) = [line for line in plan.splitlines() if "from_json" in line]
    assert "Project" in parsing_node
    assert "Exchange" not in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(logs):
    plan = get_final_plan(
        panels.requests_per_minute(filters.filter_bucket(logs, "2025-01-23-21-00"))
    )
    assert "EqualTo(time_bucket,2025-01-23-21-00)" in plan
    assert (
        "ReadSchema: struct<time:timestamp_ntz,time_bucket:string,method:string>"
        in plan
    )


def test_raw_archive_is_pruned_by_date(spark, small_data):
    files = ingestion.query_raw_lake(spark, small_data).inputFiles()
    assert {file.split("log_date=")[1][:10] for file in files} == {
        "2025-01-23",
        "2025-01-24",
    }


def test_cutoff_prunes_lake_partitions(spark, logs, tmp_path):
    lake = stores.lake_table(spark, str(tmp_path))
    lake.append(logs)
    errors_df = filters.filter_errors_since(lake.read(), defaults.CUTOFF)
    assert (
        ">= 2025-01-23"
        in get_final_plan(errors_df).split("PartitionFilters: [")[1].split("]")[0]
    )
    assert_same_rows(
        errors_df, filters.filter_errors_since(logs, defaults.CUTOFF).collect()
    )


@pytest.mark.parametrize("panel", [panels.top_urls, panels.recent_logs])
def test_top_n_panels_avoid_global_sort(logs, panel):
    plan = get_final_plan(panel(logs))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "report", [traffic.top_urls_per_minute, latency.slowest_requests_per_route]
)
def test_top_n_per_group_applies_limit_before_shuffle(logs, report):
    plan_lines = get_final_plan(report(logs)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize(
    "report",
    [
        panels.latency_per_minute,
        latency.endpoint_scorecard,
        latency.latency_anomalies,
        latency.smoothed_latency_trend,
        errors.error_bursts,
        errors.traffic_gaps,
        traffic.daily_url_movers,
        traffic.top_urls_per_minute,
        quality.daily_quality_report,
    ],
)
def test_reports_scan_requests_once(logs, report):
    assert get_final_plan(report(logs)).count("FileScan") == 1


def test_enable_skew_join_lets_aqe_split_hot_key_in_join_with_aggregate(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 90_000, numPartitions=8).select(key.alias("key"), F.rand(0))
    assert "skew=true" in get_final_plan(
        df.join(enable_skew_join(df.groupBy("key").count()), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_below_threshold_and_salted_above(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    hot_null_key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000).alias("key")
    df = spark.range(0, 30_000, numPartitions=16).select(hot_null_key)
    lookup_df = df.filter(~(F.col("key") % 2).eqNullSafe(1)).groupBy("key").count()
    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    salted_df = join_lookup(df, lookup_df, ["key"], how)

    assert "Broadcast" in get_final_plan(
        broadcast_df
    ) and "Broadcast" not in get_final_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df.collect())
    max_partition_rows = (
        salted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 30_000 / 9


@pytest.mark.parametrize(
    ("rows", "key"), [(600_000, "1"), (2_000, "array(repeat('x', 20000))")]
)
def test_large_lookup_is_not_broadcast_despite_small_compressed_size(
    spark, configure, rows, key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    lookup_df = joins.materialize_lookup(
        spark.range(rows).selectExpr("id DIV 100 AS id", f"{key} AS wide")
    )
    assert stored_bytes(lookup_df) < 2**20
    joined_df = join_lookup(spark.range(10**9), lookup_df, ["id"], "left")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()

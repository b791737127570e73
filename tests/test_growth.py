"""Scalability tests: larger inputs use more tasks of bounded size, and shuffle volume stays minimal."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tallylog.functions.times import from_micros, micros, time_literal
from tallylog.operators import (
    erasure,
    errors,
    joins,
    load,
    navigation,
    ordered,
    page_rank,
    sampling,
    skew,
)
from tallylog.plans import dashboards, ingestion, upkeep
from tallylog.schema import LOG_COLUMNS
from tallylog.sources import archive, stores
from tallylog.sources.tables import FileTable
from tests.compare import assert_same_rows
from tests.rows import (
    START_TIME,
    timestamp_at,
    create_df,
    create_logs_df,
    create_messages_df,
    serialize_request,
    make_request,
)

NUM_ROWS = 3000
ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(monkeypatch, many_chunks):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def make_synthetic_logs(spark, second=None, **columns):
    """Build synthetic requests in a single partition, one per second by default."""
    second = F.col("id") if second is None else second
    time = from_micros(micros(time_literal(START_TIME)) + second * 10**6)
    rows = spark.range(NUM_ROWS, numPartitions=1).crossJoin(
        F.broadcast(create_logs_df(spark, [make_request()]))
    )
    return rows.withColumns({"time": time, **columns}).select(*LOG_COLUMNS)


def fullest_task(rows):
    return max(
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    )


def get_max_shuffle_partitions(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return max(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan))
    )


@pytest.mark.parametrize("tied", [0, NUM_ROWS // 3])
def test_running_totals_use_bounded_partitions(spark, small_tasks, tied):
    logs = make_synthetic_logs(spark, second=F.greatest("id", F.lit(tied))).select(
        "time", "bytes"
    )
    total = ordered.cumulative_sum(F.col("bytes"))
    result_df = ordered.with_running_aggregates(
        logs, [], ["time"], [F.sum("bytes").alias("bytes")], total=total
    )
    assert fullest_task(result_df.filter(F.col("total") > 0)) <= 3 * ROWS_PER_TASK
    assert_same_rows(
        result_df.drop("bytes"),
        [(timestamp_at(n), 100 * (n + 1)) for n in range(tied, NUM_ROWS)],
    )


def test_peak_concurrency_scales_partitions_with_row_count(spark, small_tasks):
    peaks = load.peak_concurrency(make_synthetic_logs(spark))
    assert get_max_shuffle_partitions(peaks) >= 2 * NUM_ROWS / ROWS_PER_TASK
    assert_same_rows(
        peaks,
        [(timestamp_at(n), 60, 1, timestamp_at(n)) for n in range(0, NUM_ROWS, 60)],
    )


def test_host_rate_peaks_scales_partitions_with_row_count(spark, small_tasks):
    peaks = load.host_rate_peaks(make_synthetic_logs(spark))
    assert get_max_shuffle_partitions(peaks) >= 2 * NUM_ROWS / ROWS_PER_TASK
    assert_same_rows(
        peaks, [(make_request().host, NUM_ROWS, 60, timestamp_at(59), NUM_ROWS - 20)]
    )


def get_shuffle_columns(rows):
    """Return the input column names of each shuffle in the query plan."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(rows._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def count_shuffles_with_column(column, rows):
    return sum(column in columns for columns in get_shuffle_columns(rows))


def measure_shuffle_records(rows):
    """Run the query and return the number of shuffle records written by each stage."""
    sc = rows.sparkSession.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for job in jobs
        for stage_id in job.stageIds
    ]


def make_low_frequency_key(prefix):
    """Build a key column that changes every three requests, so there are no hot keys."""
    return F.concat(F.lit(prefix), F.expr("id DIV 3").cast("string"))


def test_host_rate_peaks_shuffles_low_frequency_hosts_once(spark, small_tasks):
    peaks = load.host_rate_peaks(
        make_synthetic_logs(spark, host=make_low_frequency_key("h")), limit=2
    )
    assert count_shuffles_with_column("host", peaks) == 1
    assert get_max_shuffle_partitions(peaks) >= 2 * NUM_ROWS / ROWS_PER_TASK
    assert_same_rows(
        peaks, [(f"h{n // 3}", 3, 3, timestamp_at(n), 1) for n in range(2, NUM_ROWS, 3)]
    )


def test_chunking_low_frequency_keys_uses_bounded_partitions(spark, small_tasks):
    logs = make_synthetic_logs(spark, host=make_low_frequency_key("h")).select(
        "host", "time"
    )
    assert (
        fullest_task(ordered.with_chunks(logs, ["host"]).distinct())
        <= 2 * ROWS_PER_TASK
    )


def test_request_is_shuffled_once_unless_window_crosses_chunk_boundary(
    spark, small_tasks
):
    peaks = load.host_rate_peaks(make_synthetic_logs(spark), limit=1, window=2 * 10**6)
    assert NUM_ROWS <= max(measure_shuffle_records(peaks)) < 1.2 * NUM_ROWS
    assert_same_rows(
        peaks, [(make_request().host, NUM_ROWS, 2, timestamp_at(1), NUM_ROWS - 1)]
    )


def spy_on_calls(monkeypatch, target, name, measure):
    """Patch the named function and return a list that records ``measure(*args)`` for each call."""
    original, measurements = getattr(target, name), []

    def spy(*args):
        measurements.append(measure(*args))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return measurements


def test_page_rank_iterations_shuffle_one_value_per_node(spark, monkeypatch):
    def get_iteration_shuffles(rows):
        if "pending" not in rows.columns:
            return None
        rows.collect()
        return {
            tuple(columns)
            for columns in get_shuffle_columns(rows)
            if "part" not in columns
        }

    shuffles = spy_on_calls(
        monkeypatch, page_rank, "materialize", get_iteration_shuffles
    )
    edges = [(n, (n + 1) % 4, 1) for n in range(4)]
    cycle_df = create_df(spark, edges, "source int, target int, weight int")
    scores = dict(page_rank.page_rank(cycle_df).collect())
    assert scores == pytest.approx(dict.fromkeys(range(4), 0.25))
    key_columns = ("id", "shard")
    message_columns = ("id", "shard", "visits")
    assert shuffles[-1] == {
        key_columns,
        message_columns,
        ("target_id", "target_shards", "sum"),
    }


def test_error_recovery_scales_partitions_with_row_count(spark, small_tasks):
    response = F.when(F.col("id").isin(0, NUM_ROWS - 1), "200").otherwise("500")
    result_df = errors.error_recovery(make_synthetic_logs(spark, response=response))
    assert get_max_shuffle_partitions(result_df) >= NUM_ROWS / ROWS_PER_TASK
    last = NUM_ROWS - 1
    expected = [
        (
            "/",
            timestamp_at(n),
            1,
            timestamp_at(0),
            timestamp_at(last),
            (last - n) * 10**6,
        )
        for n in range(1, last)
    ]
    assert_same_rows(result_df, expected)


def test_error_recovery_shuffles_low_frequency_urls_once(spark, small_tasks):
    response = F.when(F.col("id") % 3 == 1, "500").otherwise("200")
    result_df = errors.error_recovery(
        make_synthetic_logs(spark, url=make_low_frequency_key("/p"), response=response)
    )
    assert count_shuffles_with_column("url", result_df) == 1
    assert get_max_shuffle_partitions(result_df) >= NUM_ROWS / ROWS_PER_TASK
    expected = [
        (
            f"/p{n // 3}",
            timestamp_at(n),
            1,
            timestamp_at(n - 1),
            timestamp_at(n + 1),
            10**6,
        )
        for n in range(1, NUM_ROWS, 3)
    ]
    assert_same_rows(result_df, expected)


def test_many_hot_urls_are_split_into_few_chunks_each(spark, small_tasks):
    num_urls, recovery_start = 20, NUM_ROWS - 20
    url = F.concat(F.lit("/p"), (F.col("id") % num_urls).cast("string"))
    response = F.when(
        F.col("id").between(num_urls, recovery_start - 1), "500"
    ).otherwise("200")
    logs = make_synthetic_logs(spark, url=url, response=response)
    chunks = (
        ordered.with_chunks(logs, ["url"])
        .groupBy("url", ordered.CHUNK)
        .count()
        .collect()
    )
    assert 2 * num_urls <= len(chunks) <= 5 * num_urls
    assert max(chunk["count"] for chunk in chunks) <= ROWS_PER_TASK / 2
    expected = [
        (
            f"/p{n % num_urls}",
            timestamp_at(n),
            1,
            timestamp_at(n % num_urls),
            timestamp_at(recovered_at),
            (recovered_at - n) * 10**6,
        )
        for n in range(num_urls, recovery_start)
        for recovered_at in [recovery_start + n % num_urls]
    ]
    assert_same_rows(errors.error_recovery(logs), expected)


@pytest.mark.parametrize("copies", [0, NUM_ROWS // 3])
def test_stratified_sample_counts_duplicates_in_bounded_partitions(
    spark, monkeypatch, small_tasks, copies
):
    logs = make_synthetic_logs(spark, second=F.greatest("id", F.lit(copies)))
    partition_sizes = spy_on_calls(monkeypatch, sampling, "materialize", fullest_task)
    sample = sampling.stratified_sample(logs, 0.1).collect()
    assert len(sample) == NUM_ROWS / 10
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS)
    assert_same_rows(sampling.stratified_sample(logs, 0.1), sample)


def test_route_transitions_scales_partitions_with_row_count(spark, small_tasks):
    url = F.when(F.col("id") % 2 == 0, "/a").otherwise("/b")
    result_df = navigation.route_transitions(make_synthetic_logs(spark, url=url))
    assert get_max_shuffle_partitions(result_df) >= NUM_ROWS / ROWS_PER_TASK
    half = NUM_ROWS // 2
    assert_same_rows(
        result_df, [("/a", "/b", half, 1.0, 1.0), ("/b", "/a", half - 1, 1.0, 1.0)]
    )


def test_route_transitions_shuffles_low_frequency_hosts_once(spark, small_tasks):
    url = F.when(F.col("id") % 3 == 1, "/b").otherwise("/a")
    result_df = navigation.route_transitions(
        make_synthetic_logs(spark, host=make_low_frequency_key("h"), url=url)
    )
    # The plan reads the route pairs twice, so the single shuffle of the requests appears twice.
    assert count_shuffles_with_column("host", result_df) == 2
    assert get_max_shuffle_partitions(result_df) >= NUM_ROWS / ROWS_PER_TASK
    num_hosts = NUM_ROWS // 3
    assert_same_rows(
        result_df,
        [("/a", "/b", num_hosts, 1.0, 1.0), ("/b", "/a", num_hosts, 1.0, 1.0)],
    )


def get_min_shuffle_partitions_by(column, rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({column}#.*, (\d+)\), [A-Z]", plan
    )
    return min(map(int, partition_counts))


@pytest.mark.parametrize("copies", [0, NUM_ROWS // 3])
def test_high_cardinality_route_pairs_use_bounded_partitions(
    spark, configure, small_tasks, copies
):
    configure({"spark.sql.shuffle.partitions": "2"})
    second = F.greatest("id", F.lit(copies))
    url = F.when(second % 2 == 0, "/").otherwise(
        F.concat(F.lit("/p"), second.cast("string"))
    )
    result_df = navigation.route_transitions(
        make_synthetic_logs(spark, second=second, url=url)
    )
    assert fullest_task(result_df) <= 2 * ROWS_PER_TASK
    assert (
        get_min_shuffle_partitions_by("from_route", result_df)
        >= NUM_ROWS / ROWS_PER_TASK
    )
    pages = [f"/p{n}" for n in range(copies + 1, NUM_ROWS, 2)]
    outgoing = [("/", page, 1, 1 / len(pages), 1.0) for page in pages]
    assert_same_rows(
        result_df, outgoing + [(page, "/", 1, 1.0, 1.0) for page in pages[:-1]]
    )


def test_frequent_transition_is_aggregated_once_before_shuffle(spark, small_tasks):
    result_df = navigation.route_transitions(
        make_synthetic_logs(spark, host=make_low_frequency_key("h"))
    )
    num_tasks = NUM_ROWS // ROWS_PER_TASK
    assert sorted(filter(None, measure_shuffle_records(result_df))) == [
        1,
        1,
        num_tasks,
        NUM_ROWS,
    ]
    assert_same_rows(result_df, [("/", "/", 2 * NUM_ROWS // 3, 1.0, 1.0)])


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write a skewed dataset in which a third of the requests share one timestamp."""
    second = F.greatest("id", F.lit(NUM_ROWS // 3))
    logs = make_synthetic_logs(spark, second=second, bytes=F.col("id").cast("int"))
    logs.write.parquet(f"{tmp_path}/access_logs.parquet")
    messages = create_messages_df(
        spark, [make_request(NUM_ROWS - 1), make_request(NUM_ROWS)]
    )
    messages.write.parquet(f"{tmp_path}/log_messages.parquet")
    return str(tmp_path)


@pytest.fixture
def sorted_at_once(monkeypatch, small_tasks):
    """Record the row count of the largest partition in each table write."""
    return spy_on_calls(
        monkeypatch, FileTable, "_write", lambda _, rows, *__: fullest_task(rows)
    )


def test_backfill_writes_bounded_partitions(spark, data_dir, sorted_at_once):
    merged = upkeep.backfill_missing_requests(spark, data_dir)
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK
    assert_same_rows(merged.groupBy("inserted").count(), [(False, NUM_ROWS), (True, 1)])


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_erase_clients_with_large_host_list(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    table = stores.lake_table(spark, str(tmp_path / "table"))
    raw_archive = archive.archive_table(spark, str(tmp_path / "archive"))
    requests = [make_request(2 * n, host=f"10.0.0.{n % 41}") for n in range(9000)]
    table.append(create_logs_df(spark, requests).coalesce(1))
    raw_archive.append(create_messages_df(spark, requests[:100]).coalesce(2))
    hosts_to_erase = {f"10.0.0.{n}" for n in range(0, 41, 2)}

    writes = spy_on_calls(
        monkeypatch, FileTable, "_write", lambda _, rows, *__: get_shuffle_columns(rows)
    )
    erasure.erase_clients(
        table, raw_archive, create_df(spark, zip(hosts_to_erase), "host string")
    )

    # Full rows are shuffled only when even the deletion markers are too large to broadcast.
    assert [bool(shuffles) for shuffles in writes] == [not broadcast_rows] * 2
    expected_rows = [row for row in requests if row.host not in hosts_to_erase]
    assert_same_rows(table.read().select(*LOG_COLUMNS), expected_rows)
    expected_payloads = [
        (serialize_request(row),)
        for row in requests[:100]
        if row.host not in hosts_to_erase
    ]
    assert_same_rows(raw_archive.read().select("value"), expected_payloads)


def test_lake_history_report_writes_bounded_partitions(spark, data_dir, sorted_at_once):
    panels = dashboards.lake_history_report(spark, data_dir)
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK
    methods = panels.filter(F.col("panel") == "method_counts").select("method", "count")
    assert_same_rows(methods, [("GET", NUM_ROWS)])


def test_read_lake_writes_bounded_partitions(spark, data_dir, sorted_at_once):
    result_df = ingestion.read_lake(spark, data_dir)
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK
    assert_same_rows(result_df.select("bytes"), zip(range(NUM_ROWS)))

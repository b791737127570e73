"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from tallylog.llm import plans, url_filter
from tallylog.llm.url_filter import RULE_SCHEMA
from tests.compare import assert_same_rows
from tests.llm.corpus import final_plan, with_clashing_columns
from tests.rows import create_df


def make_pages_df(spark, urls):
    return create_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def reference_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_known_urls_get_expected_verdicts(spark):
    cases = {
        "https://M.Example.NET/en/1?x=/y": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "block"),
        "http://example.net:80/": ("example.net:80", "/", None, "block"),
        "x://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rules = url_filter.build_rule_table(spark, plans.URL_RULES)
    actual = url_filter.apply_url_rules(
        make_pages_df(spark, cases), rules, default="block"
    ).drop("page_id")
    assert_same_rows(actual, [(url, *expected) for url, expected in cases.items()])


def test_nested_rules_and_edge_cases_match_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)

    def random_host():
        labels = ["a", "a-", "ab", "b", "é", "🐌", "￿", ""]
        return ".".join(rng.choices(labels, k=rng.randint(1, 3)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(250)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)]
    urls += [None, f"http://{'a.' * 20_000}b/{'x' * 100_000}"]
    pages = make_pages_df(spark, urls)
    pages = with_clashing_columns(
        pages.union(pages), "key", "page", "range", "Host", "verdict"
    )
    rules_with_nulls = [(None, "a", "/"), ("block", None, "/"), ("block", "B.AB", None)]

    actual = url_filter.apply_url_rules(
        pages, create_df(spark, rules + rules_with_nulls, RULE_SCHEMA)
    )

    rules.append(("block", "b.ab", ""))
    expected = [
        (n, "extra", *reference_verdict(url, rules)) for n, url in enumerate(urls)
    ]
    actual = actual.select("page_id", "key", "host", "path", "rule", "verdict")
    assert_same_rows(actual, expected * 2)


def test_skewed_host_is_spread_across_partitions(spark):
    pages = spark.range(8000).select(
        F.concat(F.lit("http://a.net/"), "id").alias("url")
    )
    actual = url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, plans.URL_RULES)
    )
    partition_counts = (
        actual.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert all(
        row.verdict == "block" and row["count"] < 2000 for row in partition_counts
    )
    assert "Broadcast" not in final_plan(actual)


def test_handles_empty_pages_and_rules(spark):
    rules = url_filter.build_rule_table(spark, plans.URL_RULES)
    assert url_filter.apply_url_rules(make_pages_df(spark, []), rules).collect() == []
    actual = url_filter.apply_url_rules(
        make_pages_df(spark, ["http://a.net/"]), url_filter.build_rule_table(spark, [])
    )
    assert_same_rows(actual.select("rule", "verdict"), [(None, "allow")])


def test_url_verdicts_match_duckdb(spark, medium_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_data}/pages.parquet").to_view("pages")
        expected = conn.sql(plans.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(plans.url_verdicts(spark, medium_data), expected)

"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing the domain labels turns ``blog.example.net`` into ``net.example.blog.``, so a host and its
subdomains form one key interval, and any two intervals are either nested or disjoint. Rules and
URLs are sorted together and scanned once, using a stack of the rule hosts whose intervals contain
the current key. Neither side is broadcast, so a list may have any number of hosts; each task holds
only the paths of the active hosts in memory.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.llm.ranges import compute_range_bounds, range_partition_id
from tallylog.llm.tasks import Batches, map_batches

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_OUTPUT_COLUMNS = ["host", "path", "rule", "verdict"]


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame with `RULE_SCHEMA` from pairs such as ``("block", "example.com/de/")``."""
    parsed_rules = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        (verdict, host, slash + rest) for verdict, host, slash, rest in parsed_rules
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains by path prefix. The longest rule wins; ties go to the
    longer host, then to the block rule. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A URL that is null or lacks ``://`` has an empty host and path. Rules with a null
    host or verdict are ignored, and a null path matches any path. Each row of ``pages`` is returned
    exactly once, and existing columns with the output names are overwritten. URLs may be of any
    length, and either DataFrame may be empty.
    """
    url = F.col("url")
    # Salt the key so a skewed host or duplicate URL can span partitions within the host's interval.
    salt = F.hex(F.xxhash64(url, F.spark_partition_id()))
    keyed_pages = pages.drop(*_OUTPUT_COLUMNS).select(
        F.concat(_host_key(url_host(url)), F.lit("/"), salt).alias("key"),
        url_path(url).alias("path"),
        F.struct("*").alias("page"),
    )
    bounds = compute_range_bounds(keyed_pages, F.col("key"))

    keyed_rules = rules.dropna(subset=["verdict", "host"]).select(
        _ascii_lower(F.col("host")).alias("host"),
        _host_key(_ascii_lower(F.col("host"))).alias("key"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    # Replicate each rule to every partition its interval overlaps. "/" sorts right after ".".
    end_key = F.regexp_replace("key", r"\.\z", "/")
    partition_ids = F.sequence(
        range_partition_id(F.col("key"), bounds), range_partition_id(end_key, bounds)
    )
    combined_df = keyed_pages.withColumn(
        "range", range_partition_id(F.col("key"), bounds)
    ).unionByName(
        keyed_rules.withColumn("range", F.explode(partition_ids)),
        allowMissingColumns=True,
    )
    sorted_df = combined_df.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("key")
    schema = (
        StructType([sorted_df.schema["page"]])
        .add("rule", "string")
        .add("verdict", "string")
    )
    url = F.col("page.url")
    return map_batches(sorted_df, _match_rules, schema).select(
        "page.*",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


@dataclass
class _ActiveHostRules:
    """The rules for a host whose interval contains the current scan key."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterable[tuple[str, str]]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _match_rules(batches: Batches) -> Batches:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule for entry in reversed(stack) for rule in entry.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda rule: len(rule[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        pages = batch["page"].filter(pc.is_null(batch["verdict"]))
        output_arrays = [
            pages,
            pa.array(rules, pa.string()),
            pa.array(verdicts, pa.string()),
        ]
        yield pa.record_batch(output_arrays, ["page", "rule", "verdict"])


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _url_part(url: Column, group: int) -> Column:
    text = F.make_valid_utf8(F.coalesce(url, F.lit("")))
    return F.regexp_extract(text, "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Infer URL templates from access logs so panels can aggregate by endpoint instead of raw URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import ascii_lower
from tallylog.functions.numbers import is_error
from tallylog.functions.urls import path_segments, url_path
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup, enable_skew_join
from tallylog.scratch import materialize, release

IDENTIFIER = "{id}"
NUMBER = "{n}"
VARIABLE = "{*}"

# Numbers, UUIDs and long hexadecimal tokens are identifiers regardless of cardinality.
_IDENTIFIER_PATTERN = r"(?<![^/])(?:\d++|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+)(?![^/])"


def learn_templates(
    paths: DataFrame, min_values: int = 5, min_literal_share: float = 0.01
) -> DataFrame:
    """Add a ``template`` column to distinct ``(path, requests)`` rows.

    Case, extra slashes and spaces around a segment are ignored. Three placeholders are inferred:

    - ``{id}``: a segment that matches the identifier pattern.
    - ``{n}``: the digits in a top-level folder with at least ``min_values`` numbered variants,
      e.g. ``/shop{n}``.
    - ``{*}``: a segment with at least ``min_values`` distinct values among paths of the same
      length and prefix. Merging prefixes creates new siblings, so this repeats until convergence.

    Top-level folders and individual pages with at least ``min_literal_share`` of all requests
    stay literal, regardless of how many siblings they have.
    """
    normalized_path = F.regexp_replace(
        ascii_lower(F.col("path")), r"(?<![^/]) ++|(?<! ) ++(?![^/])", ""
    )
    tokenized_paths = materialize(
        paths.withColumn(
            "shape",
            path_segments(
                F.regexp_replace(normalized_path, _IDENTIFIER_PATTERN, IDENTIFIER)
            ),
        )
    )
    # Iterate over distinct shapes (normalized segment arrays), which are far fewer than the paths.
    shapes = tokenized_paths.groupBy("shape").agg(F.sum("requests").alias("requests"))
    state = materialize(_mark_top_folders(shapes, min_values, min_literal_share))
    while not (
        variable_segments := materialize(_find_variable_segments(state, min_values))
    ).isEmpty():
        masked_segments = F.transform(
            "segments",
            lambda segment, index: F.when(
                F.array_contains("places", index), VARIABLE
            ).otherwise(segment),
        )
        merged = state.join(
            variable_segments, ["segments", "fixed"], "left"
        ).withColumn("segments", masked_segments)
        previous_state = state
        state = materialize(merged.drop("places"))
        release(previous_state)
        release(variable_segments)
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    return tokenized_paths.join(state.select("shape", template), "shape").drop("shape")


def with_template(logs: DataFrame, min_values: int = 5) -> DataFrame:
    """Infer URL templates from ``logs`` and add the matching ``template`` to each request."""
    requests = logs.withColumn("path", url_path(F.col("url")))
    path_counts = (
        filter_not_null(requests, "url")
        .groupBy("path")
        .agg(F.count("*").alias("requests"))
    )
    templates = learn_templates(path_counts, min_values).select("path", "template")
    return join_lookup(requests, templates, ["path"], "left").drop("path")


def url_templates(logs: DataFrame, min_values: int = 5) -> DataFrame:
    """Return the path count, most requested path and request metrics for each inferred template."""
    path_stats = (
        filter_not_null(logs, "url")
        .groupBy(url_path(F.col("url")).alias("path"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            F.sum("latency").alias("latency_sum"),
            F.count("latency").alias("latency_count"),
        )
    )
    top_path = F.min(F.struct((-F.col("requests")).alias("quietness"), "path"))["path"]
    return (
        learn_templates(path_stats, min_values)
        .groupBy("template")
        .agg(
            F.regexp_count("template", F.lit(r"\{(?:id|n|\*)\}")).alias("variables"),
            F.count("*").alias("paths"),
            top_path.alias("example_path"),
            F.sum("requests").alias("requests"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
            F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias(
                "avg_latency"
            ),
        )
    )


def _mark_top_folders(
    shapes: DataFrame, min_values: int, min_literal_share: float
) -> DataFrame:
    """Substitute ``{n}`` into each shape's ``segments`` and compute its ``fixed`` prefix length."""
    is_high_traffic = (
        F.col("requests") >= min_literal_share * shapes.agg(F.sum("requests")).scalar()
    )
    shapes = shapes.withColumn("top", F.get("shape", 0))
    top_folders = shapes.groupBy("top").agg(F.sum("requests").alias("requests"))
    top_folders = top_folders.select(
        "top",
        is_high_traffic.alias("landmark"),
        F.regexp_replace("top", "[0-9]+", NUMBER).alias("family"),
    )
    variant_counts = top_folders.groupBy("family").agg(F.count("*").alias("members"))
    is_numbered = (F.col("members") >= min_values) & ~F.col("landmark")
    templated_segments = F.array_prepend(
        F.slice("shape", 2, F.size("shape")), F.col("family")
    )
    is_page = ~F.array_join("shape", "/").rlike(r"\{id\}|\.\w+\z")
    fixed_length = (
        F.when(is_high_traffic & is_page, F.size("shape"))
        .when(F.col("landmark"), 1)
        .otherwise(0)
    )
    return shapes.join(
        top_folders.join(enable_skew_join(variant_counts), "family"), "top", "left"
    ).select(
        "shape",
        F.when(is_numbered, templated_segments)
        .otherwise(F.col("shape"))
        .alias("segments"),
        fixed_length.alias("fixed"),
    )


def _find_variable_segments(state: DataFrame, min_values: int) -> DataFrame:
    """Return ``(segments, fixed, places)``; ``places`` lists the indices to mask in this pass."""
    prefix_hash = F.xxhash64(F.size("segments"), F.slice("segments", 1, F.col("place")))
    candidate_segments = (
        state.select("segments", "fixed")
        .distinct()
        .select("*", F.posexplode("segments").alias("place", "text"))
        .filter(F.col("place") >= F.col("fixed"))
        .withColumn("folder", prefix_hash)
    )
    # Siblings of an existing wildcard are merged into it regardless of cardinality.
    is_variable = (F.count_distinct("text") >= min_values) | F.bool_or(
        F.col("text") == VARIABLE
    )
    variable_prefixes = (
        candidate_segments.groupBy("folder")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    return (
        candidate_segments.filter(~F.col("text").isin(VARIABLE, IDENTIFIER))
        .join(enable_skew_join(variable_prefixes), "folder")
        .groupBy("segments", "fixed")
        .agg(F.collect_list("place").alias("places"))
    )

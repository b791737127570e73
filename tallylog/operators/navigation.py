"""Clickstream analysis: route transitions, click graphs and entry source attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylog.functions.times import duration, interval_seconds
from tallylog.functions.urls import route, url_path
from tallylog.operators.fences import block_filter_pushdown, enable_shuffle_reuse
from tallylog.operators.filters import filter_not_null
from tallylog.operators.graphs import find_roots, shortest_paths
from tallylog.operators.ordered import TASK, max_preceding, with_running_aggregates
from tallylog.operators.page_rank import page_rank
from tallylog.operators.skew import place, estimate_task_count
from tallylog.operators.visitors import IDLE_LIMIT
from tallylog.scratch import materialize

# A route can have a very high fan-out, so its pairs are sharded by destination route.
_SHARD_KEY = ["from_route", "shard"]


def route_transitions(logs: DataFrame, idle_timeout: int = IDLE_LIMIT) -> DataFrame:
    """Return the count, share and mean time gap of direct route transitions within visits."""
    requests = filter_not_null(logs, "host", "time", "url").select(
        "host", "time", "url"
    )
    num_tasks = estimate_task_count(requests)
    previous = max_preceding(F.struct("time", "url"))
    transitions = with_running_aggregates(
        requests,
        ["host"],
        ["time", "url"],
        merge_ties=[],
        numbered_tasks=num_tasks,
        previous=previous,
    ).select(
        TASK,
        route(F.col("previous.url")).alias("from_route"),
        route(F.col("url")).alias("to_route"),
        (F.col("time") - F.col("previous.time")).alias("gap"),
    )
    pairs = _count_route_pairs(
        transitions.filter(F.col("gap") <= duration(idle_timeout)), num_tasks
    )
    return pairs.join(
        _count_outgoing_transitions(pairs, num_tasks).hint("merge"), _SHARD_KEY
    ).select(
        "from_route",
        "to_route",
        "transitions",
        (F.col("transitions") / F.col("leaving")).alias("share"),
        F.col("gap").alias("avg_gap_seconds"),
    )


def click_graph(logs: DataFrame, site: str) -> DataFrame:
    """Return ``(source, target, weight)`` edges counting clicks between distinct pages of ``site``.

    ``site`` is the origin as it appears in referers, such as ``https://app.example``.
    """
    source = url_path(F.substr("referer", F.lit(len(site) + 1)))
    return (
        filter_not_null(logs, "url")
        .filter(F.col("referer").startswith(f"{site}/"))
        .groupBy(source.alias("source"), url_path(F.col("url")).alias("target"))
        .agg(F.count("*").alias("weight"))
        .filter(F.col("source") != F.col("target"))
    )


def page_importance(logs: DataFrame, site: str, damping: float = 0.85) -> DataFrame:
    """Return each page's inbound and outbound clicks and PageRank ``score`` in `click_graph`."""
    edges = materialize(click_graph(logs, site))
    scores = page_rank(edges, damping).withColumnRenamed("node", "page")
    return _page_click_totals(edges).join(scores, "page")


def click_depth(logs: DataFrame, site: str, home: str = "/") -> DataFrame:
    """Return each page's shortest-path depth from ``home`` and predecessor; null if unreachable."""
    edges = materialize(click_graph(logs, site))
    paths = shortest_paths(edges, home).withColumnRenamed("node", "page")
    return (
        _page_click_totals(edges)
        .join(paths, "page", "left")
        .select("page", "depth", "via")
    )


def entry_source_attribution(
    logs: DataFrame, site: str, idle_timeout: int = IDLE_LIMIT
) -> DataFrame:
    """Attribute each page view to an entry through its referer chain, and aggregate per entry.

    A view's parent is its host's latest earlier view of the referring page within ``idle_timeout``.
    A view without a parent is an entry, and its referer is the visit's ``source``.
    """
    # Materialize to make the generated ids stable. They are a surrogate key for three wide columns.
    views = materialize(
        filter_not_null(logs, "host", "time", "url")
        .groupBy("host", "time", "url")
        .agg(F.min("referer").alias("source"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    parent_edges = materialize(_find_parent_views(views, site, idle_timeout))
    entries = views.join(parent_edges, "node", "left_anti")

    # Most views are leaves. Pre-aggregating by parent keeps them out of the root traversal.
    child_stats = parent_edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.max("time").alias("last_seen")
    )
    roots = find_roots(parent_edges.join(child_stats, "node", "left_semi"))
    tree_stats = (
        child_stats.join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("node"))
        .agg(
            F.sum("children").alias("descendants"),
            F.max(F.zeroifnull("depth") + 1).alias("max_depth"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return entries.join(tree_stats, "node", "left").select(
        "host",
        "time",
        "url",
        "source",
        (F.zeroifnull("descendants") + 1).alias("views"),
        F.zeroifnull("max_depth").alias("max_depth"),
        F.coalesce("last_seen", "time").alias("last_seen"),
    )


def _count_route_pairs(transitions: DataFrame, num_tasks: int) -> DataFrame:
    """Compute ``transitions`` and mean ``gap`` per route pair, partitioned by `_SHARD_KEY`.

    When paths contain names or tokens, there are nearly as many pairs as requests. A plain
    aggregation would use the session's shuffle partition count regardless of that cardinality.
    """
    subtotals = transitions.groupBy(TASK, "from_route", "to_route").agg(
        F.count("*").alias("steps"),
        F.sum(interval_seconds(F.col("gap"))).alias("seconds"),
    )
    # Unlike a modulo, a bitmask is non-nullable, so joining on it pushes no null filter below the
    # shuffle. Together with the optimizer barriers, this lets all consumers of the pairs reuse one
    # shuffle and preserve its partitioning.
    shard = F.hash("to_route").bitwiseAND(2 ** (4 * num_tasks).bit_length() - 1)
    pairs = (
        place(
            enable_shuffle_reuse(subtotals).withColumn("shard", shard),
            _SHARD_KEY,
            num_tasks,
        )
        .groupBy(*_SHARD_KEY, "to_route")
        .agg(
            F.sum("steps").alias("transitions"),
            (F.sum("seconds") / F.sum("steps")).alias("gap"),
        )
    )
    return block_filter_pushdown(pairs, "to_route", "transitions", "gap")


def _count_outgoing_transitions(pairs: DataFrame, num_tasks: int) -> DataFrame:
    """Return the route's outgoing total (``leaving``) per shard, co-partitioned with ``pairs``."""
    subtotals = pairs.groupBy(*_SHARD_KEY).agg(F.sum("transitions").alias("subtotal"))
    outgoing = F.sum("subtotal").over(Window.partitionBy("from_route")).alias("leaving")
    totals = place(subtotals, ["from_route"], num_tasks).select(*_SHARD_KEY, outgoing)
    return place(totals, _SHARD_KEY, num_tasks)


def _find_parent_views(views: DataFrame, site: str, idle_timeout: int) -> DataFrame:
    """Return ``(node, time, parent)`` from an as-of self-join of the views on host and page."""
    source = F.col("source")
    referring_page = F.when(
        source.startswith(site), F.substr(source, F.lit(len(site) + 1))
    )
    # Each view emits a lookup for its referring page and a parent candidate for its own page.
    # Lookups sort first, so a view can't be the parent of a view with the same timestamp.
    event_cols = F.posexplode(F.array(referring_page, "url")).alias("offers", "page")
    events = filter_not_null(views.select("host", "time", "node", event_cols), "page")
    candidate = F.when(F.col("offers") == 1, F.struct("time", "node"))
    matched = with_running_aggregates(
        events, ["host", "page"], ["time", "offers"], parent=max_preceding(candidate)
    )
    within_timeout = F.col("time") - F.col("parent.time") <= duration(idle_timeout)
    return matched.filter((F.col("offers") == 0) & within_timeout).select(
        "node", "time", F.col("parent.node").alias("parent")
    )


def _page_click_totals(edges: DataFrame) -> DataFrame:
    page_cols = F.posexplode(F.array("source", "target")).alias("incoming", "page")
    page_clicks = edges.select(page_cols, "weight")
    return page_clicks.groupBy("page").agg(
        F.sum(F.col("weight") * F.col("incoming")).alias("clicks_in"),
        F.sum(F.col("weight") * (1 - F.col("incoming"))).alias("clicks_out"),
    )

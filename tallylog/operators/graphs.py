"""Graph algorithms implemented as iterative joins.

Each runs to convergence, with no iteration limit. Every iteration is materialized to the shared
scratch directory, which truncates the lineage and lets the loop survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.operators.joins import enable_skew_join
from tallylog.scratch import materialize, release, scratch_path


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return ``(node, depth, via)`` for ``start`` and every node reachable from it.

    Runs a breadth-first search over ``(source, target)`` edges. ``via`` is the node's smallest
    predecessor in the previous level. Edges into visited nodes are dropped, so each iteration reads
    only the frontier and the remaining edges, which are few on long chains such as paginated lists.
    """
    spark = edges.sparkSession
    levels_path = scratch_path(spark, "levels")
    reader = spark.read.schema("node string, depth int, via string")
    next_frontier = spark.range(1).select(F.lit(start).alias("node"))
    remaining_edges = edges.select("source", "target")
    for depth in count():
        next_frontier.withColumn("depth", F.lit(depth)).write.parquet(
            f"{levels_path}/{depth}"
        )
        frontier = reader.parquet(f"{levels_path}/{depth}")
        # Avoid Observation here: once one is used, Spark 4.1 can't send a fitted classifier to
        # this session's tasks.
        if frontier.isEmpty():
            return reader.parquet(levels_path, recursiveFileLookup=True)
        pruned_edges = remaining_edges.join(
            frontier, F.col("target") == F.col("node"), "left_anti"
        )
        previous = remaining_edges
        remaining_edges = materialize(pruned_edges)
        release(previous)
        next_frontier = (
            remaining_edges.join(
                frontier, F.col("source") == F.col("node"), "left_semi"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.min("source").alias("via"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for undirected ``(source, target)`` edges.

    A component's ID is its smallest node, which has no row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., 2014, which converge in few iterations even
    on long chains and never increase the edge count.
    """
    current_edges = materialize(
        edges.filter(F.col("source") != F.col("target"))
        .select(F.greatest("source", "target"), F.least("source", "target"))
        .toDF("high", "low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        previous = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release(previous)
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return enable_skew_join(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    leaf = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(leaf.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for a forest of ``(node, parent)`` rows; roots have no row.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    so the number of iterations is logarithmic in the maximum depth.
    """
    initial_state = parents.select("node", "parent", F.lit(1), F.lit(False))
    state = materialize(initial_state.toDF("node", "root", "depth", "done"))
    while not (unresolved := state.filter(~F.col("done"))).isEmpty():
        ancestors = state.toDF("root", "next_root", "next_depth", "next_done")
        updated = unresolved.join(ancestors, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        previous = state
        state = materialize(state.filter("done").unionByName(updated))
        release(previous)
    return state.drop("done")

"""PageRank computed with iterative joins, with a per-node error bound."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.operators.filters import filter_not_null
from tallylog.operators.skew import place, estimate_task_count
from tallylog.scratch import materialize, release
from tallylog.session import shuffle_partitions

_EDGES_PER_SHARD = 50_000
_STEPS_PER_PASS = 7
_STEPS_TO_EXTRAPOLATE = 3

# A node's state is replicated across all of its shards.
_SHARD_KEY = ["id", "shard"]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank ``(node, score)`` rows from distinct ``(source, target, weight)`` edges.

    The scores sum to 1, and each has a relative error of at most ``tolerance``.

    Every node starts with a residual (``pending``) of one visit. In each step, a node adds its
    residual to its total and propagates it along its outgoing edges, scaled by ``damping``. The
    totals converge to a multiple of PageRank with uniform teleportation, including from dangling
    nodes. The convergence check relies on this bound: once no residual exceeds ``e``, the relative
    error of every total is at most ``e``.
    """
    nodes = materialize(_build_nodes(edges))
    sharded_edges = materialize(_build_sharded_edges(edges, nodes, damping))
    tasks = estimate_task_count(sharded_edges)
    if tasks > 1:
        # A join would raise a lower partition count for its own input, preventing shuffle reuse.
        tasks = max(tasks, shuffle_partitions(edges.sparkSession))
    initial_columns = [F.lit(0.0).alias("total"), F.lit([1.0]).alias("pending")]
    checkpoint = state = nodes.select("id", _explode_shards(), *initial_columns)
    while True:
        previous = checkpoint
        checkpoint = materialize(_run_pass(state, sharded_edges, tasks))
        release(previous)
        state, max_residual = _extrapolate_state(checkpoint)
        if max_residual <= tolerance / (2 + tolerance):
            release(sharded_edges)
            totals = _filter_first_shard(state)
            score = F.col("total") / totals.agg(F.sum("total")).scalar()
            return nodes.join(totals, "id").select("node", score.alias("score"))


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each node with a numeric ``id``, its ``out_weight`` and its number of ``shards``."""
    endpoints = F.posexplode(F.array("source", "target")).alias("incoming", "node")
    is_outgoing = F.col("incoming") == 0
    return (
        edges.select(endpoints, "weight")
        .groupBy("node")
        .agg(
            F.sum(F.when(is_outgoing, F.col("weight"))).alias("out_weight"),
            (F.count_if(is_outgoing) / _EDGES_PER_SHARD + 1)
            .cast("int")
            .alias("shards"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_sharded_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its shard and damped transition probability (``part``).

    Edges of high-degree nodes are salted into shards to avoid hot keys in each step's join.
    """
    target_columns = [
        F.col("id").alias("target_id"),
        F.col("shards").alias("target_shards"),
    ]
    return (
        edges.join(
            nodes.select(F.col("node").alias("target"), *target_columns), "target"
        )
        .join(nodes.withColumnRenamed("node", "source"), "source")
        .select(
            "id",
            F.pmod(F.hash("target"), F.col("shards")).alias("shard"),
            "target_id",
            "target_shards",
            (damping * F.col("weight") / F.col("out_weight")).alias("part"),
        )
    )


def _run_pass(state: DataFrame, edges: DataFrame, tasks: int) -> DataFrame:
    """Advance the state by several steps. ``pending`` holds the latest residuals, newest first.

    Each step shuffles only one value per node. The result is co-partitioned with the edges, so
    both the next step and the final aggregation read it without another shuffle.
    """
    visits, age = F.col("visits"), F.col("age")
    accumulated = state.select(
        *_SHARD_KEY, (F.col("total") + _pending_at_lag(0)).alias("visits")
    )
    residuals = state.select(*_SHARD_KEY, _pending_at_lag(0).alias("visits"))
    history = [place(accumulated, _SHARD_KEY, tasks)]
    partitioned_edges = place(edges, _SHARD_KEY, tasks)
    for _ in range(_STEPS_PER_PASS):
        residuals = place(
            _propagate_visits(residuals, partitioned_edges), _SHARD_KEY, tasks
        )
        history.append(residuals)
    lagged_dfs = [
        df.withColumn("age", F.lit(lag)) for lag, df in enumerate(reversed(history))
    ]
    recent = [
        F.sum(F.when(age == lag, visits)) for lag in range(_STEPS_TO_EXTRAPOLATE + 1)
    ]
    total = F.sum(F.when(age > 0, visits)).alias("total")
    pending = F.array(*map(F.zeroifnull, recent)).alias("pending")
    return reduce(DataFrame.union, lagged_dfs).groupBy(*_SHARD_KEY).agg(total, pending)


def _propagate_visits(residuals: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``visits`` each node receives in one step, replicated across its shards."""
    # Filter explicitly, or the next join infers this for its own branch, preventing shuffle reuse.
    return (
        residuals.join(filter_not_null(edges, "target_id").hint("merge"), _SHARD_KEY)
        .groupBy(F.col("target_id").alias("id"), F.col("target_shards").alias("shards"))
        .agg(F.sum(F.col("part") * F.col("visits")).alias("visits"))
        .select("id", _explode_shards(), "visits")
    )


def _explode_shards() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")


def _filter_first_shard(state: DataFrame) -> DataFrame:
    return state.filter(F.col("shard") == 0)


def _extrapolate_state(state: DataFrame) -> tuple[DataFrame, float]:
    """Extrapolate from the latest steps and return the new state and its maximum residual.

    Steps are linear, so any multiple of a previous step can be reapplied without a join. The
    coefficients that minimize the residual are fitted by least squares, and are applied only if
    they reduce its L1 norm. This roughly halves the number of steps.
    """
    nodes = _filter_first_shard(state)
    lags = range(1, _STEPS_TO_EXTRAPOLATE + 1)
    deltas = [_pending_at_lag(lag) - _pending_at_lag(lag - 1) for lag in lags]
    dot_products = [
        F.array(*[F.sum(a * b) for b in [*deltas, _pending_at_lag(0)]]) for a in deltas
    ]
    equations = np.nan_to_num(np.array(nodes.agg(*dot_products).first(), dtype=float))
    coeffs = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[
        0
    ].tolist()

    new_pending = _pending_at_lag(0) - sum(
        coeff * delta for coeff, delta in zip(coeffs, deltas)
    )
    correction = sum(coeff * _pending_at_lag(lag) for coeff, lag in zip(coeffs, lags))
    choices = [
        (F.col("total"), _pending_at_lag(0)),
        (F.col("total") + correction, new_pending),
    ]
    base, extrapolated = nodes.agg(
        *[_residual_norms(pending) for _, pending in choices]
    ).first()
    total, pending = choices[extrapolated.overall < base.overall]
    new_state = state.withColumns({"total": total, "pending": F.array(pending)})
    return new_state, min(base, extrapolated, key=lambda norms: norms.overall).greatest


def _residual_norms(pending: Column) -> Column:
    return F.struct(
        F.zeroifnull(F.sum(F.abs(pending))).alias("overall"),
        F.zeroifnull(F.max(F.abs(pending))).alias("greatest"),
    )


def _pending_at_lag(lag: int) -> Column:
    return F.get("pending", lag)

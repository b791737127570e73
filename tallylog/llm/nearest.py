"""Exact top-k maximum inner product search, using one M-tree per shard of vectors.

The inner product is not a metric. However, after augmenting the indexed vectors with an extra
dimension that equalizes their norms, a query's nearest neighbor is the vector with the largest
inner product (Bachrach et al., 2014). The tree retrieves candidates by distance in that space, and
they are then scored with integer arithmetic.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallylog.llm import arrays
from tallylog.llm.mtree import MTree
from tallylog.llm.tasks import ship_package
from tallylog.operators.ranking import top_per_group
from tallylog.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min
_PRODUCTS_PER_BATCH = 2**20


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` value to ``floor(scale * x)``.

    Drops rows whose embedding is null or contains a null, NaN or infinite component.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 32768,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products.

    Both inputs need ``vec_id`` and an integer ``vector`` whose products fit in 64 bits; other
    columns are ignored. Ranks start at 1, self-matches are excluded, and ties go to the smaller id.
    A query with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or
    component are dropped, duplicate ids keep their maximum vector, and shorter vectors are
    zero-padded. The result is empty if either input is empty.

    Regardless of input size, each task processes about ``shard_rows`` vectors and ``block_rows``
    queries, and emits only its local top ``k`` per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = materialize(_deduplicate_by_id(vectors))
    queries = materialize(_deduplicate_by_id(queries))
    num_blocks = max(ceil(queries.count() / block_rows), 1)
    min_shards = ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(ceil(vectors.count() / shard_rows), min_shards)

    def group_by_cell(df: DataFrame, shard_id: Column, block_id: Column) -> GroupedData:
        replicated = df.select("*", shard_id.alias("shard"), block_id.alias("block"))
        with_cell = replicated.withColumn(
            "cell", F.col("shard") * num_blocks + F.col("block")
        )
        return with_cell.repartitionById(num_shards * num_blocks, "cell").groupBy(
            "cell"
        )

    vector_groups = group_by_cell(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    )
    query_groups = group_by_cell(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    )
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: search_shard(shard, block, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in ``shard`` for each query in ``block``."""
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    matrix = _to_matrix(pa.concat_tables([shard, block])["vector"].combine_chunks())
    vectors = matrix[: len(vec_ids)]
    queries = matrix[len(vec_ids) :]
    best = _TopKAccumulator(len(queries), k)
    if len(vectors) and len(queries):
        sq_norms, query_sq_norms = (
            np.vecdot(rows, rows, dtype=float) for rows in (vectors, queries)
        )
        tree = MTree(np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)]))
        radii = np.full(len(queries), np.inf)
        for query_rows, vec_rows in tree.search(
            np.column_stack([queries, np.zeros(len(queries))]), radii
        ):
            candidates = np.flatnonzero(query_ids[query_rows] != vec_ids[vec_rows])
            num_batches = 1 + len(candidates) * matrix.shape[1] // _PRODUCTS_PER_BATCH
            for batch in np.array_split(candidates, num_batches):
                query_idx = query_rows[batch]
                vec_idx = vec_rows[batch]
                best.offer(
                    query_idx,
                    vec_ids[vec_idx],
                    np.vecdot(queries[query_idx], vectors[vec_idx]),
                )
            is_full = best.scores[:, -1] > _NO_SCORE
            sq_radii = (
                query_sq_norms[is_full]
                + sq_norms.max()
                - 2.0 * best.scores[is_full, -1]
            )
            radii[is_full] = np.sqrt(np.maximum(sq_radii, 0))
    query_idx, rank_idx = np.nonzero(best.scores > _NO_SCORE)
    columns = [
        query_ids[query_idx],
        best.ids[query_idx, rank_idx],
        best.scores[query_idx, rank_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


class _TopKAccumulator:
    """Running top ``k`` matches for each query, in rank order."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        unique_queries = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(unique_queries, k), query_idx])
        ids = np.concatenate([self.ids[unique_queries].ravel(), ids])
        scores = np.concatenate([self.scores[unique_queries].ravel(), scores])
        order = np.lexsort([ids, ~scores, query_idx])
        top_idx = order[
            np.searchsorted(query_idx[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_idx],
            ids[top_idx],
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    matrix[rows, arrays.span_indices(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>")
    valid = df.filter(
        F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    )
    by_id = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallylog.llm import nearest, plans
from tallylog.llm.mtree import MTree, pairwise_distances
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.rows import create_df


def brute_force_neighbors(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(rng, num_points):
    centroids = rng.normal(0, 100, (30, 8))
    return rng.choice(centroids, num_points) + rng.normal(0, 3, (num_points, 8))


def test_mtree_pages_satisfy_size_and_distance_invariants():
    points = make_clustered_vectors(np.random.default_rng(0), 3000)
    points[::3] = points[0]

    def validate_subtree(page, routing_entry):
        assert len(page.entries) <= 8
        expected_distances = pairwise_distances(
            points[[routing_entry]], points[page.entries]
        )[0]
        assert page.parent_distances == pytest.approx(expected_distances, abs=1e-4)
        child_point_ids = [
            validate_subtree(child, entry)
            for child, entry in zip(page.children, page.entries)
        ]
        for entry, radius, point_ids in zip(page.entries, page.radii, child_point_ids):
            assert (
                pairwise_distances(points[[entry]], points[point_ids]).max()
                <= radius + 1e-4
            )
        return np.concatenate(child_point_ids or [page.entries])

    assert sorted(validate_subtree(MTree(points, page_size=8).root, 0)) == list(
        range(3000)
    )


def test_pruning_skips_most_distance_computations_on_clustered_points():
    points, queries = np.split(
        make_clustered_vectors(np.random.default_rng(1), 20_200), [20_000]
    )
    tree = MTree(points, page_size=32)
    search_radii = np.full(len(queries), np.inf)
    for query_idx, point_idx in tree.search(queries, search_radii):
        np.minimum.at(
            search_radii,
            query_idx,
            np.linalg.norm(queries[query_idx] - points[point_idx], axis=1),
        )
    assert search_radii == pytest.approx(
        pairwise_distances(queries, points).min(axis=1)
    )
    assert tree.distances_computed < 0.1 * len(points) * len(queries)


@pytest.mark.parametrize("spread", [1, 3, 200, 10**8])
def test_search_shard_is_exact_with_ties_duplicates_and_varying_norms(spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread + 1, (900, 5)) // rng.integers(1, 4, (900, 1))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    shard = pa.table(list(zip(*vectors)), ["vec_id", "vector"])
    actual = nearest.search_shard(shard, shard[:30], 5)
    expected = [
        (q, n, score)
        for q, _, n, score in brute_force_neighbors(vectors, vectors[:30], 5)
    ]
    assert_same_rows([row.values() for row in actual.to_pylist()], expected)


def test_top_k_handles_edge_cases_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        *enumerate(rng.integers(-2, 3, (300, 4)).tolist()),
        (300, []),
        (301, [9]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, [-5]),
        (None, [9, 9]),
        (302, None),
        (303, [9, None]),
    ]
    vectors_df = create_df(spark, rows, "vec_id int, vector array<int>")
    vectors_df = with_clashing_columns(vectors_df, "score", "shard", "query_id")
    result_df = nearest.top_k(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 4, shard_rows=80, block_rows=40
    )
    assert_same_rows(result_df, brute_force_neighbors(valid_rows, valid_rows[::3], 4))
    assert nearest.top_k(vectors_df.limit(0), vectors_df, 4).collect() == []


def test_drops_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = list(enumerate([[0.5, -0.001], [1.0, 0.999], *invalid_embeddings]))
    vectors_df = nearest.quantize(
        create_df(spark, rows, "vec_id bigint, embedding array<float>")
    )
    assert_same_rows(vectors_df, [(0, [128, -1]), (1, [256, 255])])
    assert_same_rows(
        nearest.top_k(vectors_df, vectors_df, 5), [(0, 1, 1, 32513), (1, 1, 0, 32513)]
    )


def test_best_matches_agrees_with_duckdb(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/embeddings.parquet").to_view(
            "embeddings"
        )
        expected = connection.sql(plans.BEST_MATCHES_SQL).fetchall()
    assert_same_rows(plans.best_matches(spark, medium_data), expected)

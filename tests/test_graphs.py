"""Tests that compare the graph algorithms with brute-force results."""

import random
from itertools import pairwise

import pytest

from tallylog.operators import page_rank
from tallylog.operators.graphs import connected_components, find_roots, shortest_paths
from tallylog.operators.navigation import page_importance
from tests.compare import assert_same_rows
from tests.page_rank import solve_exact_page_rank
from tests.rows import create_df, create_logs_df, make_request


def test_page_rank_with_sharded_hub_rank_sink_long_chain_and_dangling_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(page_rank, "_EDGES_PER_SHARD", 5)
    rng = random.Random(6)
    pairs = {("hub", f"n{n}") for n in range(40)} | {
        ("n1", "x"),
        ("x", "y"),
        ("y", "x"),
    }
    pairs |= {(f"n{rng.randrange(20)}", f"n{rng.randrange(20, 40)}") for _ in range(40)}
    pairs |= set(pairwise([*[f"c{n}" for n in range(30)], "hub"]))
    edges = [(*pair, rng.randint(1, 9)) for pair in sorted(pairs)]

    scores = page_rank.page_rank(
        create_df(spark, edges, "source string, target string, weight bigint")
    )

    actual = dict(scores.collect())
    assert actual == pytest.approx(solve_exact_page_rank(edges), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1)


def test_page_importance_counts_only_clicks_between_internal_pages(spark):
    site = "https://shop.test"
    clicks = [
        ("/", "/a?x"),
        ("/#top", "/a"),
        ("/", "/b"),
        ("/a", "/a#self"),
        ("/a", None),
    ]
    ignored_requests = [
        make_request(referer=referer) for referer in (site, f"{site}.other/a", None)
    ]
    logs = create_logs_df(
        spark,
        [make_request(referer=site + src, url=dst) for src, dst in clicks]
        + ignored_requests,
    )
    pages = page_importance(logs, site).collect()
    assert_same_rows(
        [row[:3] for row in pages], [("/", 0, 3), ("/a", 2, 0), ("/b", 1, 0)]
    )
    expected = solve_exact_page_rank([("/", "/a", 2), ("/", "/b", 1)])
    assert {row.page: row.score for row in pages} == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("deepest", [6, 52])
def test_shortest_paths_with_cycles_ties_and_long_chains(spark, deepest):
    chain = ["c", *[f"d{depth}" for depth in range(3, deepest + 1)]]
    edges = [
        ("s", "b"),
        ("s", "a"),
        ("b", "c"),
        ("a", "c"),
        ("c", "s"),
        ("x", "a"),
        ("x", "y"),
    ]
    edges += [
        (chain[-3], "twin"),
        ("twin", chain[-1]),
        *pairwise(chain),
        (chain[-1], chain[-2]),
    ]
    paths = shortest_paths(create_df(spark, edges, "source string, target string"), "s")
    expected = [("s", 0, None), ("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a")]
    expected += [("twin", deepest - 1, chain[-3])]
    expected += [
        (node, int(node[1:]), predecessor) for predecessor, node in pairwise(chain)
    ]
    assert_same_rows(paths.select("node", "depth", "via"), expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(7).sample(range(1000), 400)
    long_chain = nodes[:300]
    short_chain = nodes[300:302]
    star = nodes[302:]
    edges = [
        *pairwise(long_chain),
        *pairwise(short_chain),
        *[(star[0], node) for node in star],
    ]
    result_df = connected_components(
        create_df(spark, edges * 2, "source int, target int")
    )
    components = [long_chain, short_chain, star]
    assert_same_rows(
        result_df,
        [
            (n, min(members))
            for members in components
            for n in members
            if n != min(members)
        ],
    )


def test_find_roots_of_deep_trees(spark):
    rng = random.Random(8)
    parents = {node: node - rng.randint(1, 3) for node in range(3, 600) if node % 250}

    def find_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    result_df = find_roots(create_df(spark, parents.items(), "node int, parent int"))
    assert_same_rows(
        result_df, [(node, *find_root_and_depth(node)) for node in parents]
    )

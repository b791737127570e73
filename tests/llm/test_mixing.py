import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallylog.llm import mixing, ranges
from tallylog.llm.mixing import Recipe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOC_SCHEMA,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.rows import create_df


def count_words(text):
    return len((text or "").encode().split())


def capped_targets(sizes, weights, recipe):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        remaining = recipe.scale * sum(sizes.values()) - sum(
            targets[s] for s in sizes.keys() - uncapped
        )
        allocations = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        targets |= {
            s: min(allocations[s], recipe.max_epochs * sizes[s]) for s in uncapped
        }
        if not (over_cap := {s for s in uncapped if targets[s] < allocations[s]}):
            break
        uncapped -= over_cap
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(["hot", "Z", "é", "a", None], [10, 1, 2, 3, 2], k=300)
    rows = [
        (100 + n, random_text(rng, "aa", rng.randint(1, 60)), s)
        for n, s in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in edge_case_rows(random_text(rng, "aa", 9_000))]
    rows += [(500, "five words in every copy", "copies")] * 400 + [(501, None, "empty")]
    return [
        (doc_id, text, "aa", source, len(text or "")) for doc_id, text, source in rows
    ]


@pytest.mark.parametrize(
    ("recipe", "weights"),
    [
        (
            Recipe((5, 2, 1), scale=1.5, max_epochs=2),
            {
                "Z": 5,
                "a": 2,
                "copies": 1,
                "empty": 5,
                "hot": 2,
                "odd": 1,
                "é": 5,
                None: 2,
            },
        ),
        (
            Recipe({"hot": 3, None: 9, "copies": 0.7, "absent": 4}, 0.4, 1.5, seed=7),
            None,
        ),
    ],
)
def test_allocates_exact_budget_to_each_source(spark, rows, recipe, weights):
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOC_SCHEMA), "size", "key", "doc", "_range"
    )
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += count_words(text)
    targets = capped_targets(sizes, weights or recipe.weights, recipe)

    plan = mixing.plan(docs_df, recipe).collect()

    assert_same_rows(
        [row[:3] for row in plan],
        [(r[0], count_words(r[1]), sizes[r[3]]) for r in rows],
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1
        )

    # The mix is replanned from repartitioned input, so this also checks that it is deterministic.
    mixed_df = mixing.mix(docs_df.repartition(5), recipe)
    assert mixed_df.dtypes == docs_df.dtypes
    planned_counts = Counter()
    actual_counts = Counter()
    texts_by_id = defaultdict(set)
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    for doc_id, text, *_ in rows:
        texts_by_id[doc_id].add(text or "")
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += count_words(row.text)
        assert row.n_chars == len(row.text)
        assert any(text.startswith(row.text) for text in texts_by_id[row.doc_id])
    assert actual_counts == planned_counts


def test_handles_empty_corpus(spark):
    empty_df = create_df(spark, [], DOC_SCHEMA)
    recipe = Recipe([1])
    assert (
        mixing.plan(empty_df, recipe).collect()
        == mixing.mix(empty_df, recipe).collect()
        == []
    )


def test_prefix_sums_distribute_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 7).alias("key")
    skewed_df = spark.range(4000).select("id", key, (F.col("id") % 11).alias("value"))
    result_df = ranges.with_prefix_sums(
        skewed_df, [F.desc("id")], {"before": "value"}, ["key"]
    )
    rows_by_key = defaultdict(list)
    for row in sorted(result_df.collect(), reverse=True):
        rows_by_key[row.key].append(row)
    for group in rows_by_key.values():
        assert [row.before for row in group] == [
            0,
            *accumulate(row.value for row in group[:-1]),
        ]
    assert (
        result_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


@pytest.mark.parametrize("ends", [[], [4], [1, 2, 5, 8], [0, 2, 3, 5, 7, 8, 20]])
def test_range_partition_id_matches_linear_search(spark, ends):
    result_df = spark.range(10).select(
        "id", ranges.range_partition_id(F.col("id"), ends)
    )
    assert_same_rows(
        result_df, [(key, sum(end < key for end in ends)) for key in range(10)]
    )

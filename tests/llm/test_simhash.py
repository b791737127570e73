import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallylog.llm import hamming, simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)
from tests.rows import create_df


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_components(rows, max_distance):
    """Yield ``(doc_id, fingerprint, component_id)`` using brute-force pairwise comparison."""
    components = {fingerprint: {fingerprint} for _, fingerprint in rows}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    for doc_id, fingerprint in rows:
        member_ids = [
            n for n, other in rows if other in components[fingerprint] and n is not None
        ]
        yield doc_id, to_signed_int64(fingerprint), min(member_ids, default=None)


def random_walk_fingerprints(rng, count):
    """Generate chains, clusters and near misses by flipping a few bits of earlier fingerprints."""
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once_per_group(monkeypatch, max_distance):
    monkeypatch.setattr(hamming, "_PAIRS_AT_ONCE", 500)
    rng = random.Random(max_distance)
    groups = [sorted(set(random_walk_fingerprints(rng, 200))), [7], list(range(64))]
    flattened = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    group_offsets = np.cumsum([0, *map(len, groups[:-1])])
    batches = hamming.find_close_pairs(
        np.array([v for _, v in flattened], np.uint64), group_offsets, max_distance
    )
    assert sorted(
        pair
        for left_indices, right_indices in batches
        for pair in zip(left_indices, right_indices)
    ) == [
        (i, j)
        for (i, (left_group, left)), (j, (right_group, right)) in combinations(
            enumerate(flattened), 2
        )
        if left_group == right_group and (left ^ right).bit_count() <= max_distance
    ]


def test_splitting_oversized_tries_preserves_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    values = [
        *random_walk_fingerprints(rng, 300),
        *[rng.getrandbits(30) for _ in range(100)],
    ]
    rows = list(enumerate(rng.sample(values, len(values)) + [values[5]] * 200))
    fingerprints = create_df(
        spark,
        [(n, to_signed_int64(v)) for n, v in rows],
        "doc_id bigint, fingerprint bigint",
    )
    assert_same_rows(
        simhash.with_component_id(fingerprints, 2, trie_rows=40),
        reference_components(rows, 2),
    )
    tries = simhash._assign_tries(fingerprints.select("fingerprint").distinct(), 2, 40)
    assert tries.groupBy("mask", "bits").count().agg(F.max("count")).first()[0] <= 40


def test_edge_case_rows_match_reference_implementation(spark):
    long_text = random_text(random.Random(2), "bb", 40_000)
    rows = [
        *edge_case_rows(long_text),
        (20, long_text + " more"),
        (21, "TWO words"),
        (None, "ONE"),
    ]
    ids, texts = zip(*rows)
    docs = with_clashing_columns(
        make_docs_df(spark, texts, ids), "fingerprint", "root", "identity"
    )
    expected = list(
        reference_components([(n, reference_simhash(text)) for n, text in rows], 2)
    )
    assert expected[-3][2] == 9

    assert_same_rows(simhash.find_near_duplicates(docs), expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), canonical_rows)


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_docs_df(spark, [])).collect() == []

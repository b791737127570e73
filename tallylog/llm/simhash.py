"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on binary tries.

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks, so
building one trie per value of each block finds every matching pair. A trie too large for one task
is split again on blocks of its remaining bits. Fingerprints are deduplicated first, and each task
emits only a spanning forest of its edges, so the cost scales with the number of documents rather
than the number of pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallylog.llm.hamming import BITS, find_component_roots
from tallylog.llm.tasks import Batches, annotate, map_batches
from tallylog.operators.graphs import connected_components
from tallylog.operators.joins import materialize_lookup, join_lookup
from tallylog.operators.ranking import top_per_group
from tallylog.scratch import materialize
from tallylog.session import shuffle_partitions

HASH_SEED = 42
TRIE_ROWS = 65536

_SHINGLES_PER_BATCH = 2**15
_TRIE_KEYS = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text by bitwise majority vote of XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle is ``shingle_words``
    consecutive words joined by spaces. Shorter text forms one shingle; text with no words gives 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the `simhash` bits as a signed bigint. Null text is treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return annotate(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    trie_rows: int = TRIE_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row; see `with_component_id` for grouping.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated, and tied bits resolve to 0. Other columns are ignored; empty input gives no rows.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return with_component_id(fingerprints, max_distance, trie_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each `find_near_duplicates` group.

    Exact duplicates are reduced to one row. A null id is kept only if its group has no non-null id.
    """
    # A single scalar key lets the window and the join below share one shuffle of the texts.
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprints = with_fingerprint(
        docs.select("doc_id", row_key, "text"), shingle_words
    ).drop("text")
    components = _with_root(materialize(fingerprints), max_distance, TRIE_ROWS).groupBy(
        "root"
    )
    canonical_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity"))
    canonical_keys = components.agg(canonical_row["identity"].alias("identity"))
    keyed_docs = docs.select(row_key, F.struct("*").alias("doc"))
    deduplicated = top_per_group(keyed_docs, ["identity"], ["identity"], 1)
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("doc.*")


def with_component_id(
    fingerprints: DataFrame, max_distance: int = 2, trie_rows: int = TRIE_ROWS
) -> DataFrame:
    """Add ``component_id``, the minimum id in each row's connected component.

    Takes ``(doc_id, fingerprint)`` rows and connects those within Hamming distance
    ``max_distance``. Duplicate rows are preserved. Rows with null ids are connected too, but
    ``component_id`` is null only if every id in the component is null. ``trie_rows`` caps the
    fingerprints per trie, which affects how the work is partitioned but not the result.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    with_roots = materialize(_with_root(fingerprints, max_distance, trie_rows))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    # Most components are singletons, which use their own doc_id and need no lookup entry.
    joined = join_lookup(
        with_roots, components.filter(F.col("rows") > 1).drop("rows"), ["root"], "left"
    )
    return joined.select(
        *fingerprints.columns, F.coalesce("least", "doc_id").alias("component_id")
    )


def build_edges(
    fingerprints: DataFrame, max_distance: int, trie_rows: int
) -> DataFrame:
    """Build ``(source, target)`` edges with the same connected components as all matching pairs."""
    if not 0 <= max_distance < BITS or trie_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of trie_rows"
        )
    members = _assign_tries(
        fingerprints.select("fingerprint").dropna().distinct(), max_distance, trie_rows
    )
    partitioned = members.repartition(
        shuffle_partitions(fingerprints.sparkSession), *_TRIE_KEYS
    )
    ordered = partitioned.sortWithinPartitions(
        *_TRIE_KEYS, F.col("fingerprint") < 0, "fingerprint"
    )
    self_join = partial(_link_within_tries, max_distance=max_distance)
    return map_batches(
        ordered.select(*_TRIE_KEYS, "fingerprint"),
        self_join,
        "source bigint, target bigint",
    )


def _with_root(fingerprints: DataFrame, max_distance: int, trie_rows: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of each row's connected component."""
    roots = connected_components(
        build_edges(fingerprints, max_distance, trie_rows)
    ).toDF("fingerprint", "root")
    joined = join_lookup(fingerprints, roots, ["fingerprint"], "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_tries(
    fingerprints: DataFrame, max_distance: int, trie_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to all their tries, keyed by ``mask`` and masked ``bits``."""
    pending, masks, assigned = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        None,
    )
    while True:
        refinements = [
            F.lit(item)
            for mask in masks
            for item in (mask, _refine_masks(mask, max_distance))
        ]
        members = pending.withColumn(
            "mask", F.explode(F.create_map(*refinements)[F.col("mask")])
        )
        members = materialize(
            members.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        trie_sizes = members.groupBy(*_TRIE_KEYS).count()
        oversized = materialize_lookup(
            trie_sizes.filter(F.col("count") > trie_rows).drop("count")
        )
        # Safe to collect: each level has few possible masks, set by max_distance and not the data.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        within_limit = (
            join_lookup(members, oversized, _TRIE_KEYS, "left_anti")
            if masks
            else members
        )
        assigned = (
            within_limit if assigned is None else assigned.unionByName(within_limit)
        )
        if not masks:
            return assigned
        pending = join_lookup(members, oversized, _TRIE_KEYS, "left_semi")


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return ``max_distance + 1`` signed masks, each adding one block of unset bits to ``mask``."""
    unset_bits = np.array(
        [1 << bit for bit in range(BITS) if not mask >> bit & 1], np.uint64
    )
    blocks = np.array_split(unset_bits.view(np.int64), max_distance + 1)
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]


def _link_within_tries(batches: Batches, max_distance: int) -> Batches:
    for fingerprints, starts in _rebatch_by_trie(batches):
        roots = find_component_roots(fingerprints.view(np.uint64), starts, max_distance)
        is_non_root = roots != np.arange(len(roots))
        edges = [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]
        yield pa.record_batch(edges, ["source", "target"])


def _rebatch_by_trie(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input on trie boundaries, yielding fingerprints and trie start offsets."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        boundaries = 1 + np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0))
        if len(boundaries):
            yield buffer[2, : boundaries[-1]], np.append(0, boundaries[:-1])
            buffer = buffer[:, boundaries[-1] :]
    if buffer.size:
        yield buffer[2], np.zeros(1, np.int64)

"""A task-local self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Sorted fingerprints form an implicit trie: a node is a range with a common bit prefix, and its two
children are the subranges whose next bit is 0 and 1. Nodes are traversed in pairs. Taking different
branches adds one to a pair's distance, and the pair is pruned once it exceeds the maximum.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64

_PAIRS_AT_ONCE = 2**15


def find_close_pairs(
    fingerprints: np.ndarray, group_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of same-group pairs ``i < j`` differing in at most ``max_distance`` bits.

    The unsigned ``fingerprints`` must be distinct and ascending within each group. Node pairs are
    processed depth-first in bounded batches, so memory doesn't grow with the number of matches.
    """
    bit_prefix_sums = np.zeros((BITS, len(fingerprints) + 1), np.int32)
    for depth, row in enumerate(bit_prefix_sums):
        np.cumsum(
            (fingerprints >> np.uint64(BITS - 1 - depth)) & np.uint64(1), out=row[1:]
        )

    def get_children(starts: np.ndarray, ends: np.ndarray, depth: int) -> list[tuple]:
        splits = ends - (bit_prefix_sums[depth][ends] - bit_prefix_sums[depth][starts])
        return [(starts, splits), (splits, ends)]

    ends = np.append(group_starts[1:], len(fingerprints))
    # Each column is a node pair: left start and end, right start and end, and distance so far.
    stack = [
        (0, np.stack([group_starts, ends, group_starts, ends, np.zeros_like(ends)]))
    ]
    while stack:
        depth, pairs = stack.pop()
        if depth == BITS:
            yield pairs[0], pairs[2]
            continue
        child_pairs = []
        for left_bit, (left_start, left_end) in enumerate(
            get_children(pairs[0], pairs[1], depth)
        ):
            for right_bit, right in enumerate(get_children(pairs[2], pairs[3], depth)):
                distances = pairs[4] + (left_bit != right_bit)
                # The last condition drops symmetric duplicates and single-fingerprint self-pairs.
                valid = (
                    (distances <= max_distance)
                    & (left_start < left_end)
                    & (right[0] < right[1])
                )
                valid = np.flatnonzero(valid & (left_start + 1 < right[1]))
                child_pairs.append(
                    [
                        values[valid]
                        for values in (left_start, left_end, *right, distances)
                    ]
                )
        pairs = np.hstack(child_pairs)
        for offset in range(0, pairs.shape[1], _PAIRS_AT_ONCE):
            stack.append((depth + 1, pairs[:, offset : offset + _PAIRS_AT_ONCE]))


def find_component_roots(
    fingerprints: np.ndarray, group_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each index to the smallest index in its connected component under `find_close_pairs`."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, group_starts, max_distance):
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots

"""Token counts under a unigram model (Kudo, 2018), by dynamic programming on a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it, so each task inserts the
distinct pre-tokens of a batch into a trie and computes one forward score per node, regardless of
how many pre-tokens share it. A pre-token's terminal node holds its token count, and a document's
count is the sum over its pre-tokens. No shuffle is required.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallylog.llm import arrays
from tallylog.llm.tasks import annotate

# Longer runs without a space are split at character boundaries into pre-tokens of about this size.
MAX_PRETOKEN_BYTES = 1024

# Byte-fallback penalty, subtracted from the lowest piece score as in SentencePiece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level trie of pieces. Edge ``i`` leads to state ``i + 1``, and the root is state 0."""

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> "Vocabulary":
        """Build a vocabulary from pieces and their log probabilities, with byte fallback."""
        fallback_score = min(pieces.values(), default=0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {piece.encode(): score for piece, score in pieces.items() if piece}
        prefixes = {piece[:size] for piece in scores for size in range(len(piece) + 1)}
        # This ordering keeps the edge keys, which encode (state, byte), sorted.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state_id for state_id, prefix in enumerate(sorted_prefixes)}
        return cls(
            np.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
            ),
            np.array([scores.get(prefix, -np.inf) for prefix in states]),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file.

        BPE models store ranks instead of log probabilities. Ranks are converted using Zipf's law,
        so the resulting token counts only approximate those of the BPE model.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.floor(scores)):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = (model.id_to_piece(i).replace("▁", " ") for i in ids)
        return cls.of(dict(zip(pieces, scores.tolist())))

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, byte) pair, or 0 if there is no transition."""
        edge_keys = 256 * states + next_bytes
        edge_indices = np.searchsorted(self.edges, edge_keys).clip(
            max=len(self.edges) - 1
        )
        return np.where(self.edges[edge_indices] == edge_keys, edge_indices + 1, 0)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``n_pretokens`` and ``log_prob`` for each text's most likely segmentation.

    Each text is prefixed with a space and split into pre-tokens before each run of spaces. Ties go
    to the segmentation with fewer tokens. Null and empty texts produce zeros. Rows are processed
    independently, including duplicates, and existing columns with the output names are overwritten.
    Long texts are not truncated, and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        pretokens, n_pretokens = pretokenize(texts)
        distinct_pretokens, ids = arrays.distinct(pretokens)
        counts, scores = segment_words(distinct_pretokens, broadcast_vocab.value)
        n_tokens, log_prob = (
            arrays.segment_sums(x[ids], n_pretokens) for x in (counts, scores)
        )
        return [n_tokens, n_pretokens, log_prob]

    return annotate(
        docs, count_batch, "n_tokens bigint, n_pretokens bigint, log_prob double"
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens and the number of pre-tokens per text."""
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data = arrays.utf8_bytes(texts)
    split_mask = data == ord(" ")
    split_mask[1:] &= ~split_mask[:-1]
    return arrays.split_long_parts(
        *arrays.split_before(texts, split_mask), MAX_PRETOKEN_BYTES
    )


def segment_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of each word's Viterbi segmentation.

    Each node tracks one partial match for every suffix of its prefix that can start a piece. A
    match stores the vocabulary state, and the score and token count of the best path to its start.
    """
    word_counts = np.zeros(len(words), np.int64)
    word_scores = np.zeros(len(words))
    run_lengths = np.ones(1, np.int64)
    states = np.zeros(1, np.int64)
    scores = np.zeros(1)
    counts = np.zeros(1, np.int64)
    for parents, last_bytes, word_ids, end_nodes in trie_levels(words):
        n_matches = run_lengths[parents]
        source_idx = arrays.span_indices(
            arrays.lengths_to_offsets(run_lengths)[parents], n_matches
        )
        node_ids = np.repeat(np.arange(len(parents)), n_matches)
        states = vocabulary.follow(states[source_idx], last_bytes[node_ids])
        active = np.flatnonzero(states)
        node_ids = node_ids[active]
        states = states[active]
        source_idx = source_idx[active]
        scores = scores[source_idx]
        counts = counts[source_idx]

        candidate_scores = scores + vocabulary.scores[states]
        best_scores = np.full(len(parents), -np.inf)
        np.maximum.at(best_scores, node_ids, candidate_scores)
        is_best = candidate_scores == best_scores[node_ids]
        best_counts = np.full(len(parents), np.iinfo(np.int64).max)
        np.minimum.at(best_counts, node_ids[is_best], counts[is_best] + 1)
        word_counts[word_ids], word_scores[word_ids] = (
            best_counts[end_nodes],
            best_scores[end_nodes],
        )

        # A new piece may begin at every node.
        run_lengths = np.bincount(node_ids)
        ends = np.cumsum(run_lengths)
        states = np.insert(states, ends, 0)
        run_lengths = run_lengths + 1
        scores = np.insert(scores, ends, best_scores)
        counts = np.insert(counts, ends, best_counts)
    return word_counts, word_scores


def trie_levels(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Insert all words into a trie, one level at a time.

    Yields each node's parent and last byte, the indices of the words that end at this level, and
    their terminal nodes.
    """
    data = arrays.utf8_bytes(words)
    lengths = arrays.byte_lengths(words)
    offsets = arrays.lengths_to_offsets(lengths)
    active = np.flatnonzero(lengths)
    nodes = np.zeros(len(active), np.int64)
    for depth in range(lengths.max(initial=0)):
        edges, nodes = np.unique(
            256 * nodes + data[offsets[active] + depth], return_inverse=True
        )
        is_terminal = lengths[active] == depth + 1
        yield edges // 256, edges % 256, active[is_terminal], nodes[is_terminal]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]

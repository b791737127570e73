"""Toxicity scoring with a bidirectional GRU and attention pooling.

Each word is represented by a word embedding and a subword embedding pooled from its character
n-grams and prefixes, which generalizes to unseen inflections and misspellings. Attention pools the
hidden states of a window of words into one score. Overlapping windows cover the whole text, and a
document gets its maximum window score, so surrounding clean text can't dilute a toxic passage.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm import arrays, neural
from tallylog.llm.samples import fit_on_sample
from tallylog.llm.tasks import annotate, filter_by_text

WINDOW_WORDS = 32
STRIDE_WORDS = 24

# An n-gram starts at every byte of a word. Stems vary in length, so prefixes of other sizes also
# start at the leading space. Each n-gram is packed into an integer, which limits it to 8 bytes.
NGRAM_BYTES = 5
PREFIX_BYTES = (4, 6, 7, 8)

# Longer runs of letters, as in scripts without spaces, are split into multiple words.
MAX_WORD_BYTES = 128

# Words and n-grams need this document frequency to get an embedding; the most frequent go first.
MIN_DOC_FREQUENCY = 3
MAX_FEATURES = 2**18

_EMBEDDING_DIM = 8
_WORDS_PER_BATCH = 2**14
_BYTES_PER_BATCH = 2**19
_TEXTS_PER_UPDATE = 32
_TOXIC_SHARE = 0.15
_WORD_DROPOUT = 0.15
_EMBEDDING_LR_SCALE = 0.4
_EVIDENCE_SCALE = 1.5
_IS_WORD_BYTE = arrays.byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NON_WORD_TO_SPACE = np.where(_IS_WORD_BYTE, np.arange(256), ord(" ")).astype(np.uint8)


class Spellings(NamedTuple):
    """Encoded features of distinct words: a word ID and a sequence of n-gram IDs for each."""

    words: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    def select(self, indices: np.ndarray) -> "Spellings":
        starts = arrays.lengths_to_offsets(self.gram_counts)[indices]
        counts = self.gram_counts[indices]
        ngram_ids = self.grams[arrays.span_indices(starts, counts)]
        return Spellings(self.words[indices], ngram_ids, counts)


@dataclass(frozen=True)
class ToxicityNetwork:
    """Word and n-gram vocabularies and weights. Out-of-vocabulary items use the last embedding."""

    words: pa.Array
    grams: pa.Array
    weights: neural.Weights

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across windows, or 0 if it has no words."""
        words, token_ids, counts = _tokenize_words(texts)
        vectors = np.empty((len(words), 2 * _EMBEDDING_DIM), np.float32)
        for batch in arrays.chunk_slices(arrays.byte_lengths(words), _BYTES_PER_BATCH):
            vectors[batch], _ = self._embed(self.spell(words[batch]))
        text_ids, starts, lengths = arrays.sliding_windows(
            counts, WINDOW_WORDS, STRIDE_WORDS
        )
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            text_ids,
            neural.sigmoid(self._logits(vectors, token_ids, starts, lengths)),
        )
        return scores

    def spell(self, words: pa.Array) -> Spellings:
        ngrams, counts = _character_ngrams(words)
        word_ids = arrays.lookup_indices(words, self.words)
        return Spellings(word_ids, arrays.lookup_indices(ngrams, self.grams), counts)

    def mask(self, features: Spellings, rng: np.random.Generator) -> Spellings:
        """Apply word dropout so the model also learns to predict from character n-grams alone."""
        dropout_mask = rng.random(len(features.words)) < _WORD_DROPOUT
        return features._replace(
            words=np.where(dropout_mask, len(self.words), features.words)
        )

    def loss(
        self,
        features: Spellings,
        token_ids: np.ndarray,
        counts: np.ndarray,
        is_toxic: np.ndarray,
    ) -> tuple[float, neural.Weights]:
        """Return the mean cross-entropy and its gradients for texts of ``counts`` words each.

        A positive label only means that some window is toxic, so the loss uses each text's
        highest-scoring window.
        """
        unique_ids, token_ids = np.unique(token_ids, return_inverse=True)
        vectors, _ = self._embed(features.select(unique_ids))
        text_ids, starts, lengths = arrays.sliding_windows(
            counts, WINDOW_WORDS, STRIDE_WORDS
        )
        ranked_windows = np.lexsort(
            [-self._logits(vectors, token_ids, starts, lengths), text_ids]
        )
        top_windows = ranked_windows[np.searchsorted(text_ids, np.arange(len(counts)))]

        starts = starts[top_windows]
        lengths = lengths[top_windows]
        window_token_ids = unique_ids[token_ids[arrays.span_indices(starts, lengths)]]
        unique_ids, token_ids = np.unique(window_token_ids, return_inverse=True)
        vectors, embedding_backward = self._embed(features.select(unique_ids))
        packed = neural.PackedSequences(
            arrays.lengths_to_offsets(lengths)[:-1], lengths
        )
        logits, attention_backward = self._attend(
            vectors, token_ids, packed, learn=True
        )
        gradients: neural.Weights = {}
        d_logits = ((neural.sigmoid(logits) - is_toxic) / len(is_toxic)).astype(
            vectors.dtype
        )
        embedding_backward(attention_backward(d_logits, gradients), gradients)
        return np.mean(np.logaddexp(0, logits) - is_toxic * logits), gradients

    def _embed(self, features: Spellings) -> tuple[np.ndarray, Callable]:
        """Concatenate each word's embedding with its max-pooled n-gram embeddings."""
        word_table = self.weights["words"]
        ngram_table = self.weights["grams"]
        ngram_ids = features.grams.astype(np.intp)
        starts = arrays.lengths_to_offsets(features.gram_counts)
        pooled = np.stack(
            [np.maximum.reduceat(row[ngram_ids], starts[:-1]) for row in ngram_table]
        )

        def backward(d_vectors: np.ndarray, gradients: neural.Weights) -> None:
            d_words, d_pooled = np.hsplit(d_vectors, 2)
            gradients["words"] = neural.sum_rows(
                d_words, features.words, len(word_table)
            )
            gradients["grams"] = np.zeros_like(ngram_table)
            for row, d_row, maxima, d_maxima in zip(
                ngram_table, gradients["grams"], pooled, d_pooled.T
            ):
                max_idx = np.flatnonzero(
                    row[ngram_ids] == np.repeat(maxima, features.gram_counts)
                )
                np.add.at(
                    d_row,
                    ngram_ids[max_idx[np.searchsorted(max_idx, starts[:-1])]],
                    d_maxima,
                )

        return np.hstack([word_table[features.words], pooled.T]), backward

    def _logits(
        self,
        vectors: np.ndarray,
        token_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute window logits in batches. Windows must be sorted by position."""
        logits = np.empty(len(starts))
        for batch in arrays.chunk_slices(lengths, _WORDS_PER_BATCH):
            start = starts[batch][0]
            end = starts[batch][-1] + lengths[batch][-1]
            packed = neural.PackedSequences(starts[batch] - start, lengths[batch])
            batch_vectors = vectors.take(token_ids[start:end], axis=0)
            logits[batch], _ = self._attend(
                batch_vectors, np.arange(end - start), packed
            )
        return logits

    def _attend(
        self,
        vectors: np.ndarray,
        token_ids: np.ndarray,
        packed: neural.PackedSequences,
        learn: bool = False,
    ) -> tuple[np.ndarray, neural.Backward]:
        """Compute one logit per window with a linear layer over attention-pooled hidden states."""
        weights, window_ids = self.weights, packed.span
        states, gru_backward = neural.bidirectional_gru(
            weights, vectors, token_ids, packed, learn
        )
        # Hidden states are bounded by [-1, 1], so the exponentials won't overflow float64.
        attention = np.exp(states @ weights["attention"], dtype=np.float64)
        attention /= np.bincount(window_ids, attention)[window_ids]
        token_scores = states @ weights["output"]
        pooled = np.bincount(window_ids, attention * token_scores)

        def backward(d_logits: np.ndarray, gradients: neural.Weights) -> np.ndarray:
            d_token_scores = d_logits[window_ids] * attention
            d_attention = d_token_scores * (token_scores - pooled[window_ids])
            d_projections = np.stack([d_token_scores, d_attention], dtype=states.dtype)
            gradients["output"], gradients["attention"] = d_projections @ states
            gradients["bias"] = d_logits.sum(keepdims=True)
            d_states = d_projections.T @ np.stack(
                [weights["output"], weights["attention"]]
            )
            return gru_backward(d_states, gradients)

        return pooled + weights["bias"], backward


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 * 2**20,
    units: int = 16,
    updates: int = 150,
    seed: int = 0,
) -> ToxicityNetwork:
    """Train on the full text of the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The sample has at most ``sample_rows`` documents, up to half of them toxic, and at most
    ``sample_bytes`` of text. Null labels, missing documents and documents with no words are ignored.
    If only one class is present, the model always predicts it; with none, it predicts non-toxic.
    """
    boolean_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    train_fn = partial(train, units=units, updates=updates, seed=seed)
    return fit_on_sample(train_fn, docs, boolean_labels, sample_rows, sample_bytes)


def train(
    texts: pa.Array, labels: list[bool], units: int, updates: int, seed: int
) -> ToxicityNetwork:
    """Fit a network to texts with boolean labels."""
    rng = np.random.default_rng(seed)
    is_toxic = np.array(labels, bool)
    keep_idx = _deduplicate_texts(texts, is_toxic)
    (words, token_ids, counts), is_toxic = (
        _tokenize_words(texts.take(keep_idx)),
        is_toxic[keep_idx],
    )
    network = _init_network(rng, words, token_ids, counts, is_toxic, units)
    if is_toxic.all() or not is_toxic.any():
        network.weights["output"][:] = 0
        network.weights["bias"][:] = 4 if is_toxic.any() else -4
        return network

    features = network.spell(words)
    offsets = arrays.lengths_to_offsets(counts)
    # Use a lower learning rate for the large embedding tables to avoid memorizing noisy labels.
    optimizer = neural.Adam(
        network.weights,
        paces={"words": _EMBEDDING_LR_SCALE, "grams": _EMBEDDING_LR_SCALE},
    )
    sample_probs = ([1 - _TOXIC_SHARE, _TOXIC_SHARE] / np.bincount(is_toxic))[
        is_toxic.astype(int)
    ]
    for learning_rate in np.linspace(0.03, 0.002, updates).tolist():
        batch_idx = rng.choice(len(is_toxic), _TEXTS_PER_UPDATE, p=sample_probs)
        batch = token_ids[arrays.span_indices(offsets[batch_idx], counts[batch_idx])]
        masked_features = network.mask(features, rng)
        _, gradients = network.loss(
            masked_features, batch, counts[batch_idx], is_toxic[batch_idx]
        )
        optimizer.step(gradients, learning_rate)
    return network


def score(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, overwriting any existing column with that name.

    Null texts and texts with no words score 0. Rows are scored independently, including duplicates.
    Long texts are not truncated, and empty input produces empty output.
    """
    # Safe to broadcast: the network's size is bounded by MAX_FEATURES and the training sample.
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return annotate(
        docs, lambda texts: [broadcast_network.value.predict(texts)], "toxicity double"
    )


def filter_non_toxic(
    docs: DataFrame, network: ToxicityNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return rows whose `score` is below ``threshold``, unchanged. Null and empty texts are kept."""
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return filter_by_text(
        docs, lambda texts: broadcast_network.value.predict(texts) < threshold
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words, each token's index into them, and per-text word counts."""
    lowercased = pc.utf8_lower(texts)
    offsets = arrays.lengths_to_offsets(arrays.byte_lengths(lowercased))
    normalized = arrays.to_string_array(
        _NON_WORD_TO_SPACE[arrays.utf8_bytes(lowercased)], offsets
    )
    words, counts = arrays.split_long_parts(
        *arrays.split_words(normalized), MAX_WORD_BYTES
    )
    return *arrays.distinct(words), counts


def _character_ngrams(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of each space-padded word, packed into integers, and the count per word."""
    lengths = arrays.byte_lengths(words)
    # Zero padding prevents n-grams from crossing word boundaries.
    starts = arrays.lengths_to_offsets(lengths + 8)
    padded = np.zeros(starts[-1] + 8, np.uint8)
    positions = arrays.span_indices(starts[:-1], lengths)
    padded[positions + 1] = arrays.utf8_bytes(words)
    padded[starts[:-1]] = padded[starts[:-1] + lengths + 1] = ord(" ")
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    ngrams = uint64_view[positions] & np.uint64(256**NGRAM_BYTES - 1)
    masks = np.array([256**size - 1 for size in PREFIX_BYTES], np.uint64)
    prefixes = uint64_view[starts[:-1], None] & masks
    insert_idx = np.repeat(arrays.lengths_to_offsets(lengths)[:-1], len(masks))
    return pa.array(np.insert(ngrams, insert_idx, prefixes.ravel())), lengths + len(
        masks
    )


def _deduplicate_texts(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices of texts that contain words, dropping most near-duplicates in each class.

    Near-duplicates would make their harmless words look predictive. They tend to share the minimum
    or maximum hash of their word trigrams.
    """
    words, token_ids, counts = _tokenize_words(texts)
    hashes = np.random.default_rng(0).integers(2**60, size=len(words))[token_ids]
    seen, keep_idx = set(), []
    for i, text_hashes in enumerate(np.split(hashes, np.cumsum(counts))[:-1]):
        trigrams = (
            text_hashes
            ^ (np.roll(text_hashes, 1) << 1)
            ^ (np.roll(text_hashes, 2) << 2)
        )
        signatures = {
            (is_toxic[i], agg(trigrams)) for agg in (np.min, np.max) if len(text_hashes)
        }
        if signatures and seen.isdisjoint(signatures):
            keep_idx.append(i)
        seen |= signatures
    return np.array(keep_idx, np.int64)


def _init_network(
    rng: np.random.Generator,
    words: pa.Array,
    token_ids: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
    units: int,
) -> ToxicityNetwork:
    all_ngrams, ngram_counts = _character_ngrams(words)
    ngrams, ngram_ids = arrays.distinct(all_ngrams)
    ngram_starts = arrays.lengths_to_offsets(ngram_counts)
    word_doc_freq = np.zeros((2, len(words)), int)
    ngram_doc_freq = np.zeros((2, len(ngrams)), int)
    ngram_freq = np.zeros_like(ngram_doc_freq)
    for label, text_tokens in zip(
        is_toxic.astype(int), np.split(token_ids, np.cumsum(counts))
    ):
        word_ids = np.unique(text_tokens)
        text_ngrams = ngram_ids[
            arrays.span_indices(ngram_starts[word_ids], ngram_counts[word_ids])
        ]
        word_doc_freq[label][word_ids] += 1
        # += increments a repeated index only once, while add.at counts every occurrence.
        ngram_doc_freq[label][text_ngrams] += 1
        np.add.at(ngram_freq[label], text_ngrams, 1)
    prior_odds = word_doc_freq[1].sum() / max(word_doc_freq[0].sum(), 1)
    vocab_word_ids, word_vectors = _init_embeddings(
        rng, word_doc_freq, word_doc_freq, prior_odds
    )
    vocab_ngram_ids, ngram_vectors = _init_embeddings(
        rng, ngram_doc_freq, ngram_freq, prior_odds
    )
    gru_weights = neural.init_bidirectional_weights(rng, 2 * _EMBEDDING_DIM, units)
    # Toxic features must raise the score from the start, or a harmless window could rank highest
    # and be memorized. So align the readout with their effect on the GRU's candidate states.
    candidate_weights = np.hstack(
        [gru_weights["ahead.input"][2], gru_weights["behind.input"][2]]
    )
    readout = candidate_weights[0] + candidate_weights[_EMBEDDING_DIM]
    weights = {
        "words": word_vectors,
        "grams": np.ascontiguousarray(ngram_vectors.T),
        **gru_weights,
        "attention": readout,
        "output": readout.copy(),
        "bias": np.zeros(1, np.float32),
    }
    return ToxicityNetwork(
        words.take(vocab_word_ids), ngrams.take(vocab_ngram_ids), weights
    )


def _init_embeddings(
    rng: np.random.Generator,
    doc_freq: np.ndarray,
    term_freq: np.ndarray,
    prior_odds: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select frequent features and initialize their embeddings from per-class counts.

    A label covers hundreds of words, too many to identify the toxic ones from a random
    initialization. One component is therefore initialized to a log-count ratio (Wang and Manning,
    2012) minus its standard error. The ratio compares ``term_freq`` in toxic texts with the count
    expected from ``prior_odds``, the odds that a word comes from a toxic text. Each distinct word
    in a text counts once, so different inflections all contribute to their shared stem.
    """
    total = doc_freq.sum(axis=0)
    vocab_ids = np.argsort(-total, kind="stable")[
        : min(np.sum(total >= MIN_DOC_FREQUENCY), MAX_FEATURES)
    ]
    n_clean, n_toxic = term_freq[:, vocab_ids] + 1
    log_ratio = (
        np.log(n_toxic / (n_clean * prior_odds + 1))
        - (doc_freq[1, vocab_ids] + 0.5) ** -0.5
    )
    vectors = neural.random_weights(rng, 0.01, len(vocab_ids) + 1, _EMBEDDING_DIM)
    vectors[:-1, 0] += _EVIDENCE_SCALE * np.maximum(log_ratio, 0)
    return vocab_ids, vectors

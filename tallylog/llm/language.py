"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte of a text. These are mean-pooled over a
document's letter bytes, which excludes digits and punctuation. Texts are processed in full as
fixed-size windows, which lets a task batch thousands of them together.
"""

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm import arrays, neural
from tallylog.llm.samples import fit_on_sample
from tallylog.llm.tasks import (
    Batches,
    annotate,
    filter_by_text,
    map_batches,
    sanitized_text,
    rebatch_by_text_size,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_UPDATE = 64
_EXCERPT_CHARS = 1024
_LETTER_BYTES = arrays.byte_lookup_table(
    string.ascii_letters.encode() + bytes(range(128, 256))
)


@dataclass(frozen=True)
class LanguageNetwork:
    """A language classifier: its ordered language labels and its network weights."""

    languages: list[str]
    weights: neural.Weights

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its pooled probability."""
        labels = np.array([UNDETERMINED, *self.languages], object)
        pooled = np.zeros((len(labels), len(texts)))
        data = arrays.utf8_bytes(texts)
        for text_indices, positions, probabilities in self._label_positions(texts):
            letter_probabilities = probabilities * _LETTER_BYTES[data[positions]]
            pooled[1:] += [
                np.bincount(text_indices, row, len(texts))
                for row in letter_probabilities
            ]
        pooled *= pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return labels[pooled.argmax(axis=0)], pooled.max(axis=0) / pooled.sum(
            axis=0
        ).clip(min=1e-9)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return ``(text_index, start, end, language)`` arrays of single-language byte spans."""
        offsets = arrays.lengths_to_offsets(arrays.byte_lengths(texts))
        label_ids = np.zeros(offsets[-1], np.int16)
        for _, positions, probabilities in self._label_positions(texts):
            label_ids[positions] = 1 + probabilities.argmax(axis=0)
        edges = np.union1d(offsets, 1 + np.flatnonzero(np.diff(label_ids)))
        text_indices = np.searchsorted(offsets, edges[:-1], "right") - 1
        labels = np.array([UNDETERMINED, *self.languages], object)
        return (
            text_indices,
            edges[:-1] - offsets[text_indices],
            edges[1:] - offsets[text_indices],
            labels[label_ids[edges[:-1]]],
        )

    def loss(
        self, data: np.ndarray, sequences: neural.PackedSequences, languages: np.ndarray
    ) -> tuple[float, neural.Weights]:
        """Return the per-byte cross-entropy and its gradients, given each span's language id."""
        weights = self.weights
        states, backward = neural.bidirectional_gru(
            weights, weights["bytes"], data, sequences, True
        )
        errors = self._probabilities(states)
        target_indices = languages[sequences.span], np.arange(len(states))
        loss = -np.log(errors[target_indices] + 1e-30).mean()
        errors[target_indices] -= 1
        errors /= len(states)
        gradients = {
            "output": errors @ states,
            "bias": errors.sum(axis=1, keepdims=True),
        }
        gradients["bytes"] = backward(errors.T @ weights["output"], gradients)
        return loss, gradients

    def _label_positions(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of text indices, byte positions and probabilities (one column per byte)."""
        if not self.languages:
            return
        data = arrays.utf8_bytes(texts)
        lengths = arrays.byte_lengths(texts)
        text_indices, starts, lengths = arrays.sliding_windows(
            lengths, WINDOW_BYTES, WINDOW_BYTES
        )
        for chunk in arrays.chunk_slices(lengths, _WINDOWS_PER_BATCH * WINDOW_BYTES):
            sequences = neural.PackedSequences(starts[chunk], lengths[chunk])
            states, _ = neural.bidirectional_gru(
                self.weights, self.weights["bytes"], data, sequences
            )
            yield text_indices[chunk][
                sequences.span
            ], sequences.positions, self._probabilities(states)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        return neural.softmax(self.weights["output"] @ states.T + self.weights["bias"])


def fit(
    docs: DataFrame,
    sample_rows: int = 4000,
    units: int = 8,
    updates: int = 160,
    seed: int = 0,
) -> LanguageNetwork:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``sample_rows`` documents.

    The sample is balanced across languages. Each document contributes an excerpt of up to 1,024
    characters at an offset derived from its hash. Rows with a null id, language or text are
    ignored. The defaults suit a handful of languages; increase ``units`` and ``updates`` for more.
    """
    max_start = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    start = F.pmod(F.hash("text"), max_start) + 1
    excerpts = docs.select(
        "doc_id", F.substring("text", start, _EXCERPT_CHARS).alias("text")
    )
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    train_fn = partial(train, units=units, updates=updates, seed=seed)
    return fit_on_sample(
        train_fn, excerpts, labels, sample_rows, 4 * _EXCERPT_CHARS * sample_rows
    )


def train(
    texts: pa.Array, labels: list[str], units: int, updates: int, seed: int
) -> LanguageNetwork:
    """Train a network on random spans of non-empty ``texts``, sampling languages uniformly."""
    rng = np.random.default_rng(seed)
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    weights = {
        "bytes": neural.random_weights(rng, 0.5, 256, units),
        **neural.init_bidirectional_weights(rng, units, units),
        "output": neural.random_weights(rng, 0.1, len(languages), 2 * units),
        "bias": np.zeros((len(languages), 1), np.float32),
    }
    network = LanguageNetwork(languages.tolist(), weights)
    optimizer = neural.Adam(weights)
    if len(languages) < 2:
        return network

    data = arrays.utf8_bytes(texts)
    sizes = arrays.byte_lengths(texts)
    offsets = arrays.lengths_to_offsets(sizes)
    sample_weights = 1 / np.bincount(label_ids)[label_ids] / len(languages)
    for learning_rate in np.linspace(0.04, 0.002, updates).tolist():
        sampled = rng.choice(len(texts), _WINDOWS_PER_UPDATE, p=sample_weights)
        lengths = np.minimum(
            rng.integers(8, WINDOW_BYTES + 1, len(sampled)), sizes[sampled]
        )
        starts = offsets[sampled] + rng.integers(sizes[sampled] - lengths + 1)
        _, gradients = network.loss(
            data, neural.PackedSequences(starts, lengths), label_ids[sampled]
        )
        optimizer.step(gradients, learning_rate)
    return network


def identify_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, replacing those columns if present.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the network has no
    languages. Ties go to the first language in code point order. Each row, including duplicates,
    is classified independently and without truncation. Empty input gives empty output.
    """
    return annotate(docs, network.predict, "lang_pred string, lang_score double")


def language_spans(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Split each text into single-language spans, returned as ``(doc_id, start, end, lang)``.

    Positions are zero-based UTF-8 byte offsets, and ``end`` is exclusive. Null and empty texts
    produce no spans.
    """

    def extract_spans(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            text_indices, start, end, lang = network.spans(batch["text"])
            columns = [
                batch["doc_id"].take(text_indices),
                start,
                end,
                pa.array(lang, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "end", "lang"])

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    return map_batches(
        texts, extract_spans, "doc_id bigint, start bigint, end bigint, lang string"
    )


def filter_by_language(
    docs: DataFrame,
    network: LanguageNetwork,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages of the network. Null texts and texts without letters are
    always dropped. If the network has no languages, all other rows are kept.
    """
    if not network.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    allowed_languages = list(network.languages if languages is None else languages)

    def is_allowed_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = network.predict(texts)
        return (
            np.isin(predictions, allowed_languages)
            & (scores > 0)
            & (scores >= min_score)
        )

    return filter_by_text(docs, is_allowed_language)

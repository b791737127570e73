"""A GRU language model that predicts the next token with a class-factored softmax.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so prediction cost scales with
roughly the square root of the vocabulary size. Classes are contiguous ranges of tokens with similar
frequency. `END_TOKEN_ID` terminates every text and is also the first input for the next text.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np

from tallylog.llm import arrays, neural

END_TOKEN_ID = 0
WINDOW_STEPS = 16

_TOKENS_AT_ONCE = 2**14


@dataclass(frozen=True)
class WordNetwork:
    """A GRU language model. Class ``c`` spans token IDs ``[class_starts[c], class_starts[c + 1])``."""

    class_starts: np.ndarray
    weights: neural.Weights

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, classes: int, units: int, seed: int
    ) -> "WordNetwork":
        """Initialize a network to the unigram distribution of the given positive token counts."""
        # Bins with equal sums of square-root frequency make prediction fastest (Mikolov, 2012).
        sqrt_counts = np.sqrt(counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * classes
        ).astype(int)
        starts = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(counts))
        class_counts = np.add.reduceat(counts, starts[:-1])
        rng = np.random.default_rng(seed)
        weights = {
            "inputs": neural.random_weights(rng, 0.3, len(counts), units),
            **neural.init_gru_weights(rng, "gru", units, units),
            "classes": _init_output_layer(class_counts / counts.sum(), units),
            "members": _init_output_layer(
                counts / np.repeat(class_counts, np.diff(starts)), units
            ),
        }
        return cls(starts, weights)

    def log_likelihoods(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text.

        ``token_ids`` holds the concatenated texts, each terminated by `END_TOKEN_ID`. Texts are
        batched together and processed in windows of time steps. Hidden states carry over between
        windows, so the result is the same as processing each text in a single pass.
        """
        packed = neural.PackedSequences(
            arrays.lengths_to_offsets(lengths)[:-1], lengths
        )
        offsets = arrays.lengths_to_offsets(packed.sizes)
        log_probs = np.empty(len(token_ids))
        state = None
        for window in arrays.chunk_slices(packed.sizes, _TOKENS_AT_ONCE):
            positions = packed.positions[offsets[window.start] : offsets[window.stop]]
            batch_sizes = packed.sizes[window]
            embeddings = self.weights["inputs"]
            inputs = token_ids[positions - 1]
            states, _ = neural.gru(
                self.weights, "gru", embeddings, inputs, batch_sizes, state
            )
            log_probs[positions], _ = self._predict(states, token_ids[positions])
            state = states[-batch_sizes[-1] :]
        return arrays.segment_sums(log_probs, lengths)

    def learn(
        self,
        token_ids: np.ndarray,
        optimizer: neural.Adam,
        learning_rate: float,
        updates: int,
    ) -> None:
        """Train for one epoch over a token stream, in about ``updates`` optimizer steps.

        The stream is split into sequences that are batched together. Uses truncated backpropagation
        through time: hidden states carry over between windows, but gradients do not.
        """
        seq_len = ceil(len(token_ids) / ceil(len(token_ids) / (updates * WINDOW_STEPS)))
        _, starts, lengths = arrays.sliding_windows(
            np.array([len(token_ids)]), seq_len, seq_len
        )
        packed = neural.PackedSequences(starts, lengths)
        offsets = arrays.lengths_to_offsets(packed.sizes)
        state = None
        for start in range(0, seq_len, WINDOW_STEPS):
            batch_sizes = packed.sizes[start : start + WINDOW_STEPS]
            positions = packed.positions[
                offsets[start] : offsets[start + len(batch_sizes)]
            ]
            inputs = token_ids[positions - 1]
            targets = token_ids[positions]
            _, gradients, state = self.loss(inputs, targets, batch_sizes, state)
            optimizer.step(gradients, learning_rate)

    def loss(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        batch_sizes: np.ndarray,
        state: np.ndarray | None,
    ) -> tuple[float, neural.Weights, np.ndarray]:
        """Return a window's mean negative log-likelihood, gradients and final hidden states."""
        states, backward = neural.gru(
            self.weights,
            "gru",
            self.weights["inputs"],
            inputs,
            batch_sizes,
            state,
            inputs == END_TOKEN_ID,
            True,
        )
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "members")
        }
        log_probs, d_states = self._predict(states, targets, gradients)
        gradients["inputs"] = backward(d_states, gradients)
        for gradient in gradients.values():
            gradient /= len(targets)
        return -log_probs.mean(), gradients, states[-batch_sizes[-1] :]

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: neural.Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``gradients``, backpropagate their negative sum."""
        class_sizes = np.diff(self.class_starts)
        class_ids = np.repeat(np.arange(len(class_sizes), dtype=np.int16), class_sizes)[
            targets
        ]
        order = np.argsort(class_ids, kind="stable")
        class_ids = class_ids[order]
        targets = targets[order]
        # Append a constant 1 so each layer's last column acts as its bias.
        features = np.ones((len(order), states.shape[1] + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        log_probs = np.zeros(len(order), states.dtype)
        d_features = np.zeros_like(features)

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weights = self.weights[layer][outputs]
            logits = weights @ features[rows].T
            logits -= logits.max(axis=0)
            target_idx = labels * len(labels) + np.arange(len(labels))
            log_probs[rows] += logits.take(target_idx)
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[rows] -= np.log(sum_exp)
            if gradients is not None:
                d_logits = np.multiply(logits, 1 / sum_exp, out=logits)
                d_logits.ravel()[target_idx] -= 1
                gradients[layer][outputs] = d_logits @ features[rows]
                d_features[rows] += d_logits.T @ weights

        apply_softmax("classes", slice(None), slice(None), class_ids.astype(np.intp))
        row_offsets = arrays.lengths_to_offsets(
            np.bincount(class_ids, minlength=len(class_sizes))
        ).tolist()
        class_ranges = pairwise(self.class_starts.tolist())
        for (start_id, end_id), (start, stop) in zip(
            class_ranges, pairwise(row_offsets)
        ):
            if end_id - start_id > 1 and stop > start:
                rows = slice(start, stop)
                apply_softmax(
                    "members", slice(start_id, end_id), rows, targets[rows] - start_id
                )

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        return log_probs[inverse], (
            None if gradients is None else d_features.take(inverse, axis=0)[:, :-1]
        )


def _init_output_layer(priors: np.ndarray, units: int) -> np.ndarray:
    layer = np.zeros((len(priors), units + 1), np.float32)
    layer[:, -1] = np.log(priors)
    return layer

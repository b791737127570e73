"""GRU layers (Cho et al., 2014) with backpropagation through time, and the Adam optimizer.

A network is a dict of named weight arrays. Each layer returns its output and a backward function,
which takes the output gradient, stores the weight gradients, and returns the input gradient.
"""

from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from tallylog.llm.arrays import lengths_to_offsets, span_indices

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray, Weights], np.ndarray]


class PackedSequences:
    """Variable-length spans of a flat array, packed in time-major order for a recurrent layer.

    Rows are ordered by time step, then by descending span length. Each time step is therefore one
    contiguous block of rows, and no padding is needed.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self._order = np.argsort(-lengths, kind="stable")
        self._lengths = lengths[self._order]
        self.sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._step = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self._lane = span_indices(0, self.sizes)
        self.positions = starts[self._order][self._lane] + self._step

    @cached_property
    def span(self) -> np.ndarray:
        """The original span index of each packed row."""
        return self._order[self._lane]

    @cached_property
    def mirror(self) -> np.ndarray:
        """The row permutation that reverses every span."""
        return (
            lengths_to_offsets(self.sizes)[self._lengths[self._lane] - 1 - self._step]
            + self._lane
        )


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def init_gru_weights(
    rng: np.random.Generator, name: str, input_size: int, units: int
) -> Weights:
    """Initialize a GRU layer. Axis 0 indexes the reset gate, update gate and candidate state."""
    bias = np.zeros((3, 1, units), np.float32)
    # Bias the update gate so initial memory timescales range from about 2 to 20 steps.
    bias[1] = np.linspace(0, 3, units)
    return {
        f"{name}.input": random_weights(rng, input_size**-0.5, 3, input_size, units),
        f"{name}.recurrent": random_weights(rng, 0.5 * units**-0.5, 3, units, units),
        f"{name}.bias": bias,
    }


def gru(
    weights: Weights,
    name: str,
    embeddings: np.ndarray,
    input_ids: np.ndarray,
    batch_sizes: np.ndarray,
    state: np.ndarray | None = None,
    restart_mask: np.ndarray | None = None,
    learn: bool = False,
) -> tuple[np.ndarray, Backward]:
    """Run a GRU over ``embeddings[input_ids]``, returning hidden states and a backward function.

    Inputs must be in `PackedSequences` order. The hidden state starts from ``state`` (zeros by
    default) and is zeroed before each row flagged in ``restart_mask``. The backward pass requires
    ``learn=True`` and is truncated at the first time step.
    """
    w_input = weights[f"{name}.input"]
    w_recurrent = weights[f"{name}.recurrent"]
    input_proj = embeddings @ w_input + weights[f"{name}.bias"]
    states = np.empty((len(input_ids), w_recurrent.shape[-1]), input_proj.dtype)
    if state is None:
        state = np.zeros_like(states[: batch_sizes.max(initial=0)])
    tape = []
    for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist()):
        prev_state = state[: stop - start]
        if restart_mask is not None:
            prev_state = prev_state.copy()
            prev_state[restart_mask[start:stop]] = 0
        activations = input_proj.take(input_ids[start:stop], axis=1)
        hidden_proj = prev_state @ w_recurrent
        gates = activations[:2]
        gates += hidden_proj[:2]
        sigmoid(gates, out=gates)
        reset, update, candidate = activations[0], activations[1], activations[2]
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(prev_state, candidate, out=states[start:stop])
        state *= update
        state += candidate
        if learn:
            tape.append(
                (
                    slice(start, stop),
                    prev_state,
                    hidden_proj[2],
                    reset,
                    update,
                    candidate,
                )
            )

    def backward(d_states: np.ndarray, gradients: Weights) -> np.ndarray:
        d_input_proj = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(w_recurrent)
        d_prev_state = states[:0]
        w_recurrent_t = np.ascontiguousarray(w_recurrent.mT)
        for rows, prev_state, hidden_proj, reset, update, candidate in reversed(tape):
            d_state = d_states[rows].copy()
            d_state[: len(d_prev_state)] += d_prev_state
            d_prev_state = d_state * update
            d_step = d_input_proj[:, rows]
            np.multiply(
                d_state - d_prev_state, 1 - candidate * candidate, out=d_step[2]
            )
            np.multiply(
                d_prev_state * (1 - update), prev_state - candidate, out=d_step[1]
            )
            d_hidden_proj = d_step[2] * reset
            np.multiply(d_hidden_proj * hidden_proj, 1 - reset, out=d_step[0])
            for gate, d_gate in enumerate((d_step[0], d_step[1], d_hidden_proj)):
                d_recurrent[gate] += prev_state.T @ d_gate
                d_prev_state += d_gate @ w_recurrent_t[gate]
            if restart_mask is not None:
                d_prev_state[restart_mask[rows]] = 0
        gradients[f"{name}.recurrent"] = d_recurrent
        gradients[f"{name}.input"] = embeddings.take(input_ids, axis=0).T @ d_input_proj
        gradients[f"{name}.bias"] = (
            np.ones((1, len(input_ids)), states.dtype) @ d_input_proj
        )
        return sum_rows(
            (d_input_proj @ w_input.mT).sum(axis=0), input_ids, len(embeddings)
        )

    return states, backward


def init_bidirectional_weights(
    rng: np.random.Generator, input_size: int, units: int
) -> Weights:
    return init_gru_weights(rng, "ahead", input_size, units) | init_gru_weights(
        rng, "behind", input_size, units
    )


def bidirectional_gru(
    weights: Weights,
    embeddings: np.ndarray,
    input_ids: np.ndarray,
    packed: PackedSequences,
    learn: bool = False,
) -> tuple[np.ndarray, Backward]:
    """Run a GRU in each direction over the spans in ``packed`` and concatenate the states."""
    packed_ids = input_ids[packed.positions].astype(np.intp)
    reverse_idx = packed.mirror
    fwd_states, backprop_fwd = gru(
        weights, "ahead", embeddings, packed_ids, packed.sizes, learn=learn
    )
    rev_states, backprop_rev = gru(
        weights,
        "behind",
        embeddings,
        packed_ids[reverse_idx],
        packed.sizes,
        learn=learn,
    )

    def backward(d_states: np.ndarray, gradients: Weights) -> np.ndarray:
        d_fwd, d_rev = np.hsplit(d_states, 2)
        return backprop_fwd(d_fwd, gradients) + backprop_rev(
            d_rev[reverse_idx], gradients
        )

    return np.hstack([fwd_states, rev_states.take(reverse_idx, axis=0)]), backward


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function using tanh, which is fast and cannot overflow."""
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1
    out *= 0.5
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of logits to probabilities, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def sum_rows(rows: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum ``rows`` by group id, returning one row for each of the ``num_groups`` groups."""
    sums = [np.bincount(group_ids, column, num_groups) for column in rows.T]
    return np.stack(sums, axis=1, dtype=rows.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place.

    ``paces`` maps weight names to learning rate multipliers.
    """

    def __init__(self, weights: Weights, paces: Mapping[str, float] | None = None):
        self._weights = weights
        self._paces = paces or {}
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient * gradient - mean_sq)
            self._weights[name] -= (
                lr * self._paces.get(name, 1) * mean / (np.sqrt(mean_sq) + 1e-6)
            )

"""Check gradients against finite differences and batched layers against reference loops."""

import numpy as np
import pyarrow as pa
import pytest

from tallylog.llm import arrays, language, neural, toxicity, word_network
from tallylog.llm.word_network import END_TOKEN_ID, WordNetwork


def randomize(weights):
    rng = np.random.default_rng(1)
    weights.update(
        {name: rng.normal(0, 0.5, array.shape) for name, array in weights.items()}
    )


def assert_gradients_correct(weights, loss_fn):
    """Assert that each analytic gradient matches a central difference along a random direction."""
    randomize(weights)
    rng = np.random.default_rng(2)
    gradients = loss_fn()[1]
    assert gradients.keys() == weights.keys()
    for name, array in weights.items():
        perturbation = 1e-6 * rng.normal(size=array.shape)
        array += perturbation
        loss_plus = loss_fn()[0]
        array -= 2 * perturbation
        loss_minus = loss_fn()[0]
        array += perturbation
        analytic_delta = np.sum(gradients[name] * perturbation)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            analytic_delta, rel=1e-3
        ), name


def reference_gru(weights, layer_name, inputs):
    w_input, w_recurrent, bias = (
        weights[f"{layer_name}.{p}"] for p in ("input", "recurrent", "bias")
    )
    state = np.zeros(w_recurrent.shape[-1])
    for vector in inputs:
        input_proj = vector @ w_input + bias[:, 0]
        hidden_proj = state @ w_recurrent
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def test_batched_bidirectional_gru_matches_per_sequence_reference():
    rng = np.random.default_rng(0)
    weights = neural.init_bidirectional_weights(rng, 3, 4)
    embeddings = rng.normal(size=(9, 3))
    token_ids = rng.integers(9, size=20)
    starts = np.array([0, 2, 9, 5])
    lengths = np.array([3, 7, 0, 7])
    packed = neural.PackedSequences(starts, lengths)
    states, _ = neural.bidirectional_gru(weights, embeddings, token_ids, packed)
    for span in (0, 1, 3):
        inputs = embeddings[token_ids[starts[span] : starts[span] + lengths[span]]]
        forward = list(reference_gru(weights, "ahead", inputs))
        backward = list(reference_gru(weights, "behind", inputs[::-1]))[::-1]
        assert states[packed.span == span] == pytest.approx(
            np.hstack([forward, backward])
        )


def test_language_identifier_gradients():
    network = language.train(pa.array(["ab", "cd", "ef"]), ["x", "y", "z"], 3, 0, 0)
    data = arrays.utf8_bytes(pa.array(["some made-up bytes"]))
    packed = neural.PackedSequences(np.array([0, 3, 8]), np.array([4, 9, 6]))
    assert_gradients_correct(
        network.weights, lambda: network.loss(data, packed, np.array([2, 0, 1]))
    )


def test_toxicity_classifier_gradients():
    texts = pa.array(
        [f"red green {n} blue {n + 1} yellow {n + 2}" for n in range(0, 18, 3)]
    )
    network = toxicity.train(texts, np.arange(6) % 2 == 0, 3, 0, 0)
    word_features = network.spell(pa.array(["red", "green", "blue", "unheard"]))
    token_ids = np.random.default_rng(0).integers(4, size=100)
    batch = (
        word_features,
        token_ids,
        np.array([70, 1, 29]),
        np.array([True, False, True]),
    )
    assert_gradients_correct(network.weights, lambda: network.loss(*batch))


def test_language_model_gradients():
    network = WordNetwork.from_counts(np.arange(12, 0, -1), classes=4, units=3, seed=0)
    rng = np.random.default_rng(0)
    inputs = np.arange(14) * 5 % 7
    targets = rng.integers(12, size=14)
    state = rng.normal(size=(3, 3))
    batch_sizes = np.array([3, 3, 3, 3, 2])
    assert_gradients_correct(
        network.weights, lambda: network.loss(inputs, targets, batch_sizes, state)
    )


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_chunked_log_likelihoods_match_full_sequence_reference(monkeypatch, window):
    monkeypatch.setattr(word_network, "_TOKENS_AT_ONCE", window)
    network = WordNetwork.from_counts(np.arange(12, 0, -1), classes=4, units=3, seed=0)
    weights = network.weights
    starts = network.class_starts
    randomize(weights)
    rng = np.random.default_rng(0)
    texts = [[*rng.integers(1, 12, size), END_TOKEN_ID] for size in (5, 0, 60, 5)]

    def compute_token_probs(state):
        class_exp, member_exp = (
            np.exp(weights[n] @ [*state, 1]) for n in ("classes", "members")
        )
        scale = class_exp / class_exp.sum() / np.add.reduceat(member_exp, starts[:-1])
        return member_exp * np.repeat(scale, np.diff(starts))

    def compute_log_likelihood(text):
        states = reference_gru(
            weights, "gru", weights["inputs"][[END_TOKEN_ID, *text[:-1]]]
        )
        return sum(
            np.log(compute_token_probs(state)[token_id])
            for state, token_id in zip(states, text)
        )

    actual = network.log_likelihoods(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert actual == pytest.approx([compute_log_likelihood(text) for text in texts])

import numpy as np
import pytest

from skylull.llm.attention import (
    PADDING_SYMBOL,
    Network,
    NetworkConfig,
    Trainer,
    Windows,
)
from skylull.llm.ragged import Ragged

VOCAB_SIZE = 11
NETWORK = Network(NetworkConfig(width=6, window=7, stride=4), (0, 1, 4, VOCAB_SIZE))


@pytest.fixture
def flat() -> np.ndarray:
    size = len(NETWORK.initial_weights(np.ones(VOCAB_SIZE)))
    return np.random.default_rng(0).normal(0, 0.7, size)


def make_windows(*sequences, shape=NETWORK.shape) -> np.ndarray:
    return next(
        Windows.over(Ragged.from_rows(sequences, np.int32), shape).batches(10**6)
    )


def reference_log_probability(weights, context: list[int], target: int) -> float:
    """Compute one symbol's log probability given only the preceding symbols in its window."""

    def softmax(scores):
        return np.exp(scores) / np.exp(scores).sum()

    embeddings = weights["embedding"][context]
    input_state = embeddings[-1] + weights["preceding"][context[-2]]
    position_bias = weights["distance"][: len(context)][::-1]
    attention = softmax(embeddings @ (input_state @ weights["query"]) + position_bias)
    hidden = np.append(
        np.tanh(input_state + attention @ embeddings @ weights["value"])[:-1], 1
    )
    class_id = np.searchsorted(NETWORK.class_bounds, target, "right") - 1
    start, end = NETWORK.class_bounds[class_id : class_id + 2]
    within_class_prob = softmax(weights["symbols"][start:end] @ hidden)[target - start]
    return np.log(softmax(weights["classes"] @ hidden)[class_id] * within_class_prob)


def test_overlapping_windows_predict_every_symbol_once():
    sequences = [list(range(length)) for length in (1, 3, 4, 5, 30)]
    targets = make_windows(*sequences)[:, -4:]
    assert targets[targets != PADDING_SYMBOL].tolist() == sum(sequences, [])
    assert make_windows(sequences[-1])[2].tolist() == [4, 5, 6, 7, 8, 9, 10, 11]


def test_batched_masked_attention_matches_reference(flat):
    weights = NETWORK.unpack(flat)
    sequence = np.random.default_rng(1).integers(0, VOCAB_SIZE, 22).tolist()
    padded = [PADDING_SYMBOL] * 4 + sequence
    expected = [
        reference_log_probability(
            weights, padded[position // 4 * 4 : position + 4], symbol
        )
        for position, symbol in enumerate(sequence)
    ]
    actual = NETWORK.log_probabilities(weights, make_windows(sequence))
    assert actual.ravel() == pytest.approx([*expected, 0, 0])


def test_next_symbol_probabilities_sum_to_one(flat):
    windows = make_windows(*([3, 9, symbol] for symbol in range(VOCAB_SIZE)))
    log_probs = NETWORK.log_probabilities(NETWORK.unpack(flat), windows)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)


@pytest.mark.parametrize("layer", ["query", "classes", "symbols"])
def test_large_weights_do_not_overflow(flat, layer):
    flat = flat.astype(np.float32)
    weights = NETWORK.unpack(flat)
    gradient = 0 * flat
    windows = make_windows(range(VOCAB_SIZE))
    weights[layer] *= 1000
    NETWORK.fill_gradient(weights, windows, NETWORK.unpack(gradient))
    assert np.isfinite(NETWORK.log_probabilities(weights, windows)).all()
    assert np.isfinite(gradient).all()


def test_gradient_matches_finite_differences(flat):
    rng = np.random.default_rng(2)
    windows = make_windows(*(rng.integers(0, VOCAB_SIZE, length) for length in (2, 13)))
    gradient = np.zeros_like(flat)
    NETWORK.fill_gradient(NETWORK.unpack(flat), windows, NETWORK.unpack(gradient))

    def loss(params):
        return -NETWORK.log_probabilities(NETWORK.unpack(params), windows).sum()

    expected = [
        (loss(flat + step) - loss(flat - step)) / 2e-6
        for step in np.eye(len(flat)) * 1e-6
    ]
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_attention_learns_to_copy_from_five_positions_back():
    rng = np.random.default_rng(3)
    network = Network(NetworkConfig(width=16, window=12, stride=6), (0, 4, 8))
    trainer = Trainer(network, network.initial_weights(np.ones(8)))

    def make_batch():
        return make_windows(
            *np.tile(rng.integers(0, 8, (30, 5)), 6), shape=network.shape
        )

    for _ in range(300):
        trainer.step(make_batch(), 0.03)
    log_probs = network.log_probabilities(network.unpack(trainer.weights), make_batch())
    assert np.exp(log_probs.reshape(30, 30)[:, 5:].mean()) > 0.9

"""A small causal self-attention language model with manual backpropagation in NumPy.

Each position embeds its last two symbols, forms a query, and attends causally within its window,
with a learned relative position bias. With a single full-width head, the key projection is merged
into the query projection and the output projection into the value projection. After a residual
connection and a tanh, a two-level hierarchical softmax predicts the next symbol: first its class,
then the symbol within that class. This gives a normalized distribution at a fraction of the cost of
a full softmax.

Texts are split into overlapping windows. Each window predicts only its last ``stride`` symbols and
uses the rest as context, so every symbol is predicted exactly once regardless of text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf, log, prod, sqrt
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skylull.llm.ragged import Ragged, lengths_to_offsets, ranges

# Pads both ends of a text. It maps to the last embedding row and is never a prediction target.
PADDING_SYMBOL = -1
# Logits are converted to base 2 first, because np.exp2 is twice as fast as np.exp.
_BITS_PER_NAT = 1 / log(2)
_MAX_BITS = 30 * _BITS_PER_NAT

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    ``width`` must be even. Each prediction has more than ``window - stride`` symbols of context.
    """

    width: int = 16
    window: int = 32
    stride: int = 24


@dataclass(frozen=True)
class Windows:
    """Sliding windows over texts. Each row contains a window's inputs plus the next symbol."""

    stream: np.ndarray
    starts: Ragged
    size: int

    @classmethod
    def over(cls, texts: Ragged, config: NetworkConfig) -> "Windows":
        left_padding = config.window - config.stride + 1
        counts = -(-texts.lengths // config.stride)
        offsets = lengths_to_offsets(left_padding + counts * config.stride)
        stream = np.full(offsets[-1], PADDING_SYMBOL, np.int32)
        for start, text in zip((offsets + left_padding).tolist(), texts):
            stream[start : start + len(text)] = text
        starts = (
            np.repeat(offsets[:-1], counts) + ranges(0 * counts, counts) * config.stride
        )
        return cls(
            stream, Ragged(starts, lengths_to_offsets(counts)), config.window + 1
        )

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[np.ndarray]:
        starts = rng.permutation(self.starts.values) if rng else self.starts.values
        all_windows = sliding_window_view(self.stream, self.size)
        return (
            all_windows[batch]
            for batch in np.array_split(starts, -(-len(starts) // batch_size))
        )


class _ForwardCache(NamedTuple):
    """Forward-pass activations saved for the backward pass."""

    embedded: np.ndarray
    own: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Network:
    """The model architecture. Weights are one flat vector, and each class is a range of symbols."""

    shape: NetworkConfig
    class_bounds: tuple[int, ...]

    def initial_weights(self, symbol_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize small random weights, with output biases set from the symbol frequencies."""
        size = sum(map(prod, self._tensors.values()))
        flat = np.random.default_rng(seed).standard_normal(size, np.float32)
        flat *= self.shape.width**-0.5
        weights = self.unpack(flat)
        weights["query"] *= 0.1
        weights["distance"][:] = -0.05 * np.arange(self.shape.window)
        class_counts = np.add.reduceat(symbol_counts, self.class_bounds[:-1])
        within_class_probs = symbol_counts / class_counts[self._class_of[:-1]]
        priors = class_counts / class_counts.sum(), within_class_probs
        for name, prior in zip(("classes", "symbols"), priors):
            weights[name] *= 0.1
            weights[name][:, -1] = np.log(prior)
        return flat

    def unpack(self, flat: np.ndarray) -> Weights:
        """Split a flat weight or gradient vector into named tensor views."""
        parts = np.split(
            flat, np.cumsum([prod(shape) for shape in self._tensors.values()])
        )
        return {
            name: part.reshape(self._tensors[name])
            for name, part in zip(self._tensors, parts)
        }

    def log_probabilities(self, weights: Weights, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target in each window, or 0 for padding."""
        hidden = self._attend(weights, windows[:, :-1]).hidden
        class_softmax, symbol_softmax = self._choices(weights, hidden, windows)
        return class_softmax.log_probabilities() + symbol_softmax.log_probabilities()

    def fill_gradient(
        self, weights: Weights, windows: np.ndarray, gradient: Weights
    ) -> None:
        """Backpropagate the summed negative log-likelihood into the pre-zeroed ``gradient``."""
        inputs = windows[:, :-1]
        state = self._attend(weights, inputs)
        class_softmax, symbol_softmax = self._choices(weights, state.hidden, windows)
        d_preactivation = symbol_softmax.back(gradient)
        d_preactivation += class_softmax.back(gradient)
        # From here on, reuse buffers that are no longer needed and are still in the CPU cache.
        tanh_grad = np.square(state.hidden, out=state.hidden)
        d_preactivation *= np.subtract(1, tanh_grad, out=tanh_grad)
        gradient["value"] += _sum_outer_products(state.mixed, d_preactivation)

        d_context = _blocked_matmul(
            d_preactivation, weights["value"].T.copy(), out=tanh_grad
        )
        d_scores = d_context @ state.keys
        d_scores -= _row_sums(np.multiply(d_context, state.mixed, out=state.mixed))
        d_scores *= state.attention
        d_embedded = state.keys.reshape(state.embedded.shape)
        np.matmul(state.attention.swapaxes(1, 2), d_context, out=d_embedded)
        np.add.at(
            gradient["distance"], self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = np.matmul(d_scores, state.embedded, out=d_context)
        gradient["query"] += _sum_outer_products(state.own, d_queries)

        queries = _blocked_matmul(state.own, weights["query"], out=state.mixed)
        d_embedded += np.matmul(d_scores.swapaxes(1, 2), queries, out=state.embedded)
        d_query_input = _blocked_matmul(
            d_queries, weights["query"].T.copy(), out=queries
        )
        d_query_input += d_preactivation
        d_embedded[:, -self.shape.stride :] += d_query_input
        _scatter_add_rows(gradient["embedding"], inputs, d_embedded)
        _scatter_add_rows(
            gradient["preceding"], inputs[:, -self.shape.stride - 1 : -1], d_query_input
        )

    def _attend(self, weights: Weights, inputs: np.ndarray) -> _ForwardCache:
        """Compute causal attention for the last ``stride`` positions of each window in a batch."""
        query_input = _rows(
            weights["preceding"], inputs[:, -self.shape.stride - 1 : -1]
        )
        embedded = _rows(weights["embedding"], inputs)
        query_input += embedded[:, -self.shape.stride :]
        keys = embedded.swapaxes(1, 2).copy()

        queries = _blocked_matmul(query_input, weights["query"] * _BITS_PER_NAT)
        attention = _odds(queries @ keys)
        attention *= np.exp(weights["distance"][self._distances]) * (
            self._distances >= 0
        )
        attention *= 1 / _row_sums(attention)
        context = np.matmul(attention, embedded, out=queries)

        hidden = _blocked_matmul(context, weights["value"])
        hidden += query_input
        np.tanh(hidden, out=hidden)
        hidden[..., -1] = 1
        return _ForwardCache(embedded, query_input, keys, attention, context, hidden)

    def _choices(
        self, weights: Weights, hidden: np.ndarray, windows: np.ndarray
    ) -> tuple["_ClassChoice", "_SymbolChoice"]:
        targets = windows[:, -self.shape.stride :].astype(np.intp)
        classes = self._class_of.take(targets)
        symbol_softmax = _SymbolChoice(
            weights, self.class_bounds, hidden, targets, classes
        )
        return _ClassChoice(weights, hidden, classes), symbol_softmax

    @cached_property
    def _tensors(self) -> dict[str, tuple[int, ...]]:
        """Weight shapes by name. The last hidden unit is fixed at 1 to provide the output bias."""
        width = self.shape.width
        return {
            "embedding": (self.class_bounds[-1] + 1, width),
            "preceding": (self.class_bounds[-1] + 1, width),
            "query": (width, width),
            "value": (width, width),
            "distance": (self.shape.window,),
            "classes": (len(self.class_bounds) - 1, width),
            "symbols": (self.class_bounds[-1], width),
        }

    @cached_property
    def _class_of(self) -> np.ndarray:
        """Symbol-to-class lookup table. ``PADDING_SYMBOL`` maps to itself."""
        sizes = np.diff(self.class_bounds)
        return np.append(
            np.repeat(np.arange(len(sizes)), sizes), PADDING_SYMBOL
        ).astype(np.int16)

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative distances (query position minus key position). Negative values are masked."""
        positions = np.arange(self.shape.window)
        return positions[-self.shape.stride :, None] - positions


class _ClassChoice:
    """Softmax over classes at each position. Not reusable after ``back`` overwrites its state."""

    def __init__(
        self, weights: Weights, hidden: np.ndarray, classes: np.ndarray
    ) -> None:
        self._layer = weights["classes"]
        self._hidden = hidden
        self._counts = classes != PADDING_SYMBOL
        base2_weights = self._layer.T.copy() * _BITS_PER_NAT
        # Hidden activations are in [-1, 1], so the weights alone bound the logits.
        self._odds = _odds(
            _blocked_matmul(hidden, base2_weights),
            np.abs(base2_weights).sum(axis=0).max(),
        )
        self._totals = _row_sums(self._odds)[..., 0]
        row_starts = np.arange(0, self._odds.size, len(self._layer)).reshape(
            classes.shape
        )
        self._chosen = row_starts + classes * self._counts

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen) / self._totals) * self._counts

    def back(self, gradient: Weights) -> np.ndarray:
        """Accumulate the layer's gradient and return the gradient with respect to ``hidden``."""
        np.subtract.at(self._odds.ravel(), self._chosen.ravel(), self._totals.ravel())
        self._odds *= (self._counts / self._totals)[..., None]
        gradient["classes"] += _sum_outer_products(self._odds, self._hidden)
        return _blocked_matmul(self._odds, self._layer)


class _SymbolChoice:
    """Softmax over the symbols in the target's class, at each position with a non-padding target.

    Positions are sorted by class, so each class needs only one matrix multiplication. Not reusable
    after ``back`` overwrites its state.
    """

    def __init__(
        self,
        weights: Weights,
        class_bounds: Sequence[int],
        hidden: np.ndarray,
        targets: np.ndarray,
        classes: np.ndarray,
    ) -> None:
        class_offsets = np.array(class_bounds)
        order = classes.ravel().argsort(kind="stable")
        row_offsets = classes.take(order).searchsorted(
            np.arange(len(class_offsets), dtype=classes.dtype)
        )
        positions, row_offsets = order[row_offsets[0] :], row_offsets - row_offsets[0]
        ranks = np.arange(len(positions))
        # Padding positions all map to an extra trailing index, where the results are zero.
        self._ranks = np.full(classes.shape, len(positions))
        self._ranks.ravel()[positions] = ranks
        self._layer = weights["symbols"]
        self._hidden = _rows(hidden.reshape(classes.size, -1), positions)

        counts = row_offsets[1:] - row_offsets[:-1]
        block_offsets = lengths_to_offsets(
            counts * (class_offsets[1:] - class_offsets[:-1])
        )
        self._odds, self._totals = (
            np.empty(ends[-1], hidden.dtype) for ends in (block_offsets, row_offsets)
        )
        self._blocks = [
            (
                slice(*symbols),
                slice(first, last),
                self._odds[start:stop].reshape(-1, last - first),
            )
            for symbols, (first, last), (start, stop) in zip(
                pairwise(class_bounds),
                pairwise(row_offsets.tolist()),
                pairwise(block_offsets.tolist()),
            )
            if last > first
        ]
        base2_weights = self._layer * _BITS_PER_NAT
        for symbols, rows, block in self._blocks:
            base2_weights[symbols].dot(self._hidden[rows].T, out=block)
        _odds(self._odds)
        ones = np.ones(len(self._layer), hidden.dtype)
        for symbols, rows, block in self._blocks:
            ones[symbols].dot(block, out=self._totals[rows])

        base_offsets = (
            block_offsets[:-1] - class_offsets[:-1] * counts - row_offsets[:-1]
        )
        self._chosen = targets.take(positions) * counts.repeat(counts)
        self._chosen += base_offsets.repeat(counts) + ranks

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.zeros(len(self._totals) + 1, self._totals.dtype)
        np.log(self._odds.take(self._chosen) / self._totals, out=log_probs[:-1])
        return log_probs.take(self._ranks)

    def back(self, gradient: Weights) -> np.ndarray:
        """Write the layer's gradient and return the gradient with respect to ``hidden``."""
        np.subtract.at(self._odds, self._chosen, self._totals)
        scales = 1 / self._totals
        d_hidden = np.empty(
            (len(self._hidden) + 1, self._hidden.shape[1]), self._hidden.dtype
        )
        d_hidden[-1] = 0
        for symbols, rows, block in self._blocks:
            block *= scales[rows]
            block.dot(self._hidden[rows], out=gradient["symbols"][symbols])
            block.T.dot(self._layer[symbols], out=d_hidden[rows])
        return _rows(d_hidden, self._ranks)


class Trainer:
    """Trains a copy of the weights on mini-batches using the Adam optimizer."""

    def __init__(self, network: Network, weights: np.ndarray) -> None:
        self.weights = weights.copy()
        self._network = network
        self._gradient, self._sum, self._squares = np.zeros(
            (3, len(weights)), weights.dtype
        )
        self._views = network.unpack(self.weights), network.unpack(self._gradient)
        self._steps = 0

    def step(self, windows: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # A small epsilon keeps the moments from decaying into subnormal floats, which are very slow.
        self._gradient.fill(1e-12)
        self._network.fill_gradient(self._views[0], windows, self._views[1])
        # Store both moments as decaying sums, and reuse the gradient buffer as scratch space.
        self._sum *= 0.9
        self._sum += self._gradient
        self._squares *= 0.99
        self._squares += np.square(self._gradient, out=self._gradient)
        mean_scale = 0.1 / (1 - 0.9**self._steps)
        rms_scale = sqrt(0.01 / (1 - 0.99**self._steps))
        update = np.sqrt(self._squares, out=self._gradient)
        update += 0.01 / rms_scale
        np.divide(self._sum, update, out=update)
        update *= learning_rate * mean_scale / rms_scale
        self.weights -= update


def _odds(logits: np.ndarray, abs_bound: float = inf) -> np.ndarray:
    """Compute ``2 ** logits`` in place. Clipping prevents overflow without subtracting the max.

    ``abs_bound`` is an upper bound on the logits' absolute values. The logits are scanned for
    out-of-range values only if it exceeds ``_MAX_BITS``.
    """
    if (
        abs_bound > _MAX_BITS
        and max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_BITS
    ):
        logits.clip(-_MAX_BITS, _MAX_BITS, out=logits)
    return np.exp2(logits, out=logits)


def _rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, axis=0, mode="wrap")


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Compute ``table[indices] += rows``, accumulating over duplicate indices.

    Pairs of floats are viewed as complex numbers, which is twice as fast.
    """
    dtype = np.result_type(table, np.complex64)
    indices = indices.astype(np.intp).ravel()
    for column, updates in zip(
        table.view(dtype).T, rows.reshape(len(indices), -1).view(dtype).T
    ):
        np.add.at(column, indices, updates)


def _blocked_matmul(
    array: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``array @ matrix`` in row blocks, which is faster than per window or all at once."""
    batch_size, seq_len, _ = array.shape
    if out is None:
        out = np.empty((batch_size, seq_len, matrix.shape[1]), array.dtype)
    np.matmul(
        array.reshape(seq_len, batch_size, -1),
        matrix,
        out=out.reshape(seq_len, batch_size, -1),
    )
    return out


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.swapaxes(1, 2) @ right).sum(axis=0)


def _row_sums(array: np.ndarray) -> np.ndarray:
    """Sum over the last axis using matmul, which is much faster than ``sum`` for a short axis."""
    ones = np.ones(array.shape[-1], array.dtype)
    return (array.reshape(-1, len(ones)) @ ones).reshape(*array.shape[:-1], 1)

"""NumPy implementation of a GRU language model with a class-factored softmax.

Token ids are assigned so that each class is a contiguous range, and id 0 marks the end of a
document. A batch of sequences is processed in parallel, one window at a time. The hidden state
carries over between windows and is reset only after the end of a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import cycle, pairwise

import numpy as np

END = 0
TRAINING_WINDOW = 16
SCORING_WINDOW = 64
MIN_LANES, MAX_LANES = 16, 512
# The batch size (number of lanes) is chosen to give roughly this many updates per stream.
UPDATES_PER_STREAM = 128
# Number of targets per softmax block, small enough to keep the arrays in the CPU cache.
SOFTMAX_BLOCK = 2048
# Logits up to this magnitude can be exponentiated in float32 without subtracting the max first.
SAFE_LOGIT = 60


class Gru:
    """GRU architecture. Parameters are stored in one flat vector so replicas can be averaged."""

    def __init__(self, frequencies: np.ndarray, hidden: int, classes: int):
        """Bin tokens into classes with roughly equal sums of square-root frequencies."""
        self._frequencies = frequencies
        self._hidden = hidden
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) * classes // sqrt_freqs.sum()
        ).astype(int)
        _, starts, class_of = np.unique(bins, return_index=True, return_inverse=True)
        self._starts = [*starts.tolist(), len(bins)]
        self._class_of = class_of.astype(np.int16)
        self._recurrent_rows = np.r_[: 2 * hidden, 3 * hidden : 4 * hidden]
        self._shapes = {
            "embedding": (len(bins), hidden),
            "input": (3 * hidden, hidden),
            "recurrent": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "class": (len(starts), hidden),
            "class_bias": (len(starts), 1),
            "symbol": (len(bins), hidden),
            "symbol_bias": (len(bins), 1),
        }

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialize random embeddings and gates, and a unigram-distribution output layer."""
        parameters = np.zeros(sum(a * b for a, b in self._shapes.values()), np.float32)
        weights = self._views(parameters)
        rng = np.random.default_rng(seed)
        for name in ("embedding", "input", "recurrent"):
            weights[name][:] = rng.normal(0, self._hidden**-0.5, weights[name].shape)
        # Spread the update gate biases so the units start with time scales from very short to long.
        weights["gate_bias"][: self._hidden, 0] = np.linspace(-1, 3, self._hidden)
        class_freqs = np.bincount(self._class_of, self._frequencies)
        weights["class_bias"][:, 0] = np.log(class_freqs / class_freqs.sum())
        weights["symbol_bias"][:, 0] = np.log(
            self._frequencies / class_freqs[self._class_of]
        )
        return parameters

    def train(
        self,
        parameters: np.ndarray,
        streams: Iterable[np.ndarray],
        learning_rate: float,
    ) -> int:
        """Update the parameters in place with one Adam step per window; return the token count."""
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        n_steps = n_tokens = 0
        for stream in streams:
            n_tokens += len(stream)
            batch_size = len(stream) // (TRAINING_WINDOW * UPDATES_PER_STREAM)
            batch_size = min(max(batch_size, MIN_LANES), MAX_LANES)
            padded = np.concatenate(
                (stream, np.full(-len(stream) % batch_size, -1, stream.dtype))
            )
            state = np.zeros((self._hidden, batch_size), parameters.dtype)
            for inputs, targets in _iter_windows(
                padded.reshape(batch_size, -1), TRAINING_WINDOW
            ):
                gradient = np.zeros_like(parameters)
                _, state = self.window(parameters, state, inputs, targets, gradient)
                gradient /= targets.size
                n_steps += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                step_size = (
                    learning_rate * (1 - 0.99**n_steps) ** 0.5 / (1 - 0.9**n_steps)
                )
                parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
        return n_tokens

    def log_likelihoods(self, parameters: np.ndarray, stream: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood. Documents never span batch rows."""
        documents = np.split(stream, np.flatnonzero(stream == END)[:-1] + 1)
        batch, positions = _pack_sequences(documents)
        state = np.zeros((self._hidden, len(batch)), parameters.dtype)
        chunks = []
        for inputs, targets in _iter_windows(batch, SCORING_WINDOW):
            log_probs, state = self.window(parameters, state, inputs, targets)
            chunks.append(log_probs.T)
        log_probs = np.concatenate(chunks, axis=1)
        return np.array(
            [log_probs[position].sum(dtype=np.float64) for position in positions]
        )

    def window(
        self,
        parameters: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of targets shaped (step, batch) and the final hidden state.

        If given, ``gradient`` must be zeroed and receives the gradient of the summed loss, ignoring
        padding targets (-1). Backpropagation is truncated at the start of the window.
        """
        weights, hidden, (n_steps, batch_size) = (
            self._views(parameters),
            self._hidden,
            inputs.shape,
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2; fold the inner division into the weight matrix.
        cell = self._cell(weights)
        cell[: 2 * hidden] /= 2
        state_mask = (inputs != END).astype(cell.dtype)
        cell_inputs = np.ones((n_steps, 2 * hidden + 1, batch_size), cell.dtype)
        states = np.ones((n_steps, batch_size, hidden + 1), cell.dtype)
        tape = np.empty(
            (1 if gradient is None else n_steps, 4, hidden, batch_size), cell.dtype
        )
        for step, (cell_input, activations) in enumerate(zip(cell_inputs, cycle(tape))):
            prev_state = np.multiply(state, state_mask[step], out=cell_input[:hidden])
            cell_input[hidden:-1] = weights["embedding"].take(inputs[step], axis=0).T
            np.matmul(cell, cell_input, out=activations.reshape(-1, batch_size))
            gates = np.tanh(activations[:2], out=activations[:2])
            gates += 1
            gates *= 0.5
            update, reset, candidate, recurrent = activations
            recurrent *= reset
            candidate += recurrent
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= update
            state += candidate
            states[step, :, :hidden] = state.T

        if gradient is None:
            return self._output(weights, states, targets, None)[0], state
        grads = self._views(gradient)
        log_probs, d_states = self._output(weights, states, targets, grads)
        self._propagate_back(
            weights, inputs, zip(state_mask, cell_inputs, tape, d_states), grads
        )
        return log_probs, state

    def _cell(self, weights: dict) -> np.ndarray:
        """Build the fused matrix: (state, embedding, 1) -> (update, reset, candidate, recurrent)."""
        hidden = self._hidden
        cell = np.zeros((4 * hidden, 2 * hidden + 1), weights["input"].dtype)
        cell[self._recurrent_rows, :hidden] = weights["recurrent"]
        cell[:-hidden, hidden:-1], cell[:-hidden, -1:] = (
            weights["input"],
            weights["gate_bias"],
        )
        return cell

    def _propagate_back(
        self, weights: dict, inputs: np.ndarray, steps: Iterable[tuple], grads: dict
    ) -> None:
        """Backpropagate hidden state gradients through a window to the cell and embedding weights."""
        cell = self._cell(weights)
        hidden = self._hidden
        batch_size = inputs.shape[1]
        d_cell = np.zeros_like(cell)
        d_preactivations = np.empty((4 * hidden, batch_size), cell.dtype)
        d_update, d_reset, d_candidate, d_recurrent = np.split(d_preactivations, 4)
        d_embedded = np.empty((hidden, *inputs.shape), cell.dtype)
        d_state = np.zeros((hidden, batch_size), cell.dtype)
        for step, (state_mask, cell_input, activations, d_output) in reversed(
            list(enumerate(steps))
        ):
            update, reset, candidate, recurrent = activations
            d_state += d_output.T
            d_carry = d_state * update
            d_tanh = d_state - d_carry
            np.multiply(d_tanh, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_tanh * update, cell_input[:hidden] - candidate, out=d_update)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_candidate - d_recurrent, recurrent, out=d_reset)
            d_cell += d_preactivations @ cell_input.T
            d_cell_input = cell[:, :-1].T @ d_preactivations
            d_embedded[:, step] = d_cell_input[hidden:]
            d_state = (d_carry + d_cell_input[:hidden]) * state_mask
        grads["recurrent"][:] = d_cell[self._recurrent_rows, :hidden]
        grads["input"][:], grads["gate_bias"][:] = (
            d_cell[:-hidden, hidden:-1],
            d_cell[:-hidden, -1:],
        )
        for unit, d_unit in enumerate(d_embedded.reshape(hidden, -1)):
            grads["embedding"][:, unit] = np.bincount(
                inputs.ravel(), d_unit, len(self._class_of)
            )

    def _output(
        self, weights: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(token | class), plus state gradients if ``grads`` is given.

        Each state vector ends in a constant 1 for the bias term.
        """

        def log_softmax(
            layer: str, rows: slice, block: slice, labels: np.ndarray
        ) -> np.ndarray:
            matrix = layers[layer][rows]
            logits = matrix @ sorted_states[block].T
            if may_overflow:
                logits -= logits.max(axis=0)
            target_indices = labels * len(labels) + np.arange(len(labels))
            target_logits = logits.take(target_indices)
            scores = np.exp(logits, out=logits)
            normalizers = scores.sum(axis=0)
            if grads:
                scores *= 1 / normalizers
                scores.ravel()[target_indices] -= 1
                d_matrix = scores @ sorted_states[block]
                grads[layer][rows] += d_matrix[:, :-1]
                grads[f"{layer}_bias"][rows] += d_matrix[:, -1:]
                d_sorted_states[block] += scores.T @ weights[layer][rows]
            return target_logits - np.log(normalizers)

        layers = {
            n: np.hstack((weights[n], weights[f"{n}_bias"]))
            for n in ("class", "symbol")
        }
        # States lie in [-1, 1], so a row's L1 norm bounds its logits.
        may_overflow = any(
            np.abs(layer).sum(axis=1).max() > SAFE_LOGIT for layer in layers.values()
        )

        # Sort so that each class's targets are contiguous. Padding sorts first and is skipped.
        classes = np.where(targets < 0, -1, self._class_of[targets]).ravel()
        order = np.argsort(classes, kind="stable")
        classes = classes[order].astype(np.intp)
        tokens = targets.ravel()[order].astype(np.intp)
        sorted_states = states.reshape(len(order), -1).take(order, axis=0)
        d_sorted_states = (
            np.zeros((len(order), self._hidden), states.dtype) if grads else None
        )
        bounds = classes.searchsorted(np.arange(len(self._starts))).tolist()

        log_probs = np.zeros(len(order), states.dtype)
        for block in _blocks(bounds[0], len(order)):
            log_probs[block] = log_softmax("class", slice(None), block, classes[block])
        for (first, last), (start, end) in zip(
            pairwise(self._starts), pairwise(bounds)
        ):
            for block in _blocks(start, end) if last - first > 1 else ():
                log_probs[block] += log_softmax(
                    "symbol", slice(first, last), block, tokens[block] - first
                )

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        d_states = (
            d_sorted_states.take(inverse, axis=0).reshape(*targets.shape, -1)
            if grads
            else None
        )
        return log_probs[inverse].reshape(targets.shape), d_states

    def _views(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        views, start = {}, 0
        for name, (rows, columns) in self._shapes.items():
            views[name] = vector[start : start + rows * columns].reshape(rows, columns)
            start += rows * columns
        return views


def _blocks(start: int, end: int) -> list[slice]:
    return [
        slice(i, min(i + SOFTMAX_BLOCK, end)) for i in range(start, end, SOFTMAX_BLOCK)
    ]


def _iter_windows(
    batch: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield inputs and targets shaped (step, batch) from a batch-major array padded with -1."""
    inputs = np.concatenate(
        ([END], np.maximum(batch.ravel()[:-1], END)), dtype=batch.dtype
    )
    inputs = inputs.reshape(batch.shape)
    for start in range(0, batch.shape[1], window_size):
        steps = slice(start, start + window_size)
        yield inputs[:, steps].T.astype(np.intp, order="C"), batch[:, steps].T.copy()


def _pack_sequences(
    documents: list[np.ndarray],
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Pack whole documents into rows of similar length; return the batch and their positions."""
    lengths = [len(document) for document in documents]
    row_heap = [(0, row) for row in range(min(sum(lengths) // max(lengths), MAX_LANES))]
    positions = [None] * len(documents)
    for doc_idx in sorted(range(len(documents)), key=lengths.__getitem__, reverse=True):
        offset, row = row_heap[0]
        positions[doc_idx] = row, slice(offset, offset + lengths[doc_idx])
        heapq.heapreplace(row_heap, (offset + lengths[doc_idx], row))
    batch = np.full((len(row_heap), max(row_heap)[0]), -1, documents[0].dtype)
    for position, document in zip(positions, documents):
        batch[position] = document
    return batch, positions

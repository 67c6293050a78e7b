"""A character-level bidirectional LSTM for sequence tagging, with forward and backward passes.

Arrays are time-major, with the batch of windows on the last axis. Both directions are computed in a single matrix
multiplication, so each time step takes only a few operations on contiguous memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ForwardCache:
    """Activations from a forward pass. ``inputs`` stacks each step's embedding, bias input and prior hidden state."""

    symbols: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


@dataclass
class BiLstm:
    """A bidirectional LSTM with an embedding layer and a linear output layer.

    Shapes: ``embedding`` [embed_dim, symbol], ``recurrent`` [direction, gate, input], ``readout`` [direction, tag, unit].
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray

    @staticmethod
    def untrained(
        vocab_size: int,
        embed_dim: int,
        hidden_dim: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        input_dim = embed_dim + 1 + hidden_dim
        recurrent = sample_normal(0.5 / input_dim**0.5, 2, 4 * hidden_dim, input_dim)
        # Use a positive forget gate bias so that gradients propagate across a whole span early in training.
        recurrent[:, hidden_dim : 2 * hidden_dim, embed_dim] = 0.7
        return BiLstm(
            sample_normal(1.0, embed_dim, vocab_size),
            recurrent,
            sample_normal(0.2, 2, num_tags, 1 + hidden_dim),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.readout]

    def forward(
        self, symbols: np.ndarray, for_training: bool = False
    ) -> tuple[np.ndarray, ForwardCache]:
        """Compute scores [time, tag, window] for symbols [time, window].

        Per-step gates and cell states are only cached when ``for_training`` is set.
        """
        (seq_len, batch_size), embed_dim, hidden_dim = (
            symbols.shape,
            len(self.embedding),
            self.recurrent.shape[1] // 4,
        )
        inputs = np.empty(
            (seq_len + 1, 2, embed_dim + 1 + hidden_dim, batch_size), np.float32
        )
        embedded = self.embedding.take(symbols, axis=1).transpose(1, 0, 2)
        inputs[:-1, 0, :embed_dim], inputs[:-1, 1, :embed_dim] = (
            embedded,
            embedded[::-1],
        )
        inputs[:, :, embed_dim], inputs[0, :, embed_dim + 1 :] = 1, 0
        gates = np.empty(
            (seq_len if for_training else 0, 2, 4 * hidden_dim, batch_size), np.float32
        )
        cells = np.zeros((len(gates) + 1, 2, hidden_dim, batch_size), np.float32)

        step_gates = np.empty(gates.shape[1:], np.float32)
        cell = cells[0].copy()
        sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = step_gates[
            :, : 3 * hidden_dim
        ], _split_gates(step_gates)
        for step, (step_input, hidden) in enumerate(
            zip(inputs, inputs[1:, :, embed_dim + 1 :])
        ):
            np.tanh(
                np.matmul(self.recurrent, step_input, out=step_gates), out=step_gates
            )
            # (1 + tanh(x)) / 2 equals sigmoid(2x), so one tanh call covers all four gates.
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell *= forget_gate
            cell += input_gate * candidate
            np.multiply(output_gate, np.tanh(cell), out=hidden)
            if for_training:
                gates[step], cells[step + 1] = step_gates, cell

        scores = self.readout[0] @ inputs[1:, 0, embed_dim:]
        scores += (self.readout[1] @ inputs[1:, 1, embed_dim:])[::-1]
        return scores, ForwardCache(symbols, inputs, gates, cells)

    def gradients(self, cache: ForwardCache, d_scores: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the score gradients through time and return the loss gradient for each of ``weights``."""
        embed_dim = len(self.embedding)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.readout.swapaxes(1, 2)[:, 1:] @ d_scores
        input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates)
        tanh_cells = np.tanh(cache.cells[1:])
        d_hidden_d_cell = output_gate * (1 - tanh_cells**2)

        d_gates = 2 * cache.gates * (1 - cache.gates)
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(d_gates)
        d_input_gate *= candidate
        d_forget_gate *= cache.cells[:-1]
        d_output_gate *= tanh_cells
        d_candidate[...] = input_gate * (1 - candidate**2)

        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(1, 2))
        d_inputs = np.zeros_like(cache.inputs)
        d_cell = np.zeros_like(cache.cells[0])
        for step in reversed(range(len(d_gates))):
            d_hidden = d_outputs[step] + d_inputs[step + 1, :, embed_dim + 1 :]
            d_cell += d_hidden * d_hidden_d_cell[step]
            d_output_gate[step] *= d_hidden
            for d_gate in (d_input_gate, d_forget_gate, d_candidate):
                d_gate[step] *= d_cell
            np.matmul(recurrent_t, d_gates[step], out=d_inputs[step])
            d_cell *= forget_gate[step]

        d_embedded = (
            d_inputs[:-1, 0, :embed_dim] + d_inputs[:-1, 1, :embed_dim][::-1]
        ).swapaxes(0, 1)
        symbols = cache.symbols.ravel()
        vocab_size = self.embedding.shape[1]
        return [
            np.array(
                [np.bincount(symbols, row.ravel(), vocab_size) for row in d_embedded],
                np.float32,
            ),
            (d_gates @ cache.inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            (d_scores @ cache.inputs[1:, :, embed_dim:].swapaxes(2, 3)).sum(axis=0),
        ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Return views of the input, forget and output gates and the candidate cell state."""
    hidden_dim = gates.shape[-2] // 4
    return [
        gates[..., start : start + hidden_dim, :]
        for start in range(0, 4 * hidden_dim, hidden_dim)
    ]

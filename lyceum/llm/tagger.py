"""Tag spans in text with a character-level BiLSTM-CRF (Huang, Xu and Yu, 2015), trained in NumPy.

The network processes each text in overlapping windows. Each character takes its scores from the window where it has
context on both sides. Viterbi decoding then finds a single best CRF path for the whole text, so a span can cross any
number of window boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lyceum.llm import crf
from lyceum.llm.bilstm import BiLstm
from lyceum.llm.ragged import (
    code_points,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)

# Each window has CORE characters to score, plus CONTEXT characters on either side.
CORE, CONTEXT = 320, 32
WINDOWS_PER_PASS = 720

TRAINING_WINDOW = 96

# Symbols are ASCII codes (digits mapped to "0", letters lowercased), plus these two for non-ASCII and padding.
NOT_ASCII, NO_TEXT = 128, 129
_SYMBOL_TABLE = np.array(
    [ord("0" if chr(code).isdigit() else chr(code).lower()) for code in range(129)],
    np.uint8,
)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class LabelledText(NamedTuple):
    """A text and all of its spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and Adam training schedule. The network size determines the inference cost per character."""

    embedding_size: int = 8
    units: int = 12
    steps: int = 1000
    windows_per_step: int = 32
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: tag 0 is outside, and ``2k + 1`` and ``2k + 2`` are the begin and inside tags for ``kinds[k]``."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, in order. Results are independent of the other texts in the batch."""
        lengths = np.array([len(text) for text in texts], np.int64)
        windows, text_starts = _build_windows(texts, lengths)
        margins = np.empty((len(windows), CORE), np.float32)
        for batch_slice, scores in self._scores(windows):
            margins[batch_slice] = (
                scores[:, 1:].max(axis=1) - scores[:, crf.OUTSIDE]
            ).T

        candidates_by_text = [
            start
            + np.flatnonzero(
                crf.find_candidate_positions(
                    margins.ravel()[start : start + length], self.transitions
                )
            )
            for start, length in zip(text_starts, lengths)
        ]
        positions = np.concatenate([np.zeros(0, np.int64), *candidates_by_text])
        text_idx = row_indices(
            np.array([len(candidates) for candidates in candidates_by_text], np.int64)
        )
        is_adjacent = (np.diff(positions, prepend=-2) == 1) & (
            np.diff(text_idx, prepend=-1) == 0
        )
        segment_lengths = np.diff(np.flatnonzero(~is_adjacent), append=len(positions))
        tags = crf.viterbi(
            self._scores_at(windows, positions), self.transitions, segment_lengths
        )

        kind_idx = (tags - 1) // 2
        is_continuation = (
            is_adjacent & (tags % 2 == 0) & (kind_idx == np.roll(kind_idx, 1))
        )
        run_starts = np.flatnonzero(~is_continuation)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for run_start, length in zip(
            run_starts.tolist(), np.diff(run_starts, append=len(positions)).tolist()
        ):
            if tags[run_start] != crf.OUTSIDE:
                start = int(positions[run_start] - text_starts[text_idx[run_start]])
                spans_by_text[text_idx[run_start]].append(
                    Span(self.kinds[kind_idx[run_start]], start, start + length)
                )
        return spans_by_text

    def _scores(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and scores [core position, tag, window] of each batch of windows, sized for the CPU cache."""
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            batch_slice = slice(start, start + WINDOWS_PER_PASS)
            yield batch_slice, self.network.forward(
                np.ascontiguousarray(windows[batch_slice].T)
            )[0][CONTEXT:-CONTEXT]

    def _scores_at(self, windows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return scores [position, tag]. Few positions are needed, so recomputing is cheaper than caching all scores."""
        window_ids, window_idx = np.unique(positions // CORE, return_inverse=True)
        result = np.empty((len(positions), len(self.transitions)), np.float32)
        for batch_slice, scores in self._scores(windows[window_ids]):
            position_slice = slice(
                *np.searchsorted(window_idx, [batch_slice.start, batch_slice.stop])
            )
            result[position_slice] = scores[
                positions[position_slice] % CORE,
                :,
                window_idx[position_slice] - batch_slice.start,
            ]
        return result


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points(text), mode="clip")


def _build_windows(
    texts: Sequence[str], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols [window, time] and the start offset of each text in the concatenated window cores."""
    window_counts = -(-lengths // CORE)
    # Separate texts with one core of padding so that no window includes characters from an adjacent text.
    core_offsets = lengths_to_offsets(window_counts + 1)
    padded_symbols = np.full(
        (core_offsets[-1] + 1) * CORE + 2 * CONTEXT, NO_TEXT, np.uint8
    )
    for text, core_offset in zip(texts, core_offsets):
        padded_symbols[core_offset * CORE + CONTEXT :][: len(text)] = _encode_symbols(
            text
        )
    windows = np.lib.stride_tricks.sliding_window_view(
        padded_symbols, CORE + 2 * CONTEXT
    )[::CORE]
    return (
        windows[concat_ranges(core_offsets[:-1], window_counts)],
        lengths_to_offsets(window_counts)[:-1] * CORE,
    )


def fit_tagger(
    examples: Sequence[LabelledText],
    kinds: Sequence[str],
    training: TrainingConfig | None = None,
) -> SpanTagger:
    """Train a tagger by maximum likelihood using Adam. Deterministic for the same examples and seed."""
    training = training or TrainingConfig()
    kinds = tuple(kinds)
    rng = np.random.default_rng(training.seed)
    symbols, tags = _build_training_windows(examples, kinds, rng)
    tag_count = 1 + 2 * len(kinds)
    network = BiLstm.untrained(
        NO_TEXT + 1, training.embedding_size, training.units, tag_count, rng
    )
    transitions = _initial_transitions(tag_count)

    weights = [*network.weights, transitions]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch_idx = rng.integers(len(symbols), size=training.windows_per_step)
        scores, trace = network.forward(symbols[batch_idx].T, for_training=True)
        score_grad, transition_grad = crf.gradients(
            scores, transitions, tags[batch_idx].T
        )
        # An auxiliary per-position softmax loss leaves the CRF few ambiguous positions, which keeps decoding cheap.
        score_grad += crf.softmax_gradient(scores, tags[batch_idx].T)
        gradients = [*network.gradients(trace, score_grad), transition_grad]
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        learning_rate = training.learning_rate * min(
            1.0, 2.02 - 2 * step / training.steps
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            clipped_grad = gradient / max(grad_norm, training.windows_per_step)
            first_moment += 0.1 * (clipped_grad - first_moment)
            second_moment += 0.01 * (clipped_grad**2 - second_moment)
            weight -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return SpanTagger(kinds, network, transitions)


def _initial_transitions(tag_count: int) -> np.ndarray:
    """Return zero transition scores, with a large penalty for invalid BIO transitions into an inside tag."""
    transitions = np.zeros((tag_count, tag_count), np.float32)
    for inside_tag in range(2, tag_count, 2):
        transitions[:, inside_tag] = -10
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return transitions


def _build_training_windows(
    examples: Sequence[LabelledText], kinds: tuple[str, ...], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags [window, time], placing each example at a random offset within its padded windows."""
    offsets = lengths_to_offsets(
        [
            -(-len(example.text) // TRAINING_WINDOW) * TRAINING_WINDOW
            for example in examples
        ]
    )
    if not offsets[-1]:
        raise ValueError("there is no labelled text to learn from")
    symbols = np.full(offsets[-1], NO_TEXT, np.uint8)
    tags = np.zeros(offsets[-1], np.int8)
    for (text, spans), padded_start, padded_end in zip(examples, offsets, offsets[1:]):
        start = rng.integers(padded_start, padded_end - len(text) + 1)
        symbols[start : start + len(text)] = _encode_symbols(text)
        for kind, span_start, span_end in spans:
            tags[start + span_start : start + span_end] = 2 * kinds.index(kind) + 2
            tags[start + span_start] -= 1
    return symbols.reshape(-1, TRAINING_WINDOW), tags.reshape(-1, TRAINING_WINDOW)

"""A linear-chain conditional random field. ``transitions[a, b]`` scores tag ``b`` after tag ``a``."""

from __future__ import annotations

import numpy as np

from lyceum.llm.ragged import lengths_to_offsets

# The tag for positions outside any span. Also the implicit tag before and after a sequence.
OUTSIDE = 0


def gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients of ``tags`` [time, window] w.r.t. scores and transitions."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = exp_scores.copy()
    for step in range(1, len(scores)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0)
        backward[-1 - step] *= exp_transitions @ backward[-step]
        backward[-1 - step] /= backward[-1 - step].sum(axis=0)
    marginals = np.concatenate(
        [forward[:-1] * (exp_transitions @ backward[1:]), forward[-1:]]
    )
    normalizers = marginals.sum(axis=1, keepdims=True)
    expected_counts = exp_transitions * (
        (forward[:-1] / normalizers[:-1]) @ backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    targets = _one_hot(tags, scores)
    return marginals / normalizers - targets, expected_counts - (
        targets[:-1] @ targets[1:].swapaxes(1, 2)
    ).sum(axis=0)


def softmax_gradient(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Compute the gradient w.r.t. ``scores`` for an independent softmax at each position, ignoring transitions."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True) - _one_hot(tags, scores)


def _one_hot(tags: np.ndarray, like: np.ndarray) -> np.ndarray:
    return (tags[:, None] == np.arange(like.shape[1])[:, None]).astype(like.dtype)


def find_candidate_positions(
    margins: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions in one text where the best path may be in a span; the rest are provably outside.

    ``margins`` is the best inside tag's score minus the ``OUTSIDE`` score at each position. A run of inside tags is
    only on the best path if it outscores staying outside, and the sum computed here is an upper bound on that gain.
    """
    relative_transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    max_inside = float(relative_transitions[1:, 1:].max())
    boundary_score = (
        relative_transitions[OUTSIDE, 1:].max()
        + relative_transitions[1:, OUTSIDE].max()
        - max_inside
    )
    if boundary_score <= 0 and margins.max(initial=-np.inf) + max_inside <= 0:
        return np.zeros(len(margins), bool)
    prefix_sums = np.concatenate(
        [[0], np.cumsum(margins.astype(np.float64) + max_inside)]
    )
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_run_gain + boundary_score > 0


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the best tags from ``scores`` [position, tag] of concatenated sequences, each bounded by ``OUTSIDE``."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    best_scores = np.full((len(lengths), len(transitions)), -np.inf)
    best_scores[:, OUTSIDE] = 0
    backpointers = np.zeros(scores.shape, np.int8)
    for step, count in enumerate(active_counts):
        candidate_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + step] = candidate_scores.argmax(axis=1)
        best_scores[:count] = (
            candidate_scores.max(axis=1) + scores[starts[:count] + step]
        )

    tags = np.zeros(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + step, current_tags[:count]]
    return tags

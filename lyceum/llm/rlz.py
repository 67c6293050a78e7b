"""Relative Lempel-Ziv parsing of words (Kuruppu, Puglisi and Zobel, SPIRE 2010) against one indexed reference block."""

from __future__ import annotations

import numpy as np

from lyceum.llm.ragged import Words


def longest_matches(block: Words, min_words: int) -> np.ndarray:
    """Return the length of the longest repeated word sequence starting at each position, or 0 if below ``min_words``.

    Uses a suffix array, where each suffix shares its longest common prefix (LCP) with one of its two neighbours.
    Suffixes stop at passage boundaries and passages are short, so the suffixes are sorted as fixed-width rows.
    """
    starts = block.window_starts(min_words)
    match_lengths = np.zeros(block.offsets[-1], np.int64)
    if not len(starts):
        return match_lengths
    suffix_lengths = np.repeat(block.offsets[1:], block.counts)[starts] - starts
    width = int(suffix_lengths.max())
    word_ids = np.pad(block.numbered()[0] + 1, (0, width)).astype(">u4")
    suffixes = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
    suffixes[np.arange(width) >= suffix_lengths[:, None]] = 0

    order = np.argsort(suffixes.view(f"S{4 * width}").ravel())
    suffixes = suffixes.view(np.uint32)[order]
    is_match = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] != 0)
    lcp = np.pad(np.where(is_match.all(axis=1), width, is_match.argmin(axis=1)), 1)
    match_lengths[starts[order]] = np.maximum(lcp[1:], lcp[:-1])
    return np.where(match_lengths >= min_words, match_lengths, 0)


def long_factors(
    block: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse each passage against the block; return the passage, start and end of factors of at least ``min_words``.

    Parsing is greedy: take the longest match at the cursor, or advance one word if there is none. A factor boundary
    can split another repeat into two short pieces, so the parser backtracks after each factor to check all matches
    crossing that boundary. As a result, the factors cover exactly the words in repeated windows.
    """
    match_lengths = longest_matches(block, min_words)
    match_starts = np.append(np.flatnonzero(match_lengths), len(match_lengths))
    passages = np.arange(len(block.counts))
    cursors = block.offsets[:-1]
    factors = [np.zeros((3, 0), np.int64)]
    while len(passages):
        starts = match_starts[np.searchsorted(match_starts, cursors)]
        in_passage = starts < block.offsets[passages + 1]
        passages = passages[in_passage]
        starts = starts[in_passage]
        ends = starts + match_lengths[starts]
        factors.append(
            np.stack(
                [
                    passages,
                    starts - block.offsets[passages],
                    ends - block.offsets[passages],
                ]
            )
        )
        cursors = ends - min_words + 1
    return tuple(np.concatenate(factors, axis=1))

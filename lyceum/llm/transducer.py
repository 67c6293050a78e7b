"""Byte-pair encoding (BPE) merges compiled into a finite-state transducer from bytes to tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE tokenization", NCMA 2023). This defines a nondeterministic transducer that
picks a candidate start for the current token and validates it against the previous token. This module determinises it
lazily: each state represents all candidates consistent with the input, and a token is emitted once they all agree on it.
"""

from __future__ import annotations

from collections.abc import Mapping

# The cache is cleared and lazily rebuilt once it exceeds this many transitions. This does not affect results.
MAX_TRANSITIONS = 400_000


class _State(dict):
    """A mapping from input byte to next state and emitted tokens, with each transition computed on first use.

    ``pending`` is the lookahead buffer of bytes read but not yet emitted. ``last[i]`` is the length of the last token
    of ``pending[:i]`` if the input ended there.
    """

    __slots__ = ("last", "machine", "on_end", "pending")

    def __init__(
        self, transducer: MergeTransducer, pending: bytes, last_lengths: tuple[int, ...]
    ) -> None:
        self.machine = transducer
        self.pending = pending
        self.last = last_lengths
        self.on_end = transducer.tokens_before(pending, last_lengths, len(pending))

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        transition = self[byte] = self.machine.determinise(self, byte)
        return transition


class MergeTransducer:
    """A BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair, leftmost first."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.max_transitions = max_transitions
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._states: dict[bytes, _State] = {}
        self._pairs: dict[tuple[bytes, int], bool] = {}
        self._transitions = 0

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token as token ids. An exact vocabulary match yields a single token, regardless of the merges."""
        if pre_token in self.ranks:
            return [self.ranks[pre_token]]
        state, tokens = self._state(b"", (0,)), []
        for byte in pre_token:
            state, emitted = state[byte]
            if emitted:
                tokens += emitted
        tokens += state.on_end
        return tokens

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._states), default=0)

    def determinise(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """Build one transition: consume ``byte``, prune invalid candidates, and emit the tokens common to the rest."""
        self._transitions += 1
        if self._transitions > self.max_transitions:
            self._forget()
        pending = state.pending + bytes([byte])
        last_lengths = (*state.last, self._last_token(pending, state.last))
        candidate_starts = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(candidate_starts) > 1:
            latest_start = max(candidate_starts)
            candidate_starts.remove(latest_start)
            candidate_starts.add(latest_start - last_lengths[latest_start])
        common_boundary = candidate_starts.pop()
        if not common_boundary:
            return self._state(pending, last_lengths), ()
        return self._state(pending[common_boundary:]), self.tokens_before(
            pending, last_lengths, common_boundary
        )

    def tokens_before(
        self, pending: bytes, last_lengths: tuple[int, ...], end: int
    ) -> tuple[int, ...]:
        tokens = []
        while end:
            tokens.append(self.ranks[pending[end - last_lengths[end] : end]])
            end -= last_lengths[end]
        return tuple(reversed(tokens))

    def _state(self, pending: bytes, last_lengths: tuple[int, ...] = (0,)) -> _State:
        """Get or create the state for ``pending``. No merge crosses an emitted boundary, so earlier input is irrelevant."""
        if pending not in self._states:
            while len(last_lengths) <= len(pending):
                last_lengths = (
                    *last_lengths,
                    self._last_token(pending[: len(last_lengths)], last_lengths),
                )
            self._states[pending] = _State(self, pending, last_lengths)
        return self._states[pending]

    def _last_token(self, data: bytes, last_lengths: tuple[int, ...]) -> int:
        """Return the length of the unique suffix token of ``data`` that can follow the encoding of the preceding bytes."""
        return next(
            len(data) - start
            for start in range(len(data))
            if data[start:] in self.ranks
            and self._stays_apart(
                data[start - last_lengths[start] :], last_lengths[start]
            )
        )

    def _stays_apart(self, pair: bytes, boundary: int) -> bool:
        """Check whether ``pair`` merges to two tokens split at ``boundary``, or to one token if ``boundary`` is 0."""
        if (pair, boundary) not in self._pairs:
            self._pairs[pair, boundary] = self._merges_to(pair, boundary)
        return self._pairs[pair, boundary]

    def _merges_to(self, pair: bytes, boundary: int) -> bool:
        boundaries = list(range(len(pair) + 1))
        get_rank = self.ranks.get
        missing_rank = float("inf")
        while len(boundaries) > 2:
            merge_ranks = [
                get_rank(pair[start:end], missing_rank)
                for start, end in zip(boundaries, boundaries[2:])
            ]
            min_rank = min(merge_ranks)
            if min_rank == missing_rank:
                break
            if boundaries.pop(merge_ranks.index(min_rank) + 1) == boundary:
                return False
        return len(boundaries) == (3 if boundary else 2)

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self._pairs, self._transitions = {}, {}, 0

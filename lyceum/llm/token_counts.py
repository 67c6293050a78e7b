"""Count the tokens in the most probable unigram segmentation without materializing them.

The distinct pre-tokens of a batch are stored in a trie. The best score for a prefix is independent of its suffix, so
the Viterbi forward pass visits each trie node once, level by level, and reads each pre-token's count at its last node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lyceum.llm.corpus import clean_text
from lyceum.llm.ragged import (
    code_points,
    list_lengths,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_python_strings,
)
from lyceum.llm.tasks import share, with_arrow_columns

# Marker that vocabularies use for the leading space of a pre-token.
SPACE = "▁"

# Scores are quantized to multiples of this unit so that sums, and therefore ties, are independent of summation order.
SCORE_UNIT = 2.0**-16

# Log-probability penalty, in nats, for an out-of-vocabulary character relative to the rarest piece.
UNKNOWN_PENALTY = 10.0

# Longer pre-tokens share almost no trie nodes, so they are processed individually to avoid single-node levels.
TRIE_DEPTH = 256

_ALPHABET_SIZE = 0x110000
_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _PartialMatches:
    """Partially matched pieces, each with its trie ``node``, vocabulary ``state`` and best preceding path."""

    node: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    tokens: np.ndarray


class UnigramModel:
    """A vocabulary of pieces with log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        edges: dict[int, int] = {}
        terminal_costs: dict[int, int] = {}
        for piece, score in scores.items():
            state = 0
            for character in piece:
                state = edges.setdefault(
                    state * _ALPHABET_SIZE + ord(character), len(edges) + 1
                )
            terminal_costs[state] = round(-score / SCORE_UNIT)
        self._moves, self._ends = edges, terminal_costs
        self._edges = np.array([*sorted(edges), _SENTINEL])
        self._targets = np.array([*(edges[edge] for edge in sorted(edges)), 0])
        self._costs = np.full(len(edges) + 1, _SENTINEL)
        self._costs[list(terminal_costs)] = list(terminal_costs.values())
        self._unknown_cost = max(terminal_costs.values(), default=0) + round(
            UNKNOWN_PENALTY / SCORE_UNIT
        )

    def count(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Count the tokens in each pre-token's most probable segmentation, breaking ties by fewest tokens."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        characters = code_points("".join(pre_tokens))
        offsets = lengths_to_offsets(lengths)
        counts = np.zeros(len(pre_tokens), np.int64)
        for idx in np.flatnonzero(lengths > TRIE_DEPTH):
            counts[idx] = self._forward_alone(pre_tokens[idx])
        active_idx = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        nodes = np.zeros(len(active_idx), np.int64)
        matches = _PartialMatches(*np.zeros((4, 1), np.int64))
        depth = 0
        while len(active_idx):
            edges, nodes = np.unique(
                nodes * _ALPHABET_SIZE + characters[offsets[active_idx] + depth],
                return_inverse=True,
            )
            matches, node_token_counts = self._forward(
                matches, *np.divmod(edges, _ALPHABET_SIZE)
            )
            depth += 1
            is_complete = lengths[active_idx] == depth
            counts[active_idx[is_complete]] = node_token_counts[nodes[is_complete]]
            active_idx = active_idx[~is_complete]
            nodes = nodes[~is_complete]
        return counts

    def _forward(
        self, matches: _PartialMatches, parents: np.ndarray, characters: np.ndarray
    ) -> tuple[_PartialMatches, np.ndarray]:
        """Return the next trie level's matches and per-node token counts. ``matches`` must be sorted by node."""
        match_counts = np.bincount(matches.node)
        match_idx = concat_ranges(
            lengths_to_offsets(match_counts)[parents], match_counts[parents]
        )
        node = row_indices(match_counts[parents])
        edge_keys = matches.state[match_idx] * _ALPHABET_SIZE + characters[node]
        edge_idx = np.searchsorted(self._edges, edge_keys)
        has_edge = self._edges[edge_idx] == edge_keys
        state = self._targets[edge_idx]
        cost = matches.cost[match_idx]
        token_counts = matches.tokens[match_idx]

        is_piece = has_edge & (self._costs[state] != _SENTINEL)
        candidates = np.flatnonzero(is_piece | (matches.state[match_idx] == 0))
        byte_counts = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], characters, side="right"
        )
        path_cost = cost[candidates] + np.where(
            is_piece[candidates], self._costs[state[candidates]], self._unknown_cost
        )
        path_tokens = token_counts[candidates] + np.where(
            is_piece[candidates], 1, byte_counts[node[candidates]]
        )
        path_offsets = lengths_to_offsets(np.bincount(node[candidates]))[:-1]
        best_cost = np.minimum.reduceat(path_cost, path_offsets)
        best_tokens = np.minimum.reduceat(
            np.where(path_cost == best_cost[node[candidates]], path_tokens, _SENTINEL),
            path_offsets,
        )

        new_matches = (
            np.arange(len(parents)),
            np.zeros_like(parents),
            best_cost,
            best_tokens,
        )
        columns = [
            np.concatenate([old[has_edge], new])
            for old, new in zip((node, state, cost, token_counts), new_matches)
        ]
        node_order = np.argsort(columns[0], kind="stable")
        return _PartialMatches(*(column[node_order] for column in columns)), best_tokens

    def _forward_alone(self, pre_token: str) -> int:
        """Count the tokens in a single pre-token using the scalar equivalent of :meth:`_forward`."""
        best_path, matches = (0, 0), []
        for character in pre_token:
            code_point = ord(character)
            candidates = [
                (self._moves.get(state * _ALPHABET_SIZE + code_point), path)
                for state, path in (*matches, (0, best_path))
            ]
            matches = [(state, path) for state, path in candidates if state]
            paths = [
                (cost + self._ends[state], token_count + 1)
                for state, (cost, token_count) in matches
                if state in self._ends
            ]
            if candidates[-1][0] not in self._ends:
                paths.append(
                    (
                        best_path[0] + self._unknown_cost,
                        best_path[1] + len(character.encode()),
                    )
                )
            best_path = min(paths)
        return best_path[1]


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace the ``n_pre_tokens`` and ``n_tokens`` columns, computed over each full ``text``.

    Each text is prefixed with a space and split before every space. Null and empty texts have counts of 0. Rows are
    processed independently with no shuffle, so duplicates are preserved and empty input produces empty output.
    """
    broadcast_model = share(documents.sparkSession, model)

    def count_batch(texts: pa.Array) -> dict:
        texts_or_null = pc.if_else(pc.equal(pc.binary_length(texts), 0), None, texts)
        pre_tokens = pc.split_pattern(
            pc.replace_substring(texts_or_null, SPACE, " "), " "
        )
        encoded = pre_tokens.flatten().dictionary_encode()
        lengths = list_lengths(pre_tokens)
        counts = broadcast_model.value.count(
            [SPACE + pre_token for pre_token in to_python_strings(encoded.dictionary)]
        )
        return {
            "n_pre_tokens": lengths,
            "n_tokens": row_sums(
                counts[encoded.indices.to_numpy()], lengths_to_offsets(lengths)
            ),
        }

    return with_arrow_columns(
        documents, count_batch, "n_pre_tokens long, n_tokens long", clean_text()
    )

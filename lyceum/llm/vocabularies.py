"""Readers for the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import math
import os
from pathlib import Path

import sentencepiece


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read each token's merge rank, which is also its id, from a ``.tiktoken`` file."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the log probability of each non-special piece from a SentencePiece model.

    Unigram models store log probabilities directly. BPE models store only integer ranks, so their probabilities are
    estimated using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }

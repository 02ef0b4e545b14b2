"""Readers for pretrained tokenizer files. The vocabularies are small and are broadcast to tasks."""

import base64
import math
import os
from pathlib import Path

import sentencepiece

MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file. A rank is both token ID and merge priority."""
    lines = map(bytes.split, filter(None, _read_bytes(path).splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_scores(path: Path | str) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Whitespace markers are replaced with spaces. BPE models store ranks instead of probabilities,
    so their scores are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=_read_bytes(path))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        ): model.get_score(piece)
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def _read_bytes(path: Path | str) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return Path(path).read_bytes()

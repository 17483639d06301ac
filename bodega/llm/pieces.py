"""Subword pieces of a public vocabulary file, and fast look-up of pieces inside words."""

from __future__ import annotations

import os

import numpy as np

PIECE_FILE = "piece_bpe_32k.model"
# Marks the beginning of a word, as the vocabulary spells it.
WORD_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(folder: str | None = None) -> list[str]:
    """The text pieces of the vocabulary, most general first, without control and byte pieces.

    ``folder`` holds the vocabulary file; it defaults to the ``TOKENIZER_DIR`` variable.
    Pieces that continue over a word boundary are left out: words are spelled one by one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    )
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    pieces = [model.id_to_piece(i) for i in sorted(plain, key=lambda i: -model.get_score(i))]
    return [p for p in pieces if WORD_START not in p[1:]]


class PieceTable:
    """Numbers of pieces, looked up by the fingerprints of many substrings at once."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        keys = fingerprints(pieces, self.longest)[np.arange(len(pieces)), list(map(len, pieces))]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint64(42)] = True
        self.power = np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(self.longest, _BASE))))

    def between(self, prints: np.ndarray, start: int, end: int) -> np.ndarray:
        """Piece number of characters ``start`` to ``end`` of every word; -1 if no piece."""
        key = prints[:, end] - prints[:, start] * self.power[end - start]
        out = np.full(len(key), -1, np.int32)
        maybe = np.flatnonzero(self.seen[key >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
        same = self.keys[at] == key[maybe]
        out[maybe[same]] = self.order[at[same]]
        return out


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    return np.array(words, dtype=f"U{max(1, width)}").view(np.uint32).reshape(len(words), max(1, width))


def fingerprints(words: list[str], width: int) -> np.ndarray:
    """Fingerprint of every prefix: column ``i`` stands for the first ``i`` characters."""
    codes = code_points(words, width).astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) ^ (codes << np.uint64(17))
    out = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i]
    return out

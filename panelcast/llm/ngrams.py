"""Hashed text features in numpy: character n-grams and words as bucket numbers."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Texts are worked through in pieces of this many characters, so that memory doesn't grow with a text.
_PIECE = 1 << 18


def character_ngrams(text: str, shortest: int, longest: int, bits: int) -> Iterator[np.ndarray]:
    """Buckets (below 2**bits) of all n-grams of ``text``, an array per length and piece."""
    for at in range(0, len(text), _PIECE):
        piece = text[at : at + _PIECE + longest - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        own = min(_PIECE, len(text) - at)
        hashes = np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, longest + 1):
            if len(codes) < n:
                break
            hashes = (hashes[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(1)) * _MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            if n >= shortest:
                yield ((hashes[:own] * _MULTIPLIER) >> np.uint64(64 - bits)).astype(np.int64)


def words(text: str, bits: int) -> np.ndarray:
    """Buckets (below 2**bits) of the words of ``text``, repeats included."""
    mask = (1 << bits) - 1
    return np.array([crc32(w) & mask for w in text.encode("utf-8", "surrogatepass").split()], dtype=np.int64)

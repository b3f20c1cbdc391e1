"""Hashed byte n-grams of texts, the features of the trained text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 20
MIX = np.uint32(2654435761)


def pieces(data: bytes, overlap: int) -> Iterator[np.ndarray]:
    """The bytes in bounded pieces that overlap, so no n-gram is lost or counted twice."""
    values = np.frombuffer(data, np.uint8)
    for i in range(0, max(len(values) - overlap, 1), PIECE):
        yield values[i : i + PIECE + overlap]


def buckets(values: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Bucket (below ``2**bits``) of every run of ``length`` bytes, at most four, in order."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint32)
    packed = values[:count].astype(np.uint32)
    for i in range(1, length):
        packed = packed << np.uint32(8) | values[i : i + count]
    return ((packed + np.uint32(length)) * MIX) >> np.uint32(32 - bits)

"""Hashed 4-byte n-grams of many texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SIZE = 4
#: Texts are hashed together in pieces of about this many bytes, however long a text is.
CHUNK_BYTES = 1 << 20


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes, int]]:
    """(text number, bytes, n-grams that start in them); pieces of a long text overlap by SIZE - 1 bytes."""
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass") + b"\0" * (SIZE - 1)
        for start in range(0, len(data) - SIZE + 1, CHUNK_BYTES):
            piece = data[start:start + CHUNK_BYTES + SIZE - 1]
            yield i, piece, len(piece) - SIZE + 1


def hashed_grams(texts: Iterable[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(texts' numbers, their counts of n-grams, all hashed n-grams below ``buckets``), chunk by chunk.

    One n-gram starts at each byte. ``buckets`` is a power of two. Null and empty texts
    are left out; a text longer than a chunk comes in several parts.
    """
    held, size = [], 0
    shift = np.uint32(32 - buckets.bit_length() + 1)

    def hashed():
        data = b"".join(piece for _, piece, _ in held)
        counts = np.array([n for _, _, n in held])
        code = np.ndarray(len(data) - SIZE + 1, "<u4", data, strides=(1,)) * np.uint32(0x9E3779B1) >> shift
        inside = np.ones(len(code), bool)
        ends = np.cumsum(counts + SIZE - 1)[:-1]
        for k in range(1, SIZE):  # n-grams that would run into the next text
            inside[ends - k] = False
        return np.array([i for i, _, _ in held]), counts, code[inside]

    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[1])
        if size >= CHUNK_BYTES:
            yield hashed()
            held, size = [], 0
    if held:
        yield hashed()


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; every count is at least 1."""
    return np.add.reduceat(values, np.cumsum(counts) - counts)

"""64-bit hashes of all words of many texts, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A word's hash is a polynomial over its bytes modulo 2**64, taken from running
sums, so the cost per byte is the same however the text is cut into words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together up to this many bytes; the working arrays take about 60 times as much.
CHUNK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_byte = np.arange(256)
_is_space = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
_lowered = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
#: One random 64-bit value for each byte value, the same for A-Z and a-z.
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)[_lowered]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The first text's index and the bytes of texts up to CHUNK_BYTES; longer texts are cut at white space."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > CHUNK_BYTES:
            yield first, held
            held, size = [], 0
        if not held:
            first = i
        while len(data) > CHUNK_BYTES and (cut := _SPACE.search(data, CHUNK_BYTES)):
            yield i, [data[: cut.start()]]
            data = data[cut.end():]
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in text order, and how many words each text has (null text: none)."""
    texts = list(texts)
    counts = np.zeros(len(texts), np.int64)
    found = []
    for first, held in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(held) + b" ", np.uint8)
        space = _is_space[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]))
        limits = np.cumsum([1] + [len(x) + 1 for x in held])
        counts[first:first + len(held)] += np.diff(np.searchsorted(starts, limits))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and their number per text.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = ends[text] - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[k:k + len(words)]
        total = mixed(total + np.where(left > k, part, np.uint64(0)) + np.uint64(k + 1))
    first = np.arange(len(words)) == (ends - counts)[text]
    keep = (left >= size) | (first & (counts[text] < size))
    return total[keep], np.bincount(text[keep], minlength=len(counts))

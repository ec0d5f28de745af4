"""Word-shingle hashes of whole Arrow text columns, vectorised over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(256, dtype=np.uint64) + np.uint64(_BASE))
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of rows: first row, hash of each word, and each row's first word (n + 1).

    A word is a run of bytes other than space and control characters 9 to 13; with
    ``fold``, A-Z count as a-z. A chunk ends after the row that fills it, so a text is never cut.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    letters = _FOLDED if fold else _LETTER
    up = down = np.empty(0, np.uint64)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        ends = bounds[row : last + 1] - bounds[row]
        body = raw[bounds[row] : bounds[last]]
        n = len(body)
        if n + 1 > len(up):
            up, down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        inside = np.zeros(n + 1, bool)
        inside[:n] = ~_SPACE[body]
        fresh = np.zeros(n + 1, bool)
        fresh[ends] = True
        before = np.empty(n + 1, bool)
        before[0] = False
        before[1:] = inside[:n]
        starts = np.flatnonzero(inside & (fresh | ~before))
        stops = np.flatnonzero(before & (fresh | ~inside))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[body] * up[:n], out=sums[1:])
        words = mix((sums[stops] - sums[starts]) * down[starts])
        yield row, words, np.searchsorted(starts, ends)
        row = last


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of ``size`` words as sorted 64-bit hashes.

    A text of fewer words is one shingle of them all; a text without words has none.
    """
    factors = np.array([pow(_BASE, 2 * j + 3, 1 << 64) for j in range(size)], np.uint64)
    for _, words, firsts in word_hashes(texts):
        spans = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j, factor in enumerate(factors):
            spans += words[j : j + len(spans)] * factor
        spans = mix(spans)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(spans[a : b - size + 1])
            elif b > a:
                short = (words[a:b] * factors[: b - a]).sum(keepdims=True)
                yield mix(short + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)

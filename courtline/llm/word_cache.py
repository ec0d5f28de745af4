"""Integer lists per distinct word, worked out once and looked up for every later copy."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HELD = 250_000
RENEWED = 4_000_000
LONGEST = 64
_SEEN = 1 << 22


def gather(values: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists that stand one after the other in ``values``, those at ``slots``, and where each begins (n + 1)."""
    lengths = starts[slots + 1] - starts[slots]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts[slots] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class WordCache:
    """Maps words to lists of integers through ``compute``, which takes distinct words.

    Holds the lists of up to ``room`` words, so that its memory is bounded whatever the
    vocabulary. Once full it keeps them, since frequent words come first, and starts afresh
    after ``RENEWED`` words that it lacks, in case the texts have changed. Most words of a corpus occur once, and text
    without spaces is one long word. So only words of at most ``LONGEST`` bytes are held,
    from the second time they are met.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], room: int = HELD):
        self.compute = compute
        self.room = room
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.values = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.seen = bytearray(_SEEN)
        self.lacked = 0

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all ``words``, one after the other, and where each begins (n + 1)."""
        slots = self._find(words)
        missing = np.flatnonzero(slots < 0)
        held, starts = self.values, self.starts
        if len(missing):
            asked = [words[k] for k in missing.tolist()]
            fresh = {w: k for k, w in enumerate(dict.fromkeys(asked))}
            values, lengths = self.compute(list(fresh))
            values = values.astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            slots[missing] = len(starts) - 1 + np.fromiter(map(fresh.__getitem__, asked), np.int64, len(asked))
            held, starts = np.concatenate([held, values]), np.concatenate([starts, starts[-1] + ends[1:]])
            self._hold(list(fresh), values, ends)
        return gather(held, starts, slots)

    def _hold(self, words: list[bytes], values: np.ndarray, ends: np.ndarray) -> None:
        """Keep those of the words that were met before, while there is room."""
        if len(self.slots) >= self.room:
            self.lacked += len(words)
            if self.lacked > RENEWED:
                self._clear()
            return
        known = []
        for k, word in enumerate(words):
            mark = hash(word) % _SEEN
            if self.seen[mark] and len(word) <= LONGEST:
                known.append(k)
            self.seen[mark] = 1
        known = known[: self.room - len(self.slots)]
        if known:
            self.slots.update(zip([words[k] for k in known], range(len(self.slots), len(self.slots) + len(known)), strict=True))
            sizes = np.diff(ends)[known]
            chosen = np.zeros(len(ends) - 1, bool)
            chosen[known] = True
            self.values = np.concatenate([self.values, values[np.repeat(chosen, np.diff(ends))]])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def _find(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))


@lru_cache(maxsize=1)
def worker_cache(make: Callable, *args):
    """What ``make`` returns, kept in this Python worker for later tasks.

    A worker keeps one such thing at a time, since workers live on from step to step.
    """
    return make(*args)


def free_worker_memory() -> None:
    """Give back what this idle worker would hold while Spark shuffles and joins.

    The C library keeps freed memory for itself unless it is told to trim its heap.
    """
    worker_cache.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def chunks(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """First row and UTF-8 texts (null: empty) of runs of about ``size`` bytes; no text is cut."""
    texts = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    row = 0
    while row < len(texts):
        stop = min(len(texts), max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1))
        yield row, texts.slice(row, stop - row).to_pylist()
        row = stop


def split_words(texts: list[bytes]) -> tuple[list[bytes], list[int]]:
    """All words (runs without ASCII white space) and each text's first one (n + 1)."""
    words, counts = [], [0]
    for text in texts:
        words += text.split()
        counts.append(len(words))
    return words, counts


def distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of all texts, the place among them of each word, and each text's first one (n + 1).

    White space at either end of a text gives an empty word there.
    """
    parts = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.cast(pa.large_binary()).to_pylist(), coded.indices.to_numpy(), parts.offsets.to_numpy()

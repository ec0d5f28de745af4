"""Subword lattices: every way to cut words into vocabulary pieces, for many words at once.

Pieces lie in a double-array trie over bytes. A piece that begins with the white-space
marker begins with a space here; the marker's own character has no piece, so it falls
back to bytes like any other character that the vocabulary lacks.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

MARKER = "▁"


class Pieces:
    """A vocabulary: the bytes and log score of each id, and the trie over them."""

    def __init__(self, surface: list[bytes | None], scores: np.ndarray, byte_ids: np.ndarray):
        self.surface, self.scores, self.byte_ids = surface, scores, byte_ids
        self.bytes_of = [s or b"" for s in surface]
        for value, i in enumerate(byte_ids.tolist()):
            self.bytes_of[i] = bytes([value])
        self.base, self.check, self.leaf = _double_array({s: i for i, s in enumerate(surface) if s is not None})

    def edges(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lattice edges (from, to, id) and each word's first node; nodes lie between bytes.

        Every single byte also has an edge with its fallback id, so no word is without a cut.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.concatenate([[0], np.cumsum(lengths + 1)])
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        inner = np.ones(len(text), bool)
        inner[first[1:] - 1] = False
        start = np.flatnonzero(inner)
        found = [(start, start + 1, self.byte_ids[text[start]])]
        at, state = start, np.zeros(len(start), np.int64)
        while len(start):
            own = self.base[state]
            state = own + text[at] + 1
            alive = self.check[state] == own
            start, at, state = start[alive], at[alive] + 1, state[alive]
            ids = self.leaf[state]
            whole = ids >= 0
            found.append((start[whole], at[whole], ids[whole]))
            more = inner[at]
            start, at, state = start[more], at[more], state[more]
        a, b, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return a, b, ids, first


def _double_array(entries: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and leaf of a trie.

    The child of state s by byte c is t = base[s] + c + 1, if check[t] = base[s]; every
    state has a base of its own. leaf[t] is the id that ends at t, or -1.
    """
    children: dict[bytes, list[int]] = {}
    for entry in entries:
        for k in range(len(entry)):
            children.setdefault(entry[:k], []).append(entry[k])
    fanout = sum(len(set(c)) for c in children.values())
    size = 8 * fanout + 1024
    base, check, leaf = np.full(size, size - 257), np.full(size, -1), np.full(size, -1)
    used, taken, low = bytearray(size), bytearray(size), 1
    states = {b"": 0}
    used[0] = 1
    for prefix in sorted(children, key=lambda p: (len(p), p)):
        codes = sorted(set(children[prefix]))
        place, tries = low, 0
        while taken[place] or any(used[place + c + 1] for c in codes):
            place += 1
            tries += 1
        if tries > 32:
            low += tries // 2
        taken[place] = 1
        base[states.pop(prefix)] = place
        for c in codes:
            state = place + c + 1
            used[state] = 1
            check[state] = place
            child = prefix + bytes([c])
            leaf[state] = entries.get(child, -1)
            if child in children:
                states[child] = state
    return base, check, leaf


@lru_cache(maxsize=2)
def load_pieces(model_file: str | None = None) -> Pieces:
    """The pieces of a SentencePiece model; by default piece_bpe_32k.model in TOKENIZER_DIR.

    Such a vocabulary scores a piece by its negative rank. By Zipf's law the probability of
    rank r is taken as proportional to 1 / (r + 2.7). The marker alone and runs of it have
    no rank in the file: they come after all text, so that a word keeps its own marker.
    Byte pieces come last. Pieces that span several words are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = model.get_piece_size()
    surface: list[bytes | None] = [None] * n
    ranks = np.full(n, 16.0 * n)
    byte_ids = np.zeros(256, np.int64)
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or MARKER in piece.lstrip(MARKER)):
            surface[i] = piece.replace(MARKER, " ").encode()
            ranks[i] = min(max(0.0, -model.get_score(i)), n)
    weights = 1 / (ranks + 2.7)
    return Pieces(surface, np.log(weights / weights.sum()), byte_ids)


def _by_end(a, b, first):
    """Edge order and borders so that all words advance one byte per step."""
    word = np.repeat(np.arange(len(first) - 1), np.diff(first))[a]
    depth = b - first[word]
    order = np.argsort(depth, kind="stable")
    borders = np.searchsorted(depth[order], np.arange(1, (depth.max() if len(depth) else 0) + 2))
    return word, order, borders


def best_cuts(pieces: Pieces, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi: the ids of each word's likeliest cut, one word after the other, and their number.

    Of equally likely cuts, the one whose last piece begins first is taken.
    """
    a, b, ids, first = pieces.edges(words)
    _, order, borders = _by_end(a, b, first)
    a, b, ids = a[order], b[order], ids[order]
    score = np.full(first[-1], -np.inf)
    score[first[:-1]] = 0
    back = np.zeros(first[-1], np.int64)
    for low, high in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        reached = score[a[low:high]] + pieces.scores[ids[low:high]]
        rank = np.lexsort((a[low:high], -reached, b[low:high]))
        ends = b[low:high][rank]
        top = rank[np.concatenate([[True], ends[1:] != ends[:-1]])] if len(ends) else rank
        score[b[low:high][top]] = reached[top]
        back[b[low:high][top]] = low + top
    at, word = first[1:] - 1, np.arange(len(words))
    steps = []
    while len(at):
        going = at > first[word]
        at, word = at[going], word[going]
        edge = back[at]
        steps.append((word, ids[edge]))
        at = a[edge]
    words_of = np.concatenate([s[0] for s in steps[::-1]]) if steps else np.empty(0, np.int64)
    values = np.concatenate([s[1] for s in steps[::-1]]) if steps else np.empty(0, np.int64)
    return values[np.argsort(words_of, kind="stable")], np.bincount(words_of, minlength=len(words))


def log_sums(pieces: Pieces, scores: np.ndarray, words: list[bytes], weights: np.ndarray | None = None):
    """Log probability of each word over all its cuts, by forward recursion in log space.

    With ``weights``, also the expected number of times each id is used when every word
    occurs that often (a backward recursion gives the share of each edge).
    """
    a, b, ids, first = pieces.edges(words)
    word, order, borders = _by_end(a, b, first)
    a, b, ids, word = a[order], b[order], ids[order], word[order]
    forward = np.full(first[-1], -np.inf)
    forward[first[:-1]] = 0
    steps = list(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True))
    for low, high in steps:
        np.logaddexp.at(forward, b[low:high], forward[a[low:high]] + scores[ids[low:high]])
    total = forward[first[1:] - 1]
    if weights is None:
        return total
    backward = np.full(first[-1], -np.inf)
    backward[first[1:] - 1] = 0
    depth = a - first[word]
    order = np.argsort(-depth, kind="stable")
    turned = np.searchsorted(-depth[order], np.arange(-(depth.max() if len(depth) else 0), 2))
    for low, high in zip(turned[:-1].tolist(), turned[1:].tolist(), strict=True):
        e = order[low:high]
        np.logaddexp.at(backward, a[e], backward[b[e]] + scores[ids[e]])
    share = np.exp(forward[a] + scores[ids] + backward[b] - total[word])
    return total, np.bincount(ids, share * weights[word], len(scores))

"""64-bit hashes of a text's words and of its runs of words, computed on whole arrays."""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        inverse = pow(_BASE, -1, _MASK + 1)
        _powers[:] = [
            np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64))) for base in (_BASE, inverse)
        ]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (for a few thousand integers much faster than numpy's unique)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class WordHasher:
    """Hashes words: runs of bytes other than ``separators``, with A-Z in lower case."""

    def __init__(self, separators: bytes):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self.value = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        self.value[65:91] = self.value[97:123]

    def _block(self, raw: np.ndarray) -> np.ndarray:
        up, down = powers(max(len(raw), BLOCK))
        inside = np.take(self.in_word, raw)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0] if inside[0] else [], edges, [len(raw)] if inside[-1] else []]).astype(np.int64)
        start, end = edges[::2], edges[1::2]
        terms = np.take(self.value, raw)
        terms *= up[: len(raw)]
        sums = np.cumsum(terms)
        before = np.where(start > 0, sums[start - 1], np.uint64(0))
        return mix((sums[end - 1] - before) * down[start] + (end - start).astype(np.uint64))

    def __call__(self, text: str | None) -> np.ndarray:
        """Hashes of all words in order."""
        return self.of_bytes((text or "").encode())

    def of_bytes(self, text: bytes) -> np.ndarray:
        """The same for UTF-8 bytes. Long texts are hashed in blocks that end between words."""
        raw = np.frombuffer(text, np.uint8)
        found, at = [], 0
        while at < len(raw):
            size = BLOCK
            while at + size < len(raw) and self.in_word[raw[at : at + size]].all():
                size *= 2
            end = at + size
            if end < len(raw):
                end = at + int(np.flatnonzero(~self.in_word[raw[at:end]])[-1]) + 1
            found.append(self._block(raw[at:end]))
            at = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)


#: Words between ASCII white space.
spaced_words = WordHasher(bytes([32, *range(9, 14)]))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of n words; fewer words count as one run."""
    if not len(words):
        return words
    size = min(n, len(words))
    h = words[: len(words) - size + 1] + np.uint64(size)
    for k in range(1, size):
        h = mix(h) + words[k : len(words) - size + 1 + k]
    return distinct(mix(h))

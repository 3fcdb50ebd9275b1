"""Suffix arrays by prefix doubling, on whole arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in ascending order, and the rank of the suffix at each position.

    Only the first ``depth`` symbols count, if given: suffixes that share them
    have equal ranks. Each round sorts by up to twice as many symbols as the
    one before, by a suffix's rank and that of the suffix which follows the
    symbols already sorted.
    """
    n, width = len(text), 1
    depth = n if depth is None else depth
    key = text.astype(np.int64)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[:n])
        if width >= depth or rank[order[-1]] == n:
            return order, rank
        step = min(width, depth - width)
        key = rank * (n + 1)
        key[: n - step] += rank[step:]
        width += step


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order."""
    return sort_suffixes(np.asarray(text, np.int64))[0].tolist()

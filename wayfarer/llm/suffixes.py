"""Suffix arrays by ranking ever longer prefixes, on NumPy arrays."""

from __future__ import annotations

import numpy as np


def _packed(columns: list[np.ndarray], bits: int) -> np.ndarray:
    """Numbers of ``bits`` bits side by side in one, the first of them highest."""
    key = columns[0].copy()
    for column in columns[1:]:
        key <<= bits
        key |= column
    return key


def suffix_ranks(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """How many suffixes are smaller than each one, judged by their first ``depth`` letters (None: by all).

    Suffixes that agree in these letters have equal ranks. ``text`` holds integers from 0 and ends with
    its only 0. The first letters are ranked by one sort. The ranks of a suffix and of those that start
    where its known letters end then rank longer prefixes, and only suffixes still equal are sorted again.
    """
    n = len(text)
    depth = n if depth is None else min(depth, n)
    letters = np.cumsum(np.bincount(text) > 0)[text] - 1
    bits = max(int(letters.max()).bit_length(), 1)
    known = min(63 // bits, depth)
    padded = np.append(letters, np.zeros(known, dtype=np.int64))
    key = _packed([padded[i : i + n] for i in range(known)], bits)
    ranks, places, equal = np.zeros(n, dtype=np.int64), np.arange(n), np.arange(n)
    bits = (n - 1).bit_length() or 1
    while True:
        # Suffixes that were equal keep their places as a group and are put in order within it.
        order = np.argsort(key)
        key, equal = key[order], equal[order]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(key)))
        ranks[equal] = np.repeat(places[first], sizes)
        tied = np.repeat(sizes > 1, sizes)
        places, equal = places[tied], equal[tied]
        if known >= depth or not len(equal):
            return ranks
        longer = min(known * (63 // bits), depth)
        # The last prefix may overlap the one before it, so that exactly ``longer`` letters count.
        steps = [*range(0, longer - known, known), longer - known]
        key = _packed([ranks[np.minimum(equal + step, n - 1)] for step in steps], bits)
        known = longer


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order. ``text`` holds integers from 0 and ends with its only 0."""
    return np.argsort(suffix_ranks(text))

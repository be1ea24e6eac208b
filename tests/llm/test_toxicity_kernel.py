"""The toxicity machine's string kernel and its landmarks."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from wayfarer.llm import toxicity


def window(text):
    return toxicity.symbols(text.encode())[toxicity.WINDOW - 1 :][: toxicity.WINDOW]


def spread_letters(codes):
    """Every subsequence of four symbols within seven, each weighed by the gaps in it."""
    found = Counter()
    for start in range(toxicity.STARTS):
        for rest in combinations(range(1, toxicity.SPREAD), toxicity.LETTERS - 1):
            found[tuple(codes[start + at] for at in (0, *rest))] += toxicity.DECAY ** (rest[-1] + 1 - toxicity.LETTERS)
    return found


def test_kernel_matches_brute_force():
    windows = np.stack([window(t) for t in ("you blockhead go", "you bloxckhead g", "a block head goes", "quiet rivers run", "aaaa aaaa aaaa aa")])
    counts = [spread_letters(w.tolist()) for w in windows]
    size = toxicity.STARTS * sum(toxicity.DECAY ** (2 * (rest[-1] - 3)) for rest in combinations(range(1, toxicity.SPREAD), 3))
    want = [[sum(a[k] * b[k] for k in a) / size for b in counts] for a in counts]
    assert toxicity.kernel(windows, windows) == pytest.approx(np.array(want), abs=0.05)  # hashes may meet


def test_features_of_landmarks_give_their_kernel_values_back():
    marks = np.stack([window(t) for t in ("you blockhead go", "you bloxckhead g", "quiet rivers run", "quiet rivers run")])
    values = toxicity.kernel(marks, marks)
    features = values @ toxicity.whitener(values)
    assert features.shape[1] == 3  # the repeated landmark adds nothing
    assert features @ features.T == pytest.approx(values, abs=1e-6)


def test_landmarks_are_bounded_and_the_same_in_every_run():
    rows = np.arange(50)[:, None].repeat(toxicity.WINDOW, 1)
    marks = toxicity.landmark_windows(rows[:5], rows, most=10)
    assert len(marks) == 15 and (marks == toxicity.landmark_windows(rows[:5], rows, most=10)).all()

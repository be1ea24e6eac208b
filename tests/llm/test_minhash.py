"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random

import numpy as np
import pytest

from wayfarer.llm import minhash


def texts():
    """Texts and copies of them with ever more words changed, all made up."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    made = []
    for length in (3, 5, 30, 150, 400):
        base = rng.choices(words, k=length)
        made.append(" ".join(base))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + length // 40)):
                copy[rng.randrange(length)] = rng.choice(words)
            made.append(" ".join(copy[rng.randint(0, length // 40) :]))
        made.append("\t" + made[-1].upper() + " \n")
    return made + [None, "", " \n\t ", "one", "One", "one two", "a\x1fb c\xa0d", "long " * 30000]


def groups(texts):
    """Smallest position reachable over links of 85% or more."""
    sets = [set(minhash.shingles((t or "").encode()).tolist()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            return least


def test_groups_match_a_comparison_of_all_pairs(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, "r", "n") for i, t in enumerate(made)], "doc_id long, text string, row string, node string")
    found = {r.row.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(made))] == groups(made)
    assert [found[i].n_shingles for i in range(len(made))] == [len(minhash.shingles((t or "").encode())) for t in made]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_groups_stay_apart_without_good_ids(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (None, "m n o p q r"), (None, "m n o p q r"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and len({r.component for r in found}) == 4


@pytest.mark.parametrize("size", [1, 2, 40, 3000])
def test_sketches_of_similar_sets_are_close(size):
    """Sets just similar enough keep within the limit and share a band."""
    rng = np.random.default_rng(size)
    for _ in range(40):
        hashes = rng.integers(0, 2**64, size * 2, dtype=np.uint64)
        (a_bands, a), (b_bands, b) = minhash._signature(hashes), minhash._signature(hashes[: size * 2 - size * 3 // 10])
        far = sum(bin((x ^ y) % 2**64).count("1") for x, y in zip(a, b))
        assert far <= minhash.most_bits() and set(a_bands) & set(b_bands)

"""Source comparison against a plain count of every term for every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wayfarer.llm import divergence


def plain(rows, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    split = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) for text, _, _ in rows]
    texts, counts, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for (_, lang, source), terms in zip(rows, split):
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        whole[lang].update(terms)
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]

        def shares(counted):
            total = sum(counted[t] for t in kept)
            return {t: 1 + 10**9 * (counted[t] + 1) // (total + len(kept)) for t in kept}

        p, q = shares(own), shares(whole[lang])
        pairs = []
        for other in {s for at, s in counts if at == lang} - {source}:
            r = shares(counts[lang, other])
            pairs.append((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode(), other))
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


@pytest.fixture
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choice("abKéßЖ") for _ in range(rng.randint(1, 4))) for _ in range(200)] + ["İ", "ÀB", "x", "Y"]
    made = [(" ".join(rng.choices(words, k=rng.randint(1, 90))) + "7a-b\x85c d", rng.choice(["en", "fr", None]), rng.choice("pqrs")) for _ in range(80)]
    return made + made[:3] + [(None, "en", None), ("", "xx", "p"), ("one two", "xx", "q"), ("x " * 5000, "en", "")]


@pytest.mark.parametrize("held", [divergence.HELD_COUNTS, 5])
def test_all_pairs_and_terms(spark, rows, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    docs = spark.createDataFrame([(*row, "v") for row in rows], "text string, lang string, source string, value string")
    found = divergence.audit_sources(docs, top=20).collect()
    assert {tuple(r) for r in found} == plain(rows, 20)
    assert len(found) == len(plain(rows, 20))
    assert divergence.audit_sources(docs.limit(0)).collect() == []

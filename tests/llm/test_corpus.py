"""Corpus operators against plain Python, on small made-up rows with odd ones among them."""

import collections
import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm import classifier, language_model, mixing, neighbours, packing, passages, quality, simhash, toxicity
from wayfarer.llm.suffixes import suffix_array, suffix_ranks

DOCS = "doc_id long, text string, source string, row string, mark string, n_words string"


def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(150)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 160))) for _ in range(40)]
    shared = " ".join(rng.choice(words) for _ in range(80))
    made += [made[0], made[0] + " end", made[1][:300] + shared + made[2][:99], shared, "x" + shared + "y", "ab " * 300]
    return made + [None, "", " \n\t ", "one", "one two", "é b\x1fc\nd\n\nd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if t is not None else None, t, f"s{i % 3}" if i % 7 else None, "r", "m", "n") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[3]], DOCS)


def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(0)
    for size in range(1, 60):
        text = np.append(rng.integers(1, 4, size) + 2000 * (size % 2), 0)
        assert suffix_array(text).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())


def test_suffix_ranks_compare_only_the_first_letters():
    rng = np.random.default_rng(1)
    for size, letters in [(1, 2), (40, 2), (60, 3), (300, 2), (300, 60)]:
        text = np.append(np.tile(rng.integers(1, letters, size), 2), 0)
        for depth in (1, 7, 64, 200):
            starts = [text[i : i + depth].tolist() for i in range(len(text))]
            assert suffix_ranks(text, depth).tolist() == [sum(a < b for a in starts) for b in starts]


@pytest.mark.parametrize("most", [1000, 3, 1])
def test_repeated_passages(docs, monkeypatch, most):
    monkeypatch.setattr(passages, "MOST_REGIONS", most)  # 1: every group is split to single strings
    rows = [t.encode() for _, t in plain(docs)]
    seen = collections.Counter(b[i : i + 200] for b in rows for i in range(len(b) - 199))
    want = []
    for b in rows:
        hit = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                hit[i : i + 200] = True
        want.append(hashlib.sha256(np.frombuffer(b, np.uint8)[~hit].tobytes()).hexdigest())
    cut = passages.with_spans(docs).collect()
    got = [hashlib.sha256(passages.cut_spans(bytes(r.text), [tuple(s) for s in r.spans or []])).hexdigest() for r in cut]
    assert sorted(got) == sorted(want)
    assert passages.without_passages(docs).columns == docs.columns


def test_near_pairs_find_differences_in_either_half(spark):
    base = 0x1234_5678_9ABC_DEF0
    flips = [0, 1 << 5, 1 << 31 | 1 << 32, 1 << 2 | 1 << 40 | 1 << 62, 0b111 << 8, 0b1111 << 20, 0b11 << 3 | 0b11 << 50]
    marks = [base ^ f for f in flips]
    found = simhash.near_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()
    want = {(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3}
    assert sorted((r.a, r.b) for r in found) == sorted(want)


def test_near_pairs_never_broadcast_lookup_values(spark):
    pairs = simhash.near_pairs(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_link_all_close_fingerprints(docs):
    got = simhash.near_duplicates(docs).collect()
    marks = {r.row.doc_id: r.fingerprint for r in got}
    assert marks == {i: simhash.fingerprint(t.encode()) for i, t in plain(docs)}
    group = {r.row.doc_id: r.component_id for r in got}
    for a in marks:
        for b in marks:
            if bin((marks[a] ^ marks[b]) & (2**64 - 1)).count("1") <= 3:
                assert group[a] == group[b]
    assert len(got) == docs.count()


def test_near_duplicate_groups_stay_apart_without_good_ids(spark):
    def text(seed):
        return " ".join("".join(random.Random(seed * 1000 + i).choices("abcdefgh", k=5)) for i in range(400))

    rows = [(1, text(1)), (1, text(2)), (None, text(3)), (None, text(3) + " end0"), (None, text(4))]
    marks = [simhash.fingerprint(t.encode()) for _, t in rows]
    assert 0 < (marks[2] ^ marks[3]).bit_count() <= simhash.MAX_BITS  # near copies, not equal ones
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text[:20] for r in kept) == sorted(text(i)[:20] for i in (1, 2, 3, 4))


def test_packing_fills_sequences():
    counts = {4096: 3, 3000: 2, 1096: 2, 100: 5, 7: 1}
    plan = packing.plan_sequences(counts)
    assert plan["sequence"].max() + 1 == 6  # three full ones, two pairs, one rest
    assert packing.fullest(np.array([0, 0, 0, 2, 0, 1]), 9) in ([5, 3], [3, 5])


def test_mix_meets_targets_without_using_a_text_three_times(docs):
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = mixing.lay_out(sized)
    taken = mixing.mix_sources(placed, targets, block_words=16)
    got = {r.source: r.n for r in taken.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    want = {r.source: r for r in targets.collect()}
    assert all(abs(got[s] - r.target) <= 1 and r.target <= 2 * r.source_size for s, r in want.items())
    assert sum(r.target for r in want.values()) == pytest.approx(1.5 * sum(r.source_size for r in want.values()))
    spots = taken.groupBy("source", "part", "place", "from_word").count()
    assert spots.agg(F.max("count")).first()[0] <= 2


def test_quality_rules(spark):
    clean = "A plain line with enough words to pass every base rule here."
    menu = "Home | News | Sport | Travel | Shop | Help"
    rows = [(1, clean), (2, menu + "\n" + menu.lower()), (3, clean + "\nAll rights reserved."), (4, None), (5, "a b c d e " * 9)]
    got = {r.row.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 3}
    assert got[3].cleaned == clean and got[5].n_repeat_words == 45 and got[4].n_words == 0


def test_language_model_is_normalised(spark):
    rows = [(1, True, b"a b a c"), (2, True, b"a b b"), (3, False, b"a d zz")]
    pairs = language_model.word_pairs(spark.createDataFrame(rows, "mark long, learn boolean, text binary"))
    model = language_model.learn(pairs)
    words = {r.word: r.p for r in model.words.collect()}
    assert sum(words.values()) + model.unknown == pytest.approx(1)
    after = collections.defaultdict(dict)
    for r in model.pairs.join(model.histories, "before").withColumn("p", model.after()).collect():
        after[r.before][r.word] = r.p
    weights = {r.before: r.weight for r in model.histories.collect()}
    for r in model.histories.collect():
        rest = model.unknown + sum(p for w, p in words.items() if w not in after[r.before])
        assert sum(after[r.before].values()) + r.weight * rest == pytest.approx(1)
    expected = collections.Counter()
    for r in pairs.collect():
        alone = words.get(r.word, model.unknown)
        expected[r.mark] += r.n * math.log10(after[r.before].get(r.word) or weights.get(r.before, 1.0) * alone)
    assert {r.mark: r.score for r in language_model.score(pairs, model).collect()} == pytest.approx(dict(expected))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(60, 16)).astype("f4"))]
    odd = [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, vectors[0][1]), (None, vectors[1][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    points = vectors + [(63, vectors[0][1])]
    hits = 0
    for q in (0, 20, 40):
        score = {i: float(np.dot(v, vectors[q][1])) for i, v in points if i != q}
        hits += len(set(found[q]) & set(sorted(score, key=lambda i: (-score[i], i))[:5]))
    assert set(found) == {0, 20, 40} and hits >= 13


def toxic_model(insults, letters="aehinorst"):
    """A model of windows with made-up insults in them, and the made-up words it was told are harmless."""
    rng = random.Random(0)
    others = ["".join(random.Random(i).choices(letters, k=4 + i % 6)) for i in range(600)]

    def windows(texts):
        return np.stack([toxicity.symbols(t.encode())[toxicity.WINDOW - 1 :][: toxicity.WINDOW] for t in texts])

    toxic = [f"{i} {rng.choice(others)}" for i in insults for _ in range(20)]
    model = toxicity.fit_windows(windows(toxic), windows([f"{w} {rng.choice(others)}" for w in others]))
    return model, others


def worst_margins(model, texts):
    return [m[0] for m in model.margins([t.encode() for t in texts])]


def test_toxic_words_are_found_behind_marks_and_extra_letters():
    model, others = toxic_model(["blockhead", "nincompoop", "blocxkhead"])  # mild made-up insults
    worst = max(worst_margins(model, others))
    assert min(worst_margins(model, ["b.l.o.c.k.h.e.a.d", "nincompoop!", "nincxompoop"])) > worst


def test_toxic_words_are_found_in_pieces_and_when_short():
    model, others = toxic_model(["blockhead", "nincompoop", "oaf", "go jump"])  # mild made-up insults
    worst = max(worst_margins(model, others))
    around = " ".join(others[:3]), " ".join(others[3:6])
    hidden = ["block head", "bl ockh ead", "nincom poop", "n i n c o m p o o p", "oaf", "go jump"]
    assert min(worst_margins(model, [f"{around[0]} {h} {around[1]}" for h in hidden] + ["oaf"])) > worst


def test_toxic_words_of_other_scripts_differ_from_clean_ones():
    model, others = toxic_model(["балбес", "чурбан"], letters="аеинорст")  # mild made-up insults
    assert min(worst_margins(model, ["балбес", "чурбан"])) > max(worst_margins(model, others))


def test_quality_votes_and_trust():
    good, bad = b"A plain line with quite a few words in it, as texts have. " * 2, b"XX## YY!! ZZ$$ " * 20
    patterns = {classifier.votes(good): 90, classifier.votes(bad): 10}
    trust = classifier.trust(patterns)
    assert trust[classifier.votes(good)] > 0.9 and trust[classifier.votes(bad)] < 0.1

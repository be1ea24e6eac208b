"""Lexicon-based review polarity, computed with Spark's native array functions.

Scoring in the style of De Smedt and Daelemans, "Pattern for Python" (JMLR,
2012):

1. Lower-case the text and take letter tokens (``\\p{L}+``, optionally joined
   by one apostrophe).
2. Each token found in the lexicon contributes its weight. If the previous
   token is an intensifier, the weight is multiplied by its factor and
   clamped to [-1, 1].
3. If a negator precedes the token, or precedes its intensifier, the
   contribution is multiplied by -0.5.
4. Polarity is the mean contribution, or 0.0 without any lexicon word.

Weights and factors are held as whole millionths and the sum is exact,
so the polarity and its label do not depend on summation order. The lexicon
is a parameter; :data:`DEFAULT_LEXICON` is a small English hotel-review
lexicon of our own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\p{L}+(?:'\p{L}+)?"
NEUTRAL_BAND = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Opinion words with weights in [-1, 1], intensifiers with factors, and
    negators. Weights and factors are used to six decimals."""

    words: dict[str, float]
    intensifiers: dict[str, float] = field(default_factory=dict)
    negators: tuple[str, ...] = ()


# Opinion words of hotel reviews and their polarity weights.
DEFAULT_WORDS = {
    "excellent": 1.0, "superb": 1.0, "perfect": 1.0, "delicious": 0.9, "beautiful": 0.85,
    "great": 0.8, "spotless": 0.8, "good": 0.7, "lovely": 0.6, "nice": 0.6,
    "comfortable": 0.5, "helpful": 0.5, "friendly": 0.5, "top": 0.5, "clean": 0.4,
    "quiet": 0.3, "worth": 0.3, "ok": 0.2,
    "terrible": -1.0, "awful": -1.0, "rude": -0.7, "bad": -0.7, "dirty": -0.6,
    "smelly": -0.6, "disappointing": -0.6, "cold": -0.5, "noisy": -0.5, "overpriced": -0.5,
    "poor": -0.4, "cramped": -0.4, "broken": -0.4, "slow": -0.3, "meh": -0.3,
}
# Words that strengthen the next opinion word, and their factors.
DEFAULT_INTENSIFIERS = {"extremely": 1.5, "very": 1.3, "so": 1.3, "really": 1.2}
# Words that negate the next opinion word.
DEFAULT_NEGATORS = ("not", "never", "no", "isn't", "wasn't")

DEFAULT_LEXICON = Lexicon(DEFAULT_WORDS, DEFAULT_INTENSIFIERS, DEFAULT_NEGATORS)


# Weights and factors are summed as whole millionths, so the order of words never changes a score.
UNIT = 1_000_000


def _int_map(d: dict[str, float]) -> Column:
    if not d:
        return F.create_map().cast("map<string,bigint>")
    items = []
    for k, v in sorted(d.items()):
        items += [F.lit(k.lower()), F.lit(int(round(v * UNIT))).cast("bigint")]
    return F.create_map(*items)


def _contributions(tokens: Column, lexicon: Lexicon) -> Column:
    """What each opinion word among a text's tokens adds, in units of half a squared millionth."""
    weights = _int_map(lexicon.words)
    factors = _int_map(lexicon.intensifiers)
    if lexicon.negators:
        negators = F.array(*[F.lit(w.lower()) for w in lexicon.negators])
    else:
        negators = F.array().cast("array<string>")
    # Each token is paired with the one and two before it by zipping shifted
    # copies of the array, so the lambda never indexes into the array.
    n = F.size(tokens)
    none = F.array(F.lit(None).cast("string"))
    prev1 = F.concat(none, F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(none, none, F.slice(tokens, 1, F.greatest(n - 2, F.lit(0))))
    triples = F.arrays_zip(tokens.alias("t"), prev1.alias("p1"), prev2.alias("p2"))

    def contribution(x: Column) -> Column:
        w = F.element_at(weights, x["t"])
        f = F.element_at(factors, F.coalesce(x["p1"], F.lit("")))
        scaled = F.least(F.greatest(w * F.coalesce(f, F.lit(UNIT)), F.lit(-UNIT * UNIT)), F.lit(UNIT * UNIT))
        negated = F.coalesce(F.array_contains(negators, x["p1"]), F.lit(False)) | (
            f.isNotNull() & F.coalesce(F.array_contains(negators, x["p2"]), F.lit(False))
        )
        # A plain contribution is doubled, a negated one is multiplied by -1 (that is -0.5 of the doubled value).
        return F.when(negated, -scaled).otherwise(scaled * 2).cast("long")

    # Looking a token up in a map compares it with every key, so only opinion words, found by hash, get that far.
    opinions = F.filter(triples, lambda x: x["t"].isin([w.lower() for w in lexicon.words]))
    return F.transform(opinions, contribution)


def polarity(text, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Polarity in [-1, 1] of a text column; NULL text scores 0.0."""
    text = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return _mean_contribution(_contributions(tokens, lexicon))


def _mean_contribution(contribs: Column) -> Column:
    total = F.aggregate(contribs, F.lit(0).cast("long"), lambda acc, c: acc + c)
    count = F.size(contribs)
    return F.when(count > 0, total.cast("double") / (F.lit(2.0 * UNIT * UNIT) * count)).otherwise(F.lit(0.0))


def sentiment_label(p, band: float = NEUTRAL_BAND) -> Column:
    """positive above ``band``, negative below ``-band``, otherwise neutral
    (exactly +-band is neutral)."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p > band, F.lit("positive")).when(p < -band, F.lit("negative")).otherwise(F.lit("neutral"))


def score_reviews(reviews, lexicon: Lexicon = DEFAULT_LEXICON, text: str = "review_text"):
    """Add ``polarity`` and ``sentiment`` to a reviews DataFrame.

    Tokens and their contributions become columns first, so each is computed
    once per text.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    given = reviews.withColumn("_tokens", tokens).withColumn("_given", _contributions(F.col("_tokens"), lexicon))
    scored = given.withColumn("polarity", _mean_contribution(F.col("_given")))
    return scored.drop("_tokens", "_given").withColumn("sentiment", sentiment_label("polarity"))


# -- lexicons held as tables ---------------------------------------------------

MAX_BROADCAST_LEXICON_ROWS = 2_000_000


def lexicon_table(spark, lexicon: Lexicon = DEFAULT_LEXICON):
    """A lexicon as a DataFrame (word, kind, value) with kind one of
    ``word``, ``intensifier`` and ``negator``."""
    rows = [(w.lower(), "word", float(v)) for w, v in lexicon.words.items()]
    rows += [(w.lower(), "intensifier", float(v)) for w, v in lexicon.intensifiers.items()]
    rows += [(w.lower(), "negator", None) for w in lexicon.negators]
    return spark.createDataFrame(rows, "word string, kind string, value double")


def score_reviews_with_table(reviews, lexicon_df, text: str = "review_text"):
    """``score_reviews`` for a lexicon too large to carry in the plan.

    Each text's tokens are exploded with the one and two tokens before them,
    kept only where the token is a lexicon word, and joined with the
    lexicon; the lexicon is broadcast when a count shows it is small enough.
    Contributions are summed per text as exact integers, as in
    :func:`polarity`. ``text`` must identify a row (curated reviews hold
    one row per text).
    """
    size = lexicon_df.count()
    lex = F.broadcast(lexicon_df) if size <= MAX_BROADCAST_LEXICON_ROWS else lexicon_df
    words = lex.filter(F.col("kind") == "word").select(
        F.col("word").alias("t"), F.round(F.col("value") * UNIT).cast("long").alias("w")
    )
    factors = lex.filter(F.col("kind") == "intensifier").select(
        F.col("word").alias("p1"), F.round(F.col("value") * UNIT).cast("long").alias("f")
    )
    negators = lex.filter(F.col("kind") == "negator").select(F.col("word").alias("_neg"))

    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    n = F.size(F.col("_tokens"))
    none = F.array(F.lit(None).cast("string"))
    prev1 = F.concat(none, F.slice("_tokens", 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(none, none, F.slice("_tokens", 1, F.greatest(n - 2, F.lit(0))))
    exploded = (
        reviews.select(F.col(text).alias("_key"), tokens.alias("_tokens"))
        .select("_key", F.inline(F.arrays_zip(F.col("_tokens").alias("t"), prev1.alias("p1"), prev2.alias("p2"))))
        .join(words, "t", "inner")
        .join(factors, "p1", "left")
    )
    neg1 = negators.select(F.col("_neg").alias("p1"), F.lit(True).alias("_n1"))
    neg2 = negators.select(F.col("_neg").alias("p2"), F.lit(True).alias("_n2"))
    marked = exploded.join(neg1, "p1", "left").join(neg2, "p2", "left")
    scaled = F.least(F.greatest(F.col("w") * F.coalesce(F.col("f"), F.lit(UNIT)), F.lit(-UNIT * UNIT)), F.lit(UNIT * UNIT))
    negated = F.coalesce(F.col("_n1"), F.lit(False)) | (F.col("f").isNotNull() & F.coalesce(F.col("_n2"), F.lit(False)))
    contribution = F.when(negated, -scaled).otherwise(scaled * 2)
    per_text = marked.groupBy("_key").agg(F.sum(contribution).alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    scored = reviews.join(per_text, reviews[text] == per_text["_key"], "left")
    polarity_col = F.when(F.col("_cnt") > 0, F.col("_sum").cast("double") / (F.lit(2.0 * UNIT * UNIT) * F.col("_cnt"))).otherwise(
        F.lit(0.0)
    )
    return scored.select(*reviews.columns, polarity_col.alias("polarity")).withColumn(
        "sentiment", sentiment_label("polarity")
    )

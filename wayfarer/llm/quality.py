"""Quality rules: clean texts line by line, then judge what is left.

Every rule is a native column expression; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import words
from wayfarer.sources.tables import read_table

BLANK = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

#: Marks that separate menu entries, and marks that pile up in decorated or shouted lines.
MENU_MARKS = r"[|»›•·→]"
LOUD_MARKS = r"[#*$%&<>=~^_@+\\{}!?]"

#: Notices, prompts and site furniture that say nothing about a text's subject.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|(licen[sc]ed|released) under|terms of (use|service)|privacy policy"
    r"|accept (all )?cookies|enable javascript|click here|powered by|lorem ipsum"
    r"|subscribe to our newsletter|sign up for our newsletter)\b"
)
BOILERPLATE_CHARS = 200
UNPUNCTUATED_CHARS = 1000

#: A document goes when its failed lines hold more than this share of its characters.
MAX_LOST = 0.5


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in the character class ``pattern``."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text. It fails on

    - punctuation: over a tenth of it (and six at least) is decorative or shouting marks, or it runs
      on for 1,000 characters without any punctuation;
    - navigation: three or more menu separators, one for every 25 characters at least;
    - boilerplate: a short line with a licence, cookie or site notice.

    Blank lines pass.
    """
    chars = F.char_length(line)
    loud, menu = _count(line, LOUD_MARKS), _count(line, MENU_MARKS)
    return ~(
        ((loud >= 6) & (loud * 10 > chars))
        | ((chars >= UNPUNCTUATED_CHARS) & ~line.rlike(r"\p{P}"))
        | ((menu >= 3) & (menu * 25 >= chars))
        | ((chars <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
    )


def _repeated_words(starts: Column) -> Column:
    """Words covered by the five-word windows that begin at the sorted positions ``starts``."""
    ended = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda acc, p: F.struct(
            (p + 5).alias("end"), (acc["covered"] + p + 5 - F.greatest(p, acc["end"])).alias("covered")
        ),
    )
    return ended["covered"]


def judge_quality(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Judge and clean every text.

    Returns ``row`` (the input row as a struct, so no column name can clash) with n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and ``cleaned`` (the text without its
    failed lines). A text fails the base rules with fewer than ten words, or when over a fifth of its
    words lie in five-word windows that occur more than once in it. It is kept if it passes them and
    its failed lines hold at most ``max_lost`` of its non-blank characters. A null text has no words
    and fails. Repeated rows are judged alike; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"), text.alias("text"), words(text).alias("words"), F.split(text, "\n").alias("lines")
    )
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(BLANK)) != "").alias("full_lines"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("cleaned"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.when(
        F.size("hashes") >= 5,
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - 5),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.select(
        *[c for c in counted.columns if c not in ("full_lines", "hashes")],
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window pay for sorting windows together with their positions.
    placed = hashed.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    twice = F.filter(
        "placed",
        lambda p, k: (p["h"] == F.get("placed", k + 1)["h"]) | ((k > 0) & (p["h"] == F.get("placed", k - 1)["h"])),
    )
    starts = placed.withColumn("starts", F.sort_array(F.transform(twice, lambda p: p["i"])))
    repeated = F.coalesce(_repeated_words(F.col("starts")), F.lit(0)).cast("long")
    measured = starts.withColumn("n_repeat_words", repeated).withColumn(
        "left_chars", F.char_length(F.regexp_replace("cleaned", r"[\x20\x09-\x0D]+", ""))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = F.struct(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("left_chars") >= (1 - max_lost) * F.col("word_chars"))).alias("kept"),
        "cleaned",
    )
    # A filter on the verdict can't sink below a generated row. Without one it would reach the scan with
    # all steps above written out in it, and run each of them many times.
    return measured.select(F.explode(F.array(judged)).alias("judged")).select("judged.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c not in ("row", "cleaned")])

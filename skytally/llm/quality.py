"""Line-first quality cleaning with built-in functions only.

Every line is judged on its own: too many symbols, navigation, boilerplate, or a
short fragment without closing punctuation. Failing lines go; a document that
loses too much of its text, has too few words or repeats itself is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.shared import free_names

SPACE = "[\\x20\\x09-\\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20
#: A line may have this share of symbols among its characters.
MAX_SYMBOL_PERCENT = 8
#: A line with fewer words must end like a sentence.
FRAGMENT_WORDS = 4
#: A document may lose this share of its words with its failing lines.
MAX_LOST_PERCENT = 40
SENTENCE_END = "[.!?:;,…。！？\"'”’»)\\]]\\s*$"
#: Menus have at least so many separators, and few words between them.
SEPARATORS = "|»•"
MIN_SEPARATORS = 3
MENU_ITEM_WORDS = 4
MENU = "^\\s*(?i:home|menu|next|previous|back to top|skip to content)\\b.{0,40}$"
FRAGMENT = "^\\s*(?:\\S+\\s+){0,%d}\\S+\\s*$" % (FRAGMENT_WORDS - 2)
#: Phrases of licence, copyright and consent notices, in lower case.
BOILERPLATE = (
    "licensed under the", "all rights reserved", "permission is hereby granted", "copyright (c)", "copyright ©", "terms of service",
    "terms of use", "privacy policy", "accept cookies", "accept all cookies", "subscribe to our newsletter",
    "without warranties or conditions", "spdx-license-identifier",
)
#: A line is a notice when it has one of these phrases for so many words; in a longer line they are part of the text.
NOTICE_WORDS = 80


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def is_prose(line: Column) -> Column:
    """Whether a line reads like text: not mostly symbols, no menu, no fragment; lines without words pass."""
    separators = sum((F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in SEPARATORS), F.lit(0))
    menu = ((separators >= MIN_SEPARATORS) & (separators * MENU_ITEM_WORDS >= word_count(line))) | line.rlike(MENU)
    fragment = line.rlike(FRAGMENT) & ~line.rlike(SENTENCE_END)
    return ~((_count_of(line, SYMBOLS) * 100 > F.length(line) * MAX_SYMBOL_PERCENT) | menu | fragment)


def is_boilerplate(line: Column) -> Column:
    """Whether a line is a licence, copyright or consent notice. Good documents carry them too."""
    lower = F.lower(line)
    any_phrase = reduce(or_, (F.contains(lower, F.lit(p)) for p in BOILERPLATE))
    phrases = sum((F.contains(lower, F.lit(p)).cast("int") for p in BOILERPLATE), F.lit(0))
    return F.when(any_phrase, phrases * NOTICE_WORDS >= word_count(line)).otherwise(False)


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns through a generator of one row, so that later uses read them instead of computing them anew."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def quality_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct column `quality` (named with underscores after it where taken).

    It holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, lost_words and clean_text, the lines that pass, joined again. A null or empty
    text has no words, fails and is not kept.
    """
    report, words, lines, worded, prose, hashes, grams, repeats, spelled, spots, measures, clean, lost = free_names(
        docs, "quality", *(f"_quality{i}" for i in range(12))
    )
    whole = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(SPACES)) != ""
    df = _with(docs, **{words: words_of(F.col(text)), lines: F.split(whole, "\n", -1)})
    n = F.size(words)
    # The words of each window side by side; the last windows are cut short and left out.
    windows = F.arrays_zip(words, *(F.slice(words, k + 1, F.greatest(n - k, F.lit(0))) for k in range(1, WINDOW)))
    df = _with(df, **{
        hashes: F.when(n > WINDOW, F.slice(F.transform(windows, lambda w: F.xxhash64(w)), 1, F.greatest(n - WINDOW + 1, F.lit(0)))),
        worded: F.filter(lines, has_word),
        prose: F.transform(lines, lambda line: is_prose(line) & ~is_boilerplate(line)),
    })
    # Where hashes repeat, 33 bits of each go above its position: sorting brings equal windows together.
    key = lambda h, i: F.shiftleft(h, 31).bitwiseOR(i.cast("long"))
    df = _with(df, **{
        grams: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(F.transform(hashes, key))).otherwise(
            F.array().cast("array<bigint>"))
    })
    same = lambda x, y: F.coalesce(F.shiftright(x, 31) == F.shiftright(y, 31), F.lit(False))
    df = _with(df, **{
        repeats: F.filter(grams, lambda x, k: same(x, F.get(F.col(grams), k + 1)) | same(x, F.get(F.col(grams), k - 1)))
    })
    # Equal hashes only propose repeats; the words themselves decide.
    place = lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")
    spell = lambda x: F.struct(F.concat_ws(" ", *(F.get(F.col(words), place(x) + k) for k in range(WINDOW))).alias("w"), place(x).alias("at"))
    df = _with(df, **{spelled: F.sort_array(F.transform(repeats, spell))})
    equal = lambda x, y: F.coalesce(x["w"] == y["w"], F.lit(False))
    df = _with(df, **{spots: F.sort_array(F.transform(
        F.filter(spelled, lambda x, k: equal(x, F.get(F.col(spelled), k + 1)) | equal(x, F.get(F.col(spelled), k - 1))),
        lambda x: x["at"],
    ))})
    covered = F.aggregate(
        F.transform(spots, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(spots), k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    measured = {
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _count_of(whole, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
        "n_repeat_words": covered,
    }
    passing = F.filter(lines, lambda _, k: F.get(F.col(prose), k))
    df = _with(df, **{
        measures: F.struct(*(c.alias(k) for k, c in measured.items())),
        clean: F.array_join(passing, "\n"),
        lost: word_count(F.array_join(F.filter(lines, lambda _, k: ~F.get(F.col(prose), k)), "\n")),
    })
    m = F.col(measures)
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)
    kept = ~failed & (F.col(lost) * 100 <= m["n_words"] * MAX_LOST_PERCENT) & has_word(F.col(clean))
    return df.select(*docs.columns, F.struct(
        *(m[k].alias(k) for k in measured), failed.alias("base_failed"), kept.alias("kept"),
        F.col(lost).alias("lost_words"), F.col(clean).alias("clean_text"),
    ).alias(report))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents worth keeping, with the columns of `docs` and their failing lines removed."""
    report, = free_names(docs, "quality")
    graded = quality_report(docs, text).where(F.col(report)["kept"])
    return graded.withColumn(text, F.col(report)["clean_text"]).select(*docs.columns)

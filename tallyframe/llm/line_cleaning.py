"""Line-first cleaning: drop lines that break a rule, then documents that lose too much text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import let, split_words, whole_text, window_hashes

# A mark that ends a sentence or clause, with quotes or brackets that may close after it; or a mark of
# a script that has its own, after which no space need follow.  Thai and Lao end sentences with a space alone.
SENTENCE_END = (
    r"[.!?…:;][\"'”’»)\]]*(?:\s|$)|[。！？；：．｡।॥؟۔؛։።፧፨។៕၊။།]|[\p{IsThai}\p{IsLao}](?:\s|$)"
)
# Line ends before an empty line, where a paragraph is over.
PARAGRAPH_END = r"\n(?=[ \t\x0B\f\r]*(?:\n|\z))"
# Marks between the entries of a menu, breadcrumb trail or table row.
MENU_MARKS = (" | ", " > ", " » ", " • ", " · ")
# Runs of symbols as markup, prices or noise leave them, and repeated exclamation marks.
NOISE = r"[#*$%&|<>~^_=]{2}|!!"
# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings",
    "accept cookies", "accept all cookies", "subscribe to our", "sign up for", "click here", "read more", "enable javascript",
)


def line_failure(line: Column) -> Column:
    """Name of the first rule that a line breaks by itself, or null: navigation, noise or boilerplate.

    Noise and menu marks fail a line from one per 25 characters on, and phrases of page
    furniture where they make up more than a third of its characters.
    """
    length = F.length(line)
    lower = F.lower(line)
    menu_marks = sum((length - F.length(F.replace(line, F.lit(mark), F.lit("12")))) for mark in MENU_MARKS)
    # Most lines hold no phrase, which is quicker to see than to count.
    furniture = reduce(or_, [lower.contains(phrase) for phrase in BOILERPLATE]) & (
        F.length(F.regexp_replace(lower, "|".join(BOILERPLATE), "")) * 3 < F.length(lower) * 2
    )
    return (
        F.when(menu_marks * 25 > length, "navigation")
        .when(F.regexp_count(line, F.lit(NOISE)) * 25 > length, "noise")
        .when(furniture, "boilerplate")
    )


def paragraph_lines(paragraph: Column) -> Column:
    """Each line of a paragraph with its ``failure``, which can also be punctuation.

    A line of 60 characters or more must hold the end of a sentence, or run on to a later line of its
    paragraph that does and breaks no other rule; shorter ones may be headings.
    """
    marked = F.transform(F.split(paragraph, "\n"), lambda line: F.struct(line.alias("line"), line_failure(line).alias("failure")))

    def judged(lines: Column) -> Column:
        ends = F.transform(lines, lambda x, i: F.when(x["failure"].isNull() & x["line"].rlike(SENTENCE_END), i))
        return let(
            F.coalesce(F.array_max(ends), F.lit(-1)),
            lambda last: F.transform(
                lines,
                lambda x, i: F.struct(
                    x["line"].alias("line"),
                    F.coalesce(x["failure"], F.when((i > last) & (F.length(x["line"]) >= 60), "punctuation")).alias("failure"),
                ),
            ),
        )

    return let(marked, judged)


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Remove the lines that break a rule, and say which documents lost too much.

    Adds one struct column ``cleaning`` to the input columns: ``text`` (the lines
    that stay, joined by line ends), ``lines_removed``, ``lost`` (share of the
    characters removed, 0 for a text without any) and ``kept`` (``lost`` is at most ``max_lost``).
    Null text counts as empty.  A column already named ``cleaning`` is replaced.
    """
    marked = F.flatten(F.transform(F.split(whole_text(F.col(text_col)), PARAGRAPH_END), paragraph_lines))

    def outcome(lines: Column) -> Column:
        good = F.array_join(F.transform(F.filter(lines, lambda x: x["failure"].isNull()), lambda x: x["line"]), "\n")
        bad = F.filter(lines, lambda x: x["failure"].isNotNull())
        gone = F.aggregate(bad, F.lit(0), lambda n, x: n + F.length(x["line"]))
        lost = gone / F.greatest(F.length(whole_text(F.col(text_col))), F.lit(1))
        return F.struct(good.alias("text"), F.size(bad).alias("lines_removed"), lost.alias("lost"), (lost <= max_lost).alias("kept"))

    return docs.withColumn("cleaning", let(marked, outcome))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, beside the input columns.

    Adds the struct ``stats``: ``n_words``, ``word_chars`` (code points inside
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in three-word windows that
    occur more than once).  Null text has no words.  A column already named ``stats`` is replaced.
    """
    text = whole_text(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    stats = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, "#*$%&|<>"))).cast("long").alias("n_symbols"),
        let(lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    )
    return docs.withColumn("stats", let(split_words(text), stats))


def without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once, each word counted once.

    Windows are sorted by hash, which makes equal ones neighbours.
    """
    return let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: let(
            F.sort_array(
                F.transform(
                    F.slice(window_hashes(hashes, 3), 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                    lambda window, place: F.struct(window.alias("hash"), place.alias("place")),
                )
            ),
            lambda windows: _words_under(
                F.filter(
                    windows,
                    lambda w, i: w["hash"].eqNullSafe(F.get(windows, i - 1)["hash"])
                    | w["hash"].eqNullSafe(F.get(windows, i + 1)["hash"]),
                )
            ),
        ),
    )


def _words_under(windows: Column) -> Column:
    """Number of words that three-word windows cover together."""
    return F.aggregate(
        F.sort_array(F.transform(windows, lambda w: w["place"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda s, place: F.struct(place.alias("last"), (s["words"] + F.least(F.lit(3), place - s["last"])).alias("words")),
        lambda s: s["words"],
    )

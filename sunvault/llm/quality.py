"""Quality rules: one threshold table compiled into one projection of text ratios."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunvault.llm.text import words

#: Characters that mark-up, code and spam hold many of.
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "with", "that",
    "le", "la", "les", "de", "des", "et", "un", "une", "que",
    "der", "die", "das", "und", "den", "ein", "zu", "mit",
    "el", "los", "las", "en", "y", "se", "con",
)

#: Measure, least value, greatest value (None: no bound).  A document must meet every line.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.25),
    ("stop_words", 2, None),
    ("dup_line_ratio", None, 0.5),
)


def base_measures(text: Column) -> dict[str, Column]:
    """Counts of whole texts that need the word list in column ``__words``."""
    word = F.col("__words")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(word).cast("bigint"),
        "word_chars": F.length(F.array_join(word, "")).cast("bigint"),
        "n_symbols": F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{SYMBOLS}]"), F.lit(0))).cast("bigint"),
        "__lines": lines,
        "__windows": F.transform(
            F.slice(word, 1, F.greatest(F.size(word) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(word, i + 1), F.get(word, i + 2)).alias("h"), i.alias("i")),
        ),
    }


def repeated_starts(windows: Column) -> Column:
    """First words of the windows that occur twice or more, in order.

    ``windows`` is sorted by hash, so copies are neighbours.
    """
    def next_to(x: Column, i: Column) -> Column:
        return (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])

    return F.sort_array(F.transform(F.filter(windows, next_to), lambda x: x["i"]))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios of each whole text that the rules are about.

    Null and empty texts count 0 everywhere.  Columns already named like a measure are replaced.
    """
    text = F.col("text")
    measured = docs.withColumn("__words", words(text))
    measured = measured.withColumns(base_measures(text))
    measured = measured.withColumn("__windows", F.sort_array("__windows"))
    measured = measured.withColumn("__starts", repeated_starts(F.col("__windows")))
    # Each start covers three words, less what the start before it has covered.
    covered = F.aggregate(
        F.col("__starts"),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    n = F.greatest(F.size("__words"), F.lit(1))
    lines = F.col("__lines")
    dup_lines = (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")
    return measured.withColumns({
        "n_dup_lines": dup_lines,
        "n_repeat_words": covered,
        "mean_word_chars": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_words": F.size(F.array_intersect("__words", F.array(*map(F.lit, STOP_WORDS)))),
        "dup_line_ratio": dup_lines / F.greatest(F.size(lines), F.lit(1)),
    }).drop("__words", "__lines", "__windows", "__starts")


def passes(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one boolean column over the measures."""
    bounds = [F.col(m) >= low for m, low, _ in thresholds if low is not None]
    bounds += [F.col(m) <= high for m, _, high in thresholds if high is not None]
    return reduce(and_, bounds, F.lit(True))


def apply_quality_rules(docs: DataFrame, thresholds=THRESHOLDS, least_words: int = 50) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over half of them in repeated three-word
    windows.  ``kept``: not failed, and every line of ``thresholds`` holds.
    """
    measured = measure_quality(docs)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(thresholds))

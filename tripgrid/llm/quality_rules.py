r"""Rule-based quality judgement of whole texts, computed by Spark's own functions alone.

A table of thresholds is compiled into one projection: facts of each text (its
words, symbols and lines), ratios of those facts, and a verdict for every
threshold.  No row leaves the JVM and nothing is shuffled.

A word is a run of characters other than the six ASCII white-space characters;
a null text has none.  Texts that are short, or that mostly repeat themselves,
fail before any ratio is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a", "and", "are", "as", "be", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "und", "von", "zu",
    "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "un", "une",
    "con", "del", "el", "las", "los", "no", "por", "se", "su",
)

# Each ratio's lowest and highest accepted value, both included.
THRESHOLDS: Mapping[str, tuple[float, float]] = {
    "mean_word_chars": (2.0, 14.0),
    "symbols_per_word": (0.0, 0.1),
    "stop_word_share": (0.05, 0.9),
    "repeated_line_share": (0.0, 0.5),
    "words_per_line": (3.0, float("inf")),
}


# What each ratio divides by what.
_RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _broken(name: str, least: float, most: float) -> Column:
    """The rule's name where its ratio is out of bounds, else null."""
    part, whole = _RATIOS[name]
    return F.when(~(F.col(part) / F.greatest(whole, F.lit(1))).between(least, most), F.lit(name))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, given the hash of the window that starts at each word."""

    def repeated_starts(placed: Column) -> Column:
        def has_equal(x: Column, i: Column) -> Column:
            before, after = F.get(placed, i - 1), F.get(placed, i + 1)
            return F.coalesce(x["h"] == F.when(i > 0, before["h"]), F.lit(False)) | F.coalesce(x["h"] == after["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(placed, has_equal), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(placed, repeated_starts), covered)


def text_facts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the counts that the rules look at.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words in runs of three words that
    occur twice or more in the text (compared by 64-bit hashes).
    """
    # Stacked projections: Spark keeps them apart, so each text is cut only once.
    text = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    inner = F.btrim("text", F.lit(_SPACES))
    cut = text.select(
        "doc_id",
        "text",
        F.when(inner != "", F.split(inner, _GAP)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("lines"),
    )
    words, n_windows = F.col("words"), F.size("words") - (WINDOW - 1)
    starts = F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)).otherwise(F.array().cast("array<int>"))
    hashed = cut.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOLS)),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(repeats, _words_in_repeats(F.col("windows"))).otherwise(0),
    }
    return hashed.select("doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items()))


def judge(docs: DataFrame, thresholds: Mapping[str, tuple[float, float]] = THRESHOLDS) -> DataFrame:
    """The facts of each document with ``base_failed``, ``failed`` (the names of the rules it breaks) and ``kept``.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeats.  Every document gives one row, also repeated ones and
    those with a null id or text; other columns are not looked at.
    """
    facts = text_facts(docs)
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    broken = [_broken(name, *bounds) for name, bounds in thresholds.items()]
    ruled = facts.withColumns({"base_failed": base, "failed": F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")})
    return ruled.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))


def drop_poor_texts(docs: DataFrame, thresholds: Mapping[str, tuple[float, float]] = THRESHOLDS) -> DataFrame:
    """The documents that every rule accepts, all columns unchanged."""
    judged = judge(docs.select(F.struct("*").alias("doc_id"), "text"), thresholds)
    return judged.where("kept").select("doc_id.*")

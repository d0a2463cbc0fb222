"""Cleaning documents line by line, then rejecting those that lose too much.

All rules are built-in column functions: nothing leaves the JVM. A value that several steps need is bound
to a lambda's variable, so that it is computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of lines that aren't a document's own text.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "uses cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "licensed under", "released under the", "sign up for", "subscribe to our", "back to top", "click here",
)
#: The end of a sentence, also before closing quotes and brackets.
SENTENCE_END = r"[.!?:;…。！？।][\"'”’»)\]]*(\s|$)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def text_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in runs of ``width`` words that occur more than once among ``words``."""

    def covered(marks: Column) -> Column:
        twin = lambda m, i: m["gram"].eqNullSafe(F.get(marks, i - 1)["gram"]) | m["gram"].eqNullSafe(F.get(marks, i + 1)["gram"])
        at = F.sort_array(F.transform(F.filter(marks, twin), lambda m: m["at"]))
        return _let(at, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(width)), F.lit(width))), F.lit(0), lambda a, b: a + b))

    gram = lambda w, i: F.struct(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))).alias("gram"), i.alias("at"))
    return F.when(F.size(words) <= width, 0).otherwise(_let(F.sort_array(F.transform(F.slice(words, 1, F.size(words) - width + 1), gram)), covered))


def failed_line(line: Column, max_symbols: float = 0.1) -> Column:
    """True for a line that fails a rule; blank lines pass.

    * navigation: over ``max_symbols`` of the characters are symbols, as in menus, tables and markup;
    * shouting: letters, but no lower-case ones, in a line of 20 characters or more;
    * punctuation: 5 words or more without the end of a sentence;
    * boilerplate: a phrase of notices and page furniture.
    """
    symbols = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", ""))
    return (
        (symbols > F.length(line) * max_symbols)
        | (~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}") & (F.length(line) >= 20))
        | (~line.rlike(SENTENCE_END) & line.rlike(r"\S\s+\S+\s+\S+\s+\S+\s+\S"))
        | line.rlike("(?i)" + "|".join(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.4) -> DataFrame:
    """``(doc, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` for
    every row of ``docs``; ``doc`` is the whole row, ``text`` its text without the lines that fail a rule.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of them lie in repeated
    three-word runs. ``kept``: not so, and the failed lines held at most ``max_lost`` of the characters.
    Words are runs of anything but ASCII white space. A null text has none, stays null and isn't kept.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    with_words = F.filter(lines, lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    counts = _let(text_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    dup_lines = _let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    only = lambda keep: F.coalesce(F.length(F.regexp_replace("text", keep, "")), F.lit(0)).cast("long")
    passed = F.array_join(F.filter(lines, lambda line: ~failed_line(line)), "\n")
    found = rows.select(
        "doc", F.when(F.col("text").isNotNull(), passed).alias("passed"), F.length("text").alias("n_chars"), counts.alias("counts"),
        only(r"[\x20\x09-\x0D]+").alias("word_chars"), only(f"[^{SYMBOLS}]+").alias("n_symbols"), dup_lines.cast("long").alias("n_dup_lines"),
    )
    n_words, n_repeat = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < min_words) | (n_repeat > n_words * max_repeated)
    lost = F.col("n_chars") - F.length("passed")
    return found.select(
        "doc", F.col("passed").alias("text"), n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (lost <= F.col("n_chars") * max_lost)).alias("kept"),
    )

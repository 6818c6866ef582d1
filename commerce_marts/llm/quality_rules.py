"""Quality rules over text statistics, as one projection of built-in Spark functions.

The rules are a table of thresholds on ratios of a text: word length, symbols, stop words,
lines. They are compiled into column expressions, so Spark evaluates all of them in the scan's
own stage, without Python and without moving a row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.llm.common import let

BLANK = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with", "in", "is",
              "der", "die", "das", "und", "ist", "nicht", "mit", "ein", "zu", "den",
              "le", "la", "les", "et", "est", "des", "un", "une", "que", "pour",
              "el", "los", "las", "y", "es", "en", "por", "con", "de", "del")


class Rule(NamedTuple):
    """A text passes when the statistic lies between the bounds, both included."""

    name: str
    statistic: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 12),
    Rule("symbol_ratio", "n_symbols / n_words", None, 0.1),
    Rule("stop_word_ratio", "n_stop_words / n_words", 0.02, None),
    Rule("duplicate_line_ratio", "n_dup_lines / n_lines", None, 0.3),
)


def _repeated_words(hashes: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words (a power of two) that occur more than once.

    ``hashes`` has a 64-bit hash of each word. Hashes of neighbouring runs are combined until
    they cover a window. Only texts with a repeated window are sorted by it; of each repeated
    window, the words up to the next one count.
    """
    def combined(runs: Column, span: int, then: Callable[[Column], Column]) -> Column:
        if span == window:
            return then(F.slice(runs, 1, F.size(runs) - (window - 1)))
        pairs = F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + span)))
        return let(pairs, lambda p: combined(p, 2 * span, then))

    def count(pairs: Column) -> Column:
        same = lambda p, i: F.get(pairs, i)["h"].eqNullSafe(p["h"])
        starts = F.array_sort(F.transform(F.filter(pairs, lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - p, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    def search(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(pairs, count)).otherwise(0)

    return F.when(F.size(hashes) > window, combined(hashes, 1, lambda h: let(h, search))).otherwise(0)


def text_statistics(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add the counts that the rules use to every row of ``docs``. A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stop_words", "n_repeat_words")
    words = F.regexp_extract_all(text, F.lit(f"[^{BLANK}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    stop_words = [F.xxhash64(F.lit(form)) for w in STOP_WORDS for form in {w, w.capitalize(), w.upper()}]
    counts = let(words, lambda w: let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.filter(h, lambda x: x.isin(*stop_words))).alias("n_stop_words"),
        _repeated_words(h, window).alias("n_repeat_words"))))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                                 (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    # The structs are made once per row in a projection of their own.
    return (docs.drop(*names).withColumns({"__w": counts, "__l": line_counts, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
            .withColumns({n: F.col(f"{s}.{n}").cast("long") for n, s in zip(
                names, ("__w", "__w", "", "__l", "__l", "__w", "__w")) if s})
            .drop("__w", "__l"))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the statistics, ``failed_rules`` (names, in the order of the table) and ``passes``.

    A statistic that can't be computed, such as a ratio over no words, breaks no rule.
    """
    def breaks(rule: Rule) -> Column:
        value = F.expr(rule.statistic.replace(" / ", " / nullif(") + ", 0)")
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        return F.coalesce(low | high, F.lit(False))

    failed = F.array_compact(F.array(*(F.when(breaks(r), r.name) for r in rules)))
    return text_statistics(docs).withColumn("failed_rules", failed).withColumn("passes", F.size("failed_rules") == 0)


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of every document. Texts under 20 words, or with over 30 % of their
    words in repeated passages, fail in any case."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (apply_rules(common.documents(spark, base))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"), "failed_rules"))

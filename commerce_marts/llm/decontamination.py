"""Benchmark decontamination with an Aho-Corasick automaton over test questions and answers.

Every window of consecutive words of the benchmark items is a pattern over folded text. One
pass over a document finds all of them, and the hits are mapped back to the original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.session import checkpoint_root
from commerce_marts.sources.tables import read_table

HITS = "array<struct<first_word:int,last_word:int,start:int,end:int>>"


class BenchmarkAutomaton:
    """Finds windows of benchmark items in texts."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        import ahocorasick

        owners: dict[str, set[str | None]] = {}
        for item, text in items:
            words = common.folded_words(text)
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(self._joined(words[k:k + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, own in owners.items():
            self.automaton.add_word(pattern, (len(pattern), sorted(own - {None})))
        self.automaton.make_automaton()
        self.empty = not owners

    @staticmethod
    def _joined(words: list[bytes]) -> str:
        """Words between single blanks, one character a byte."""
        return f" {b' '.join(words).decode('latin-1')} "

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, runs of words inside windows, and ids of the items found."""
        words = common.folded_words(text)
        if self.empty or not words:
            return len(words), [], []
        line = self._joined(words)
        runs, items, at, first = [], set(), 0, -1
        for start, end, own in sorted((e + 1 - n, e, own) for e, (n, own) in self.automaton.iter(line)):
            items.update(own)
            first += line.count(" ", at, start + 1)
            at = start + 1
            last = first + line.count(" ", start + 1, end)
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last])
        places = common.folded_positions(text) if runs else []
        return len(words), [{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
                            for a, b in runs], sorted(items)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       most_chars: int = 2_000_000) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every row of ``docs``.

    ``hits`` are runs of words inside any window of the benchmark (item_id, text), with their
    place in the original text; ``items`` are the ids of the items found. Items of fewer words
    than a window count as one; those without words or text match nothing, and those without an
    id are found but not named. A null text has no words.

    An automaton holds at most about ``most_chars`` of item text, which bounds what is sent to
    the executors. A larger benchmark is scanned in several passes, with the same result.
    """
    checkpoint_root(docs.sparkSession)
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    passes = max(1, math.ceil((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) / most_chars))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        if k:
            docs = docs.checkpoint()
        shared = docs.sparkSession.sparkContext.broadcast(
            BenchmarkAutomaton(benchmark.where(part == k).collect(), window))
        docs = common.append_columns(docs, f"n_words long, __hits{k} {HITS}, __items{k} array<string>",
                                     lambda texts, shared=shared: tuple(zip(*map(shared.value.scan, texts))))
    joined = lambda name: F.flatten(F.array(*(F.col(f"__{name}{k}") for k in range(passes))))
    return (docs.withColumns({"hits": joined("hits"), "items": F.array_sort(F.array_distinct(joined("items")))})
            .drop(*(f"__{name}{k}" for name in ("hits", "items") for k in range(passes))))


def hit_words(hits: str = "hits") -> F.Column:
    """How many different words lie inside the hits."""
    runs = F.transform(hits, lambda h: F.sequence(h["first_word"], h["last_word"]))
    return F.size(F.array_distinct(F.flatten(runs))).cast("long")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items they come from."""
    return (find_contamination(common.documents(spark, base), read_table(spark, base, "benchmark"))
            .select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("hits") > 0).alias("contaminated")))

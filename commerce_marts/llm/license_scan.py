"""License scans: short notices found in spite of a few edits.

A notice with at most k edits keeps one of its k + 1 parts unchanged. Exact search for the
parts locates candidates; bounded-error matching then verifies the edits and gives the span.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common


class Notice(NamedTuple):
    """A phrase in folded words, the license it names, and the edits tolerated in it."""

    phrase: str
    label: str
    edits: int = 1


BASE_NOTICES = (
    Notice("under the mit license", "mit"),
    Notice("apache license version 2", "apache-2"),
    Notice("cc by nc", "cc-by-nc", 0),
)
MORE_NOTICES = (
    Notice("permission is hereby granted free of charge to any person", "mit", 3),
    Notice("gnu general public license", "gpl", 2),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 3),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("all rights reserved", "proprietary"),
)
MATCHES = "array<struct<phrase:string,label:string,edits:int,first_word:int,start:int,end:int>>"


class _Search:
    """One notice: its seeds with their places in the phrase, and its tolerant pattern."""

    def __init__(self, notice: Notice):
        self.notice, self.phrase = notice, notice.phrase.encode()
        size = len(self.phrase) // (notice.edits + 1)
        cuts = [k * size for k in range(notice.edits + 1)] + [len(self.phrase)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.digits = re.findall(rb"\d+", self.phrase)
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.phrase), notice.edits))

    def __call__(self, line: bytes) -> dict[int, tuple[int, int]]:
        """Matches in folded words between blanks: start to (edits, end)."""
        starts = set()
        for offset, seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = line.find(seed, at + 1)
        found, size, slack = {}, len(self.phrase), self.notice.edits
        near = set()
        for s in sorted(starts):
            if s > 0 and line[s - 1:s + size + 1] == b" %s " % self.phrase:
                found[s] = (0, s + size)
            else:
                near.add(s)
        known = sorted(found)
        for s in sorted(near) if slack else ():
            beside = known[bisect_left(known, s - size - slack):bisect_right(known, s + slack)]
            if any(s < found[a][1] for a in beside):
                continue
            m = self.pattern.search(line, max(0, s - slack - 1), s + size + slack + 1)
            # Versions are told apart by their digits, which an edit must not change.
            if m and m.start() not in found and re.findall(rb"\d+", m[0]) == self.digits:
                found[m.start()] = (sum(m.fuzzy_counts), m.end())
                insort(known, m.start())
        return found


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row of ``docs``: each place of a license notice in
    the whole text, with its label, its edits, its first word and its span in code points. A null
    text has no words."""

    def scan(texts: list[str | None]) -> tuple[list[int], list[list[dict]]]:
        searches = [_Search(n) for n in notices]
        counts, matches = [], []
        for text in texts:
            words = common.folded_words(text)
            line = b" %s " % b" ".join(words)
            found = [(start, *match, s.notice) for s in searches for start, match in s(line).items()]
            places = common.folded_positions(text) if found else []
            blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32) if found else []
            counts.append(len(words))
            own = []
            for start, edits, end, notice in sorted(found):
                first, last = (int(k) - 1 for k in np.searchsorted(blanks, (start, end)))
                own.append({"phrase": notice.phrase, "label": notice.label, "edits": edits, "first_word": first,
                            "start": places[first][0], "end": places[last][1]})
            matches.append(own)
        return counts, matches

    return common.append_columns(docs, f"n_words long, notices {MATCHES}", scan)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices of every document: exact ones of the three main phrases, and all labels.
    The score is 1 for an exact notice and lower with the share of edited characters."""
    phrases = [n.phrase for n in BASE_NOTICES]
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*phrases))
    first_words = F.transform("exact", lambda n: n["first_word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    quality = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"])))
    return (find_licenses(common.documents(spark, base)).withColumn("exact", exact)
            .select("doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
                    F.array_min(first_words).cast("long").alias("first_word"),
                    F.array_max(first_words).cast("long").alias("last_word"),
                    labels("exact").alias("base_labels"), labels("notices").alias("labels"),
                    F.coalesce(quality, F.lit(0.0)).alias("score")))

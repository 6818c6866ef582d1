"""Toxicity scores from a learned lexicon, matched in spite of misspellings.

The lexicon holds terms and word stems that labelled texts show to be toxic. It is a trie; a
Levenshtein automaton runs over it, so one pass over a word finds every term within the allowed
edits. How far a term can be trusted is learned too, and each edit lowers it; a similar word that
the labelled texts hold themselves, such as a harmless neighbour, goes by its own labels. A match
that its context shows to be quoted counts less than one addressed to the reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.session import checkpoint_root
from commerce_marts.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = "\"“„«‹", "\"”“»›"


def allowed_edits(term: str) -> int:
    """Misspellings tolerated in a term: none below 5 letters, one below 9, else two."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """The Levenshtein automaton of a word, run over a trie of terms.

    A state maps trie nodes to the fewest edits that reach them. States are made when a word
    first needs them and kept, so common beginnings of words cost one lookup per letter. A term
    that ends in ``*`` is a stem: it matches at the beginning of a word.
    """

    def __init__(self, terms: list[str], most_states: int = 200_000):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.room = [0]
        self.terms, self.most_states = terms, most_states
        for i, term in enumerate(terms):
            node, letters = 0, term.removesuffix("*")
            for letter in letters:
                self.room[node] = max(self.room[node], allowed_edits(letters))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.room.append(0)
                node = self.children[node][letter]
            self.room[node] = max(self.room[node], allowed_edits(letters))
            self.ends[node].append(i)
        self._restart()

    def _restart(self) -> None:
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.stems: list[tuple[int, int, int] | None] = []
        self.wholes: list[tuple[int, int, int] | None] = []
        self.known: dict[frozenset, int] = {}
        self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding what skipped letters of terms reach."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.room[child] and edits < reached.get(child, 9):
                    reached[child] = edits
                    todo.append(child)
        key = frozenset(reached.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
            self.stems.append(self._closest(reached, stems=True))
            self.wholes.append(self._closest(reached, stems=False))
        return self.known[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            if edits < self.room[node] and node:
                reached[node] = min(edits + 1, reached.get(node, 9))
            for other, child in self.children[node].items():
                e = edits + (other != letter)
                if e <= self.room[child] and e < reached.get(child, 9):
                    reached[child] = e
        return self._state(reached)

    def _closest(self, reached: dict[int, int], stems: bool) -> tuple[int, int, int] | None:
        """The best term that ends in a state: fewest edits, then longest."""
        return min(((edits, -len(self.terms[i]), i) for node, edits in reached.items() for i in self.ends[node]
                    if edits <= allowed_edits(self.terms[i].removesuffix("*"))
                    and (not stems or self.terms[i].endswith("*"))), default=None)

    def match(self, word: str) -> tuple[int, int] | None:
        """The closest term of a word, the longest among equals: (term number, edits)."""
        if len(self.states) > self.most_states:
            self._restart()
        state, best = 0, None
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._step(state, letter)
            state = following
            if not self.states[state]:
                break
            if (stem := self.stems[state]) and (best is None or stem < best):
                best = stem
        whole = self.wholes[state] if word else None
        best = whole if whole and (best is None or whole < best) else best
        return best and (best[2], best[0])


class ToxicityModel:
    """A lexicon with the trust in each (term, edits), between 0 and 1, and in single words that
    go before it."""

    def __init__(self, terms: list[str], trust: dict[tuple[int, int], float], quoted: float = 0.3,
                 window: int = 80, neighbours: dict[str, float] | None = None):
        self.automaton, self.trust, self.neighbours = LexiconAutomaton(terms), trust, neighbours or {}
        self.quoted, self.window = quoted, window
        self.words = common.WordTable(self._trusts)

    def _trusts(self, words: list[str]) -> list[float]:
        return [self.neighbours[w] if w in self.neighbours else self.trust.get(self.automaton.match(w), 0.0)
                for w in words]

    def _is_quoted(self, text: str, start: int, end: int) -> bool:
        """Whether a quotation opens before the term and closes after it, within the window."""
        before, after = text[max(0, start - self.window):start], text[end:end + self.window]
        marks = [c for c in before if c in OPENING or c in CLOSING]
        opened = bool(marks) and marks[-1] in OPENING and (marks[-1] != '"' or marks.count('"') % 2 == 1)
        return opened and any(c in CLOSING for c in after)

    def score(self, texts: list[str | None]) -> tuple[list[float], list[list[dict]]]:
        """Per text, the chance that at least one match is abuse, and the matches."""
        lowered = [(t or "").lower() for t in texts]
        words = [WORDS.findall(t) for t in lowered]
        self.words.learn(words)
        scores, spans = [], []
        for text, own in zip(lowered, words, strict=True):
            clean, found = 1.0, []
            if any(map(self.words.__getitem__, own)):
                for m in WORDS.finditer(text):
                    if p := self.words[m[0]]:
                        quoted = self._is_quoted(text, *m.span())
                        clean *= 1 - p * (self.quoted if quoted else 1)
                        found.append({"word": m[0], "start": m.start(), "quoted": quoted})
            scores.append(1 - clean)
            spans.append(found)
        return scores, spans


def fit(texts: DataFrame, least_texts: int = 5, precision: float = 0.9, trusted: float = 0.8,
        per_edit: float = 0.8) -> ToxicityModel:
    """Learn the lexicon from labelled texts (text, toxic 0 or 1).

    A term is a word of at least ``least_texts`` texts of which a share of ``precision`` is
    toxic. Stems of 4 to 6 letters count the same way over the words that begin with them, with
    twice as many occurrences. Of near copies, which share most of their passages, one text counts.
    Terms are kept where the share of their exact matches is at least ``trusted``. A misspelling has
    that share times ``per_edit`` for each edit. Where labelled texts hold the similar word itself,
    its own share decides, and has to be at least ``trusted`` too. Without toxic texts the lexicon is
    empty and every score is 0.
    """
    checkpoint_root(texts.sparkSession)
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    copies = common.let(words, lambda w: F.array_min(F.transform(
        w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))
    table = (texts.where("toxic is not null and text is not null").groupBy("toxic", copies)
             .agg(F.min_by(F.array_distinct(words), F.xxhash64("text")).alias("words"))
             .select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word")
             .agg(F.sum("toxic").cast("long").alias("toxic"), F.count("*").alias("n")).checkpoint())
    stems = (table.select("*", F.explode(F.sequence(F.lit(4), F.lit(6))).alias("size"))
             .where(F.length("word") > F.col("size"))
             .groupBy(F.expr("left(word, size)").alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"),
                                                                    F.count("*").alias("words"))
             .where((F.col("toxic") >= 2 * least_texts) & (F.col("words") >= 3)
                    & (F.col("toxic") >= precision * F.col("n"))))
    exact = table.where((F.length("word") >= 3) & (F.col("toxic") >= least_texts)
                        & (F.col("toxic") >= precision * F.col("n")))
    found = sorted((r[0] for r in stems.select("stem").collect()), key=len)
    shortest: set[str] = set()
    for stem in found:
        if not any(stem[:k] in shortest for k in range(4, len(stem))):
            shortest.add(stem)
    stemmed = lambda word: any(word[:k] in shortest for k in range(4, 7))
    terms = sorted({r[0] for r in exact.select("word").collect() if not stemmed(r[0])} | {s + "*" for s in shortest})
    automaton = texts.sparkSession.sparkContext.broadcast(LexiconAutomaton(terms))

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [(w if m[1] else None, *m, t, n) for w, t, n in zip(batch["word"], batch["toxic"], batch["n"])
                    if (m := automaton.value.match(w))]
            yield pd.DataFrame(hits, columns=["word", "term", "edits", "toxic", "n"])

    sums = (table.mapInPandas(matches, "word string, term long, edits long, toxic long, n long")
            .groupBy("word", "term", "edits").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).collect())
    automaton.unpersist()
    exact = {r["term"]: (r["toxic"] + 0.1) / (r["n"] + 0.2) for r in sums if not r["edits"]}
    trust = {(i, edits): p * per_edit ** edits for i, p in exact.items() if p >= trusted
             for edits in range(allowed_edits(terms[i].removesuffix("*")) + 1)}
    # What a misspelling is trusted with counts like one more labelled text.
    own = {r["word"]: (r["toxic"] + trust.get((r["term"], r["edits"]), 0)) / (r["n"] + 1) for r in sums if r["edits"]}
    return ToxicityModel(terms, trust, neighbours={w: p if p >= trusted else 0.0 for w, p in own.items()})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``matches`` (word, start in the lower-cased text, quoted) to
    every row of ``docs``. A null or empty text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return common.append_columns(docs, "score double, matches array<struct<word:string,start:int,quoted:boolean>>",
                                 lambda texts: shared.value.score(texts))


def document_toxicity(spark: SparkSession, base: str, sample: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from at most ``sample`` labels of four of five folds."""
    docs = common.documents(spark, base)
    held_out = F.coalesce(common.id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = (read_table(spark, base, "labels").where(~held_out & F.col("toxic").isNotNull())
              .select("doc_id", "toxic"))
    model = fit(docs.join(F.broadcast(common.sample_rows(labels, sample)), "doc_id"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("matches").alias("n_matches")))

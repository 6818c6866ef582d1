"""Secret scans with one combined automaton.

The rules are regular expressions. They are compiled together: their syntax trees give a
nondeterministic automaton, subset construction makes it deterministic, and minimisation
shrinks it. Its transition arrays then scan each text once, from its end to its beginning, and
tell every place where a match of any rule begins. A rule's regular expression only extends a
match from such a place to its end, so no text is searched a second time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from operator import length_hint
from re import _constants as op
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common


class Rule(NamedTuple):
    """A kind of secret: its pattern over ASCII, and the least length of a group to count."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
# Public formats: key files, code-hosting tokens, chat tokens, web keys, signed web tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


class _Fragments:
    """Nondeterministic automaton under construction: byte sets and empty moves between states."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, tree: Iterable, start: int, any_case: bool = False) -> int:
        """Attach a syntax tree behind ``start`` and return the state in which it ends."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((self._bytes(kind, value, any_case), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case or bool(value[1] & re.I))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, start, any_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, any_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[end].append(loop)
                    self.empty[self.add(body, loop, any_case)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.empty[end].append(last)
                        end = self.add(body, end, any_case)
                    self.empty[end].append(last)
                    end = last
            else:
                raise ValueError(f"rules can't use {kind}")
            start = end
        return start

    def turn_round(self) -> None:
        """Make the automaton read its texts backwards."""
        moves: list[list] = [[] for _ in self.moves]
        empty: list[list[int]] = [[] for _ in self.empty]
        for s, (out, silent) in enumerate(zip(self.moves, self.empty)):
            for among, t in out:
                moves[t].append((among, s))
            for t in silent:
                empty[t].append(s)
        self.moves, self.empty = moves, empty

    @staticmethod
    def _bytes(kind, value, any_case: bool) -> frozenset[int]:
        found: set[int] = set()
        for k, v in [(kind, value)] if kind is op.LITERAL else value:
            if k not in (op.LITERAL, op.RANGE):
                raise ValueError(f"rules can't use {k} in a set")
            found.update([v] if k is op.LITERAL else range(v[0], v[1] + 1))
        if any_case:
            found |= {ord(f(chr(b))) for b in found for f in (str.lower, str.upper)}
        if max(found) > 127:
            raise ValueError("rules must be ASCII")
        return frozenset(found)


class RuleAutomaton:
    """Transition arrays that find, in one pass over a text, where matches of all rules begin."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(r.pattern) for r in rules]
        parts = _Fragments()
        starts = [parts.state() for _ in rules]
        ends = {parts.add(self._shortest(syntax.parse(r.pattern), r), s) for r, s in zip(rules, starts)}
        parts.turn_round()
        sets = {s for moves in parts.moves for s, _ in moves}
        kinds: dict[frozenset, int] = {}
        self.byte_class = bytes(kinds.setdefault(frozenset(s for s in sets if b in s), len(kinds))
                                for b in range(256))
        self._determinise(parts, ends, starts, [self.byte_class.index(k) for k in range(len(kinds))])
        self._minimise()

    @staticmethod
    def _shortest(tree: Iterable, rule: Rule) -> list:
        """The rule up to where a match is certain: a repetition at its end needn't go on. A
        rule that is one run of characters is counted up to its least length."""
        *before, (kind, value) = tree
        if kind is op.SUBPATTERN:
            return [*before, (kind, (*value[:3], RuleAutomaton._shortest(value[3], rule._replace(least=0))))]
        if kind is op.MAX_REPEAT:
            times = value[0] if before else max(value[0], rule.least)
            return [*before, (kind, (times, times, value[2]))]
        return [*before, (kind, value)]

    def _determinise(self, parts: _Fragments, origins: set[int], found: list[int], samples: list[int]) -> None:
        def closure(states: set[int]) -> frozenset[int]:
            todo = list(states)
            while todo:
                for s in parts.empty[todo.pop()]:
                    if s not in states:
                        states.add(s)
                        todo.append(s)
            return frozenset(states)

        first = closure(origins)
        numbers, todo = {first: 0}, [first]
        self.moves: list[list[int]] = []
        self.reports: list[tuple[int, ...]] = []
        for states in todo:  # grows while it is read
            self.reports.append(tuple(i for i, s in enumerate(found) if s in states))
            row = []
            for b in samples:
                after = closure({t for s in states for among, t in parts.moves[s] if b in among} | first)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            self.moves.append(row)

    def _minimise(self) -> None:
        """Merge states that no continuation tells apart, by refining blocks until stable."""
        block, count = self.reports, 0
        while True:
            seen: dict[tuple, int] = {}
            block = [seen.setdefault((block[s], *(block[t] for t in row)), len(seen))
                     for s, row in enumerate(self.moves)]
            if len(seen) == count:
                break
            count = len(seen)
        sample = {b: s for s, b in reversed(list(enumerate(block)))}
        # Reporting states get the highest numbers, so that one comparison tells them.
        order = sorted(sample, key=lambda b: (self.reports[sample[b]] != (), sample[b] != 0))
        place = {b: i for i, b in enumerate(order)}
        self.start = place[block[0]]
        reports = [self.reports[sample[b]] for b in order]
        self.moves = [[place[block[t]] for t in self.moves[sample[b]]] for b in order]
        self.reports, self.quiet = reports, sum(not r for r in reports)

    def starts(self, text: str) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Every place in the text where matches begin, in order, with the numbers of their rules."""
        # One byte for each code point; all that aren't ASCII are alike to the rules.
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128).astype(np.uint8)
        moves, quiet, state, found = self.moves, self.quiet, self.start, []
        left = iter(codes[::-1].tobytes().translate(self.byte_class))
        for kind in left:
            state = moves[state][kind]
            if state >= quiet:
                found.append((length_hint(left), state))
        return ((at, self.reports[state]) for at, state in reversed(found))

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in code points, by start and then rule."""
        done, found = [0] * len(self.rules), []
        for start, rules in self.starts(text or ""):
            for i in rules:
                if start >= done[i]:
                    match = self.patterns[i].match(text, start)
                    done[i] = match.end()
                    if len(match[self.rules[i].group]) >= self.rules[i].least:
                        found.append((start, i, match.end()))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every row of ``docs``, found in its
    whole text. Positions count code points and ends are exclusive. Matches of one kind don't
    overlap. A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(RuleAutomaton(rules))

    def scan(texts: list[str | None]) -> list[list]:
        automaton = shared.value
        return [[[{"kind": automaton.rules[i].kind, "start": a, "end": b} for a, i, b in automaton.spans(t)]
                 for t in texts]]

    return common.append_columns(docs, "secrets array<struct<kind:string,start:int,end:int>>", scan)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts of ``docs`` by a mark; overlapping spans become one.
    Rows, other columns and texts without secrets stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(RuleAutomaton(rules))

    def mask(text: str | None) -> str | None:
        parts, done = [], 0
        for start, _, end in shared.value.spans(text):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    return common.append_columns(docs, "__masked string", lambda texts: [[mask(t) for t in texts]]).select(
        *(F.col("__masked").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts of base secrets per document, and digests that pin the spans down."""
    found = find_secrets(common.documents(spark, base))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    count = {r.kind: F.size(of_kind(r.kind)).cast("long") for r in BASE_RULES}
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base_spans = F.filter("secrets", lambda s: s["kind"].isin(*count))
    return found.select("doc_id", *(n.alias(f"n_{k}") for k, n in count.items()),
                        F.sha2(joined(base_spans), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))

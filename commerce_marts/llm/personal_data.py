"""Personal data in texts, learned without labels.

Strict formats (e-mail and network addresses, card and international phone numbers) always count.
Looser candidates, such as local phone numbers and names, are voted on by three kinds of labelers:
regular expressions with their checksums, gazetteers, and the words before the candidate. No
labeler is right every time. Expectation-maximisation over the votes of the whole corpus estimates
how far each can be trusted, and the resulting chances train a span classifier, which also sees
the shape and the surroundings of a candidate and has the last word on it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common

STRICT = ("email", "ip", "card", "phone")
LOOSE = ("local_phone", "national_id", "account", "person")
KINDS = STRICT + LOOSE

# Words that announce personal data of a kind, in the same languages.
ANNOUNCING = {
    "local_phone": frozenset("phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil".split()),
    "national_id": frozenset("ssn social security insurance sozialversicherungsnummer sécurité sociale seguridad social".split()),
    "account": frozenset("iban account bank konto bankverbindung compte banque cuenta banco".split()),
    "person": frozenset("name mr mrs ms dr dear regards signed herr frau monsieur madame señor señora nombre nom".split()),
}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATES = {
    "local_phone": re.compile(r"(?<![\w+(./-])(?:\([0-9]{2,5}\)|0?[0-9]{2,4})[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w/-]|\.[0-9])"),
    "national_id": re.compile(r"(?<![\w+./-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w/-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "person": re.compile(rf"(?<!\w)(?!(?:{'|'.join(sorted(w.title() for w in ANNOUNCING['person']))})(?!\w))[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
                         r"(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+){1,2}(?!\w)"),
}

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan Joseph
    Jessica Thomas Sarah Charles Karen Daniel Emily Peter Anna Hans Ursula Klaus Monika Stefan Sabine Andreas Petra
    Jürgen Heike Lukas Lena Pierre Marie Jean Nathalie Philippe Isabelle Nicolas Camille Antoine Chloé Carlos María
    José Carmen Antonio Ana Francisco Laura Javier Lucía Miguel Sofía Pablo Elena""".split())
# Country codes that bank account numbers of western Europe and Brazil begin with.
ACCOUNT_COUNTRIES = frozenset("AT BE BR CH DE DK ES FI FR GB IE IT LU NL NO PT SE".split())
# Words before numbers and names that are not personal.
DISMISSING = frozenset("""
    version release build isbn issn order invoice part model article figure table page chapter section total price
    bestellung rechnung seite kapitel commande facture chapitre pedido factura página street city mount lake""".split())
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A possible piece of personal data, the labelers' votes on it (-1, 0 or 1) and its looks."""

    start: int
    end: int
    kind: str
    votes: tuple[int, int, int]
    looks: tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything in a strict format; spans of one kind don't overlap."""
    found, done, bound = [], 0, 0
    for m in _AT_DOMAIN.finditer(text):
        # The part before the sign is looked for backwards, which keeps long texts cheap.
        before = text[max(done, bound):m.start()]
        size = len(before) - len(before.rstrip(_LOCAL_PART))
        bound = m.start() + 1
        if size:
            done = m.end()
            found.append((m.start() - size, done, "email"))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _by_format(kind: str, value: str) -> int:
    """What the format itself tells: checksums, area codes, impossible numbers."""
    digits = _digits(value)
    if kind == "account":
        compact = value.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1 else -1
    if kind == "national_id":
        return -1 if digits[0] == "9" or digits[:3] in ("000", "666") or "00" == digits[3:5] else 1
    if kind == "local_phone":
        return -1 if len(set(digits)) < 3 else 1 if value[0] in "(0" else 0
    return 0


def _by_gazetteer(kind: str, value: str) -> int:
    if kind == "person":
        return 1 if value.split(" ")[0] in GIVEN_NAMES else -1
    if kind == "account":
        return 0 if value[:2] in ACCOUNT_COUNTRIES else -1  # a country alone doesn't make an account
    return 0


def _by_context(kind: str, before: str) -> int:
    words = [w.lower() for w in _WORD.findall(before)[-4:]]
    return 1 if not ANNOUNCING[kind].isdisjoint(words) else -1 if not DISMISSING.isdisjoint(words) else 0


def _neighbour(c: str) -> int:
    """0 for white space or the text's edge, 1 for sentence marks and brackets, 2 for anything else."""
    return 0 if not c or c.isspace() else 1 if c in ".,;:!?()\"'" else 2


def loose_candidates(text: str, strict: Iterable[tuple[int, int, str]] = ()) -> list[Candidate]:
    """Candidates of the looser kinds that overlap neither strict spans nor one another."""
    taken = sorted((a, b) for a, b, _ in strict)
    raw = sorted((m.start(), m.end(), kind) for kind, pattern in _CANDIDATES.items() for m in pattern.finditer(text))
    found, at, done = [], 0, 0
    for start, end, kind in raw:
        while at < len(taken) and taken[at][0] < end:
            done = max(done, taken[at][1])
            at += 1
        if start < done:
            continue
        done = end
        value = text[start:end]
        votes = (_by_format(kind, value), _by_gazetteer(kind, value), _by_context(kind, text[max(0, start - 40):start]))
        looks = (_neighbour(text[max(0, start - 2):start].strip()[-1:]), _neighbour(text[end:end + 1]), min(3, (end - start) // 8))
        found.append(Candidate(start, end, kind, votes, looks))
    return found


class SpanClassifier:
    """Decides on candidates by their kind, votes and looks; trained on counts of these."""

    BEFORE = 8.0, 2.0  # a labeler is first taken to be right in 8 of 10 votes

    def __init__(self, seen: dict[tuple, int]):
        """``seen`` counts the candidates with equal (kind, votes, looks)."""
        rows = [*seen] + [(k, v, (0, 0, 1)) for k in LOOSE for v in product((-1, 0, 1), repeat=3)]
        # Every combination of votes takes part with a small weight, so that unseen ones are decided too.
        weight = np.array([*seen.values()] + [0.1] * (len(rows) - len(seen)), dtype=float)
        chance = np.zeros(len(rows))
        self.trust: dict[str, np.ndarray] = {}
        for kind in LOOSE:
            own = np.array([r[0] == kind for r in rows])
            votes = np.array([r[1] for r, o in zip(rows, own) if o])
            chance[own], self.trust[kind] = self._estimate(votes, weight[own])
        self.weights = self._train(np.array([self._features(*r) for r in rows]), chance, weight)

    @classmethod
    def _estimate(cls, votes: np.ndarray, weight: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation: the chance that each candidate is personal, and how often each
        labeler votes rightly on those that are and on those that aren't. Abstaining tells nothing,
        and no labeler is taken to be worse than chance."""
        right, wrong = cls.BEFORE
        trust, share = np.full((2, votes.shape[1]), right / (right + wrong)), 0.5
        for _ in range(rounds):
            yes, no = np.log(trust), np.log(1 - trust)
            odds = (np.log(share / (1 - share)) + (votes > 0) @ (yes[0] - no[1]) + (votes < 0) @ (no[0] - yes[1]))
            chance = 1 / (1 + np.exp(-odds))
            for row, (mass, vote) in enumerate(((chance * weight, votes > 0), ((1 - chance) * weight, votes < 0))):
                trust[row] = np.maximum(0.5, (right + mass @ vote) / (right + wrong + mass @ (votes != 0)))
            share = (5 + chance @ weight) / (10 + weight.sum())
        return chance, trust

    @staticmethod
    def _features(kind: str, votes: tuple, looks: tuple) -> np.ndarray:
        own = np.zeros((len(LOOSE), 7))
        own[LOOSE.index(kind)] = [1, *(v > 0 for v in votes), *(v < 0 for v in votes)]
        marks = np.zeros((3, 4))
        marks[range(3), looks] = 1
        return np.concatenate([own.ravel(), marks.ravel()])

    @staticmethod
    def _train(x: np.ndarray, chance: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> np.ndarray:
        """Logistic regression on chances instead of labels, by Newton's method."""
        w = np.zeros(x.shape[1])
        weight = weight / weight.sum() * len(weight)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (p - chance)) + penalty * w
            w -= np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        return w

    def accepts(self, c: Candidate) -> bool:
        return float(self._features(c.kind, c.votes, c.looks) @ self.weights) >= 0

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """All personal data in a text, by start and then kind."""
        if not text:
            return []
        strict = strict_spans(text)
        found = strict + [(c.start, c.end, c.kind) for c in loose_candidates(text, strict) if self.accepts(c)]
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def learn_spans(docs: DataFrame) -> SpanClassifier:
    """Train on the candidates of all texts of ``docs``. Spark counts those that look and are voted on
    alike; there are at most a few thousand different ones, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in common.slices(batch, "text"):
                for text in part["text"].to_pylist():
                    seen.update((LOOSE.index(c.kind), *c.votes, *c.looks) for c in loose_candidates(text, strict_spans(text)))
        keys = pa.array([list(k) for k in seen], pa.list_(pa.int32()))
        yield pa.record_batch([keys, pa.array(seen.values(), pa.int64())], names=["candidate", "n"])

    rows = (docs.select("text").where("text is not null").mapInArrow(count, "candidate array<int>, n long")
            .groupBy("candidate").agg(F.sum("n").alias("n")).collect())
    return SpanClassifier({(LOOSE[k[0]], tuple(k[1:4]), tuple(k[4:])): n for k, n in rows})


def find_personal_data(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Add ``personal``, an array of (kind, start, end), to every row of ``docs``, found in its whole
    text. Positions count code points and ends are exclusive. A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(texts: list[str | None]) -> list[list]:
        return [[[{"kind": k, "start": a, "end": b} for a, b, k in shared.value.spans(t)] for t in texts]]

    return common.append_columns(docs, "personal array<struct<kind:string,start:int,end:int>>", scan)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts of strict kinds per document, and digests that pin the spans down."""
    docs = common.documents(spark, base)
    found = find_personal_data(docs, learn_spans(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("personal", lambda s: s["kind"] == kind)
    strict = F.filter("personal", lambda s: s["kind"].isin(*STRICT))
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in STRICT),
                        F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))

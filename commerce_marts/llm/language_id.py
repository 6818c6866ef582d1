"""Language identification with piece unigrams, marginalised over segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability
of a word is the sum, over all ways to cut it into pieces, of the product of their
probabilities; a forward pass computes it without listing the segmentations. Probabilities are
learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.session import checkpoint_root
from commerce_marts.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
UNDETERMINED = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str, longest: int = 8) -> list[str]:
    """Lower-cased letter pieces of a sentencepiece model, with their word-start mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces
                  if len(p) <= longest and (p == WORD_START or LETTERS.fullmatch(p.removeprefix(WORD_START))))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)


def _key(piece: str) -> int:
    """A 64-bit number for a piece, built letter by letter."""
    key = 0
    for letter in piece:
        key = (key * int(MIX) + ord(letter)) % 2**64
    return key


class PieceUnigrams:
    """Piece probabilities per language; rows are pieces, then 'unknown letter', then 'no piece'."""

    def __init__(self, pieces: list[str], languages: list[str], probabilities: np.ndarray | None = None,
                 longest_run: int = 48):
        self.keys = pd.Index(np.array([_key(p) for p in pieces], dtype=np.uint64))
        self.longest = max(map(len, pieces), default=1)
        self.languages, self.longest_run = languages, longest_run
        n = len(pieces)
        if probabilities is None:
            probabilities = np.full((n + 1, len(languages)), 1 / (n + 1))
        self.p = np.vstack([probabilities, np.zeros((1, len(languages)))])
        self.index = common.WordTable(self._remember)
        self.scores: list[np.ndarray] = []

    def _lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]], np.ndarray]]:
        """Words by length: their positions, the spans (a, b), and the piece row of each span."""
        unknown, none = len(self.keys), len(self.keys) + 1
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for n in np.unique(sizes).tolist():
            where = np.flatnonzero(sizes == n)
            spans = [(a, b) for a in range(n) for b in range(a + 1, min(n, a + self.longest) + 1)]
            for at in np.array_split(where, len(where) // 5_000 + 1):
                codes = _code_points("".join(words[i] for i in at)).reshape(len(at), n).T
                keys = np.empty((len(spans), len(at)), dtype=np.uint64)
                for k, (a, b) in enumerate(spans):
                    keys[k] = codes[a] if b == a + 1 else keys[k - 1] * MIX + codes[b - 1]
                rows = self.keys.get_indexer(keys.ravel()).reshape(keys.shape)
                for k, (a, b) in enumerate(spans):
                    rows[k][rows[k] < 0] = unknown if b == a + 1 else none
                yield at, spans, rows

    def _forward(self, spans: list[tuple[int, int]], rows: np.ndarray) -> np.ndarray:
        alpha = np.zeros((spans[-1][1] + 1, rows.shape[1], self.p.shape[1]))
        alpha[0] = 1
        for k, (a, b) in enumerate(spans):
            alpha[b] += alpha[a] * self.p[rows[k]]
        return alpha

    def _parts(self, words: list[str]) -> tuple[np.ndarray, list[str]]:
        """The parts of words with their start mark, after the position of the word each is from. Runs of
        letters over ``longest_run`` are cut into parts of that length, which keeps the products
        in range."""
        step = self.longest_run
        marked = [WORD_START + w for w in words]
        parts = [(i, w[k:k + step]) for i, w in enumerate(marked) for k in range(0, len(w), step)]
        return np.array([i for i, _ in parts], dtype=np.int64), [w for _, w in parts]

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), self.p.shape[1]))
        owner, parts = self._parts(words)
        for at, spans, rows in self._lattices(parts):
            np.add.at(out, owner[at], np.log(np.maximum(self._forward(spans, rows)[-1], 1e-300)))
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected per language, words weighted by their counts."""
        out = np.zeros_like(self.p)
        owner, parts = self._parts(words)
        for at, spans, rows in self._lattices(parts):
            alpha = self._forward(spans, rows)
            beta = np.zeros_like(alpha)
            beta[-1] = weights[owner[at]] / np.maximum(alpha[-1], 1e-300)
            for k in range(len(spans) - 1, -1, -1):
                a, b = spans[k]
                p = self.p[rows[k]]
                np.add.at(out, rows[k], alpha[a] * p * beta[b])
                beta[a] += p * beta[b]
        return out[:-1]

    def _remember(self, words: list[str]) -> range:
        if not self.index:
            self.scores = [np.zeros((0, len(self.languages)), dtype=np.float32)]
        start = sum(map(len, self.scores))
        self.scores.append(self.log_likelihood(words).astype(np.float32))
        return range(start, start + len(words))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior under equal priors."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        words = pc.split_pattern_regex(pc.utf8_lower(pa.array([t or "" for t in texts], pa.string())), r"\P{L}+")
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self.index.learn([distinct])
        self.scores = [np.concatenate(self.scores)] if self.scores else []
        at = np.fromiter(map(self.index.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        # A split leaves at least one part, which is empty in a text without letters.
        real = np.fromiter(map(bool, distinct), dtype=bool, count=len(distinct))
        scores = np.where(real[:, None], self.scores[0][at].astype(np.float64), 0) if self.scores else np.zeros((0, 1))
        rows, starts = found.indices.to_numpy(), words.offsets.to_numpy()[:-1]
        total = np.add.reduceat(scores[rows], starts)
        known = np.logical_or.reduceat(real[rows], starts)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)],
                np.where(known, score, 0.0).tolist())


def fit(docs: DataFrame, vocabulary_path: str, per_language: int = 1500, rounds: int = 3,
        smoothing: float = 0.05) -> PieceUnigrams:
    """Learn piece probabilities from the rows of ``docs`` (doc_id, text, lang).

    The model is fitted on about ``per_language`` texts of each language, chosen by the hash of
    their id. Rows without a language or text are left out. Without any row the model knows no
    language and calls every text undetermined.
    """
    pieces = vocabulary(vocabulary_path)
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return PieceUnigrams(pieces, [])
    share = F.lit(0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, int(1_000_000 * per_language / n)).otherwise(share)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    checkpoint_root(docs.sparkSession)
    table = (chosen.select("lang", words.alias("word")).where("word != ''").groupBy("word")
             .agg(*(F.count(F.when(F.col("lang") == g, 1)).alias(f"n{i}") for i, g in enumerate(languages)))
             .checkpoint())
    model = PieceUnigrams(pieces, languages)
    for _ in range(rounds):
        current = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = current.value.expected_counts(batch["word"].tolist(),
                                                      batch.drop(columns="word").to_numpy(dtype=float))
                piece, language = np.nonzero(found)
                yield pd.DataFrame({"piece": piece, "language": language, "n": found[piece, language]})

        sums = (table.mapInPandas(expect, "piece long, language long, n double")
                .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        p = np.full((len(pieces) + 1, len(languages)), smoothing)
        p[sums["piece"], sums["language"]] += sums["n"]
        model = PieceUnigrams(pieces, languages, p / p.sum(axis=0))
        current.unpersist()
    return model


def identify(docs: DataFrame, model: PieceUnigrams) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole text.
    A text that is null or has no letter is 'und' with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return common.append_columns(docs, "lang_pred string, score double",
                                 lambda texts: shared.value.predict(texts))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three of four id folds."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(common.id_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit(docs.where(~held_out), common.tokenizer_file("piece_bpe_32k.model"))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))

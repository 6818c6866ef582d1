"""Byte-level BPE over tables of distinct words.

Spark splits the texts into the words that the encoding never crosses. Each Python worker keeps
a table of bounded size with the ids of the words it has met, and looks them up at every position;
a word is encoded again by other workers, and after a full table was emptied. Decoding looks up
each id in an array of pieces. Neither joins tables, so no row per word position is shuffled.
Both keep the whole text, in order, within its own row.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from commerce_marts.llm import common

# White space as Unicode defines it; Java's own class knows only the ASCII part.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# How byte-level BPE splits a text before it merges pieces.
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


# Byte-level pieces are written with one printable character for each byte.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = ({b: chr(b) for b in _PLAIN}
                   | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PLAIN)})


class Vocabulary:
    """A byte-level tokenizer file's encoder for single words, and the bytes of each of its pieces."""

    def __init__(self, path: str, most_words: int = 400_000):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        self.words = common.WordTable(self.encode_words, most_words)
        described = json.loads(self.source)
        self.special = [t["content"] for t in described["added_tokens"]]
        # Words of letters that the file's rules neither change nor cut: its model can take them as
        # they are. Files that normalise text do so to lower case, and drop white space.
        self.unchanged = re.compile("[a-zß-öø-ÿ]+" if described["normalizer"] else " ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
        self.size = 1 + max([*described["model"]["vocab"].values(), *(t["id"] for t in described["added_tokens"])])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("tokenizer", "pieces")}

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word as packed 32-bit integers."""
        model, simple = self.tokenizer.model, [*map(self.unchanged.fullmatch, words)]
        others = self._encode_any([w for w, s in zip(words, simple) if not s])
        for word, is_simple in zip(words, simple):
            if is_simple:
                written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                yield array("I", [t.id for t in model.tokenize(written)]).tobytes()
            else:
                yield next(others)

    def _encode_any(self, words: list[str]) -> Iterator[bytes]:
        for k in range(0, len(words), 1000):
            some = words[k:k + 1000]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            # A word may give no ids, so its end is looked up, not counted.
            owners = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
            ends = np.searchsorted(owners, np.arange(len(some)), side="right")
            starts = np.searchsorted(owners, np.arange(len(some)), side="left")
            yield from (ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist()))

    @cached_property
    def pieces(self) -> pa.Array:
        """Bytes by id."""
        byte = {c: b for b, c in BYTE_CHARACTERS.items()}
        by_id = {i: p for p, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        piece = lambda p: bytes(byte[c] for c in p) if all(c in byte for c in p) else p.encode()
        return pa.array([piece(by_id.get(i, "")) for i in range(max(by_id) + 1)], pa.binary())


def split_words(text: Column, special: list[str]) -> Column:
    """The words of a text, special tokens among them as words of their own."""
    words = lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0))
    if not special:
        return words(text)
    quoted = "|".join(rf"\Q{s}\E" for s in special)
    parts = F.split(text, rf"(?={quoted})|(?<={quoted})", -1)
    apart = F.flatten(F.transform(parts, lambda p: F.when(p.isin(*special), F.array(p)).otherwise(words(p))))
    return F.when(text.rlike(quoted), apart).otherwise(words(text))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``ids``, the token ids of the whole text, to every row of ``docs``; null is empty.
    Without ``keep_text`` the ids take the text's place, and texts never leave the JVM whole."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema if f.name.lower() not in ("ids", "__words")
            and (keep_text or f.name.lower() != text.lower())]
    words = split_words(F.coalesce(F.col(text), F.lit("")), vocabulary.special)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.words
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                texts = common.string_lists(part["__words"])
                table.learn(texts)
                packed = [b"".join(map(table.__getitem__, t)) for t in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), ids)],
                    names=[*(f.name for f in kept), "ids"])

    return (docs.select(*(F.col(f"`{f.name}`") for f in kept), words.alias("__words"))
            .mapInArrow(run, StructType([*kept]).add("ids", ArrayType(IntegerType()))))


def decode(encoded: DataFrame, vocabulary: Vocabulary, result: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for to every row; bytes that aren't UTF-8 become U+FFFD.
    Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in encoded.schema if f.name.lower() != result.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ids = part["ids"]
                found = pa.ListArray.from_arrays(_offsets(ids), pieces.take(ids.flatten()))
                joined = pc.binary_join(found, b"").to_pylist()
                texts = [None if null else t.decode("utf-8", "replace")
                         for t, null in zip(joined, ids.is_null().to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), pa.array(texts, pa.string())],
                                                 names=[*(f.name for f in kept), result])

    return encoded.mapInArrow(run, StructType([*kept]).add(result, StringType()))


def _offsets(lists: pa.ListArray) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.cumsum([0, *sizes], dtype=np.int32))


def round_trip_digests(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    vocabulary = Vocabulary(common.tokenizer_file("byte_bpe_50k.json"))
    decoded = decode(encode(common.documents(spark, base), vocabulary, keep_text=False), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))

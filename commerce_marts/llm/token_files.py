"""Token ids in Arrow files with fixed-size lists.

A corpus becomes one stream of token ids in ascending document order, each document followed by
an end id. The stream is cut into sequences of equal length, which lie in Arrow's stream-file
format as fixed-size lists, with a mask that marks padding. Such a file can be mapped into
memory, and any sequence or document read from it without copying or decoding the rest.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.llm.bpe import Vocabulary
from commerce_marts.session import checkpoint_root

BATCH = 64  # sequences in a record batch
SLICE_BYTES = 8_000_000  # texts that are encoded together


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


class SequenceWriter:
    """Packs ids into equal-length sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, width: str):
        self.files, self.path = _filesystem(path)
        self.files.create_dir(self.path.rpartition("/")[0])
        self.length, self.width = length, np.dtype(width)
        ids, mask = pa.list_(pa.from_numpy_dtype(self.width), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema([("input_ids", ids), ("mask", mask)])
        self.sink = self.files.open_output_stream(self.path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= BATCH * self.length:
            self._write(self.count // (BATCH * self.length) * BATCH * self.length)

    def _write(self, size: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.width)
        self.waiting, self.count = [ids[size:]], max(0, len(ids) - size)
        ids, real = ids[:size], min(size, len(ids))
        padded = np.zeros(size, self.width)
        padded[:real] = ids
        for k in range(0, size, BATCH * self.length):
            part = padded[k:k + BATCH * self.length]
            mask = np.arange(k, k + len(part)) < real
            self.writer.write(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                                               for x in (part, mask)], schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._write(-(-self.count // self.length) * self.length)
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences and to the id stream of a written file."""

    def __init__(self, path: str):
        files, path = _filesystem(path)
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("input_ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the k-th sequence."""
        batch = self.reader.get_batch(k // BATCH)
        at = slice(k % BATCH * self.length, (k % BATCH + 1) * self.length)
        return (batch["input_ids"].flatten().to_numpy()[at],
                batch["mask"].flatten().to_numpy(zero_copy_only=False)[at])

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the stream from ``start``; a view if they lie in one batch."""
        size, parts = BATCH * self.length, []
        while count > 0:
            batch = self.reader.get_batch(start // size)["input_ids"].flatten().to_numpy()
            parts.append(batch[start % size:start % size + count])
            if not len(parts[-1]):
                raise EOFError("the id stream ends before the ids asked for")
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


class SpacedWords(common.WordTable):
    """Ids of the words between ASCII white space.

    Words that differ in the case of A to Z or in closing punctuation share their encoding.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(self.encode)
        self.vocabulary = vocabulary
        self.parts = common.WordTable(self.encode_parts, vocabulary.words.limit)
        self.special = "|".join(re.escape(s.lower()) for s in vocabulary.special)

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of parts that are encoded alike wherever they stand."""
        model = self.vocabulary.tokenizer.model
        plain = [p.isascii() and p.islower() and p.isalpha() for p in parts]
        others = iter(self.vocabulary.encode_words([p for p, simple in zip(parts, plain) if not simple]))
        for part, simple in zip(parts, plain):
            # The vocabulary's file neither changes nor cuts such words, so its model takes them directly.
            yield array("I", [t.id for t in model.tokenize(part)]).tobytes() if simple else next(others)

    def encode(self, words: list[str]) -> list[bytes]:
        stems = [w.rstrip(punctuation) for w in words]
        special = re.compile(self.special or "(?!)")
        for k, (word, stem) in enumerate(zip(words, stems)):
            # Only a letter or digit is sure to end a piece before the punctuation.
            if not stem or len(stem) < len(word) and (not stem[-1].isalnum() or stem[-1] >= "\u0250" or special.search(word.lower())):
                stems[k] = word
        ends = [w[len(s):] for w, s in zip(words, stems)]
        self.parts.learn([stems, ends])
        return [self.parts[a] + self.parts[b] if b else self.parts[a] for a, b in zip(stems, ends)]


def encode_texts(texts: pa.Array, table: SpacedWords, end: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one run, each text followed by ``end``, and how many each text has.

    Arrow splits the texts and numbers their distinct words. Only these are looked up or encoded;
    their ids are then copied to every place where the word stands."""
    texts = pc.fill_null(texts, "")
    lowered = pc.ascii_lower(texts)
    if not (table.special and pc.any(pc.match_substring_regex(lowered, table.special)).as_py()):
        texts = lowered  # special tokens count only in their own case
    words = pc.ascii_split_whitespace(texts)
    numbered = words.flatten().dictionary_encode()
    distinct = numbered.dictionary.to_pylist()
    table.learn([distinct])
    ids = pa.array([*map(table.__getitem__, distinct), end], pa.large_binary())
    ends = np.cumsum(words.value_lengths().to_numpy())
    places = np.insert(numbered.indices.to_numpy(), ends, len(distinct))
    _, offsets, data = ids.take(pa.array(places)).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(places) + 1)
    return (np.frombuffer(data, "<u4", offsets[-1] // 4),
            np.diff(offsets[ends + np.arange(1, len(texts) + 1)], prepend=0) // 4)


def write_sequences(docs: DataFrame, vocabulary: Vocabulary, folder: str, end_id: int,
                    length: int = 2048) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and write them below ``folder``, which must be
    shared storage. Returns the documents' index: ``doc_id, file, file_start, n_tokens``.

    Files follow each other in ascending order of doc_id, null first; rows of equal id are ordered
    by their text. A null text is empty and has only the end id. The vocabulary must ignore
    case, and treat white space and the change from letters to punctuation as boundaries. Ids take two bytes if
    the vocabulary has at most 65,536. Every attempt of a task writes a file of its own and only
    the index names the valid ones, so a lost executor leaves no damage.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(SpacedWords(vocabulary))
    width = "<u2" if max(vocabulary.size - 1, end_id) < 2 ** 16 else "<u4"
    run_folder = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = shared.value, np.array([end_id], "<u4").tobytes()
        name = f"{run_folder}/part-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.arrow"
        out, start = None, 0
        for batch in batches:
            for part in common.slices(batch, "text", SLICE_BYTES):
                out = out or SequenceWriter(name, length, width)
                ids, sizes = encode_texts(part["text"], table, end)
                out.add(ids.astype(width))
                starts = start + np.cumsum(sizes) - sizes
                start += len(ids)
                yield pa.record_batch([part["doc_id"], pa.array([name] * len(sizes)), pa.array(starts), pa.array(sizes)],
                                      names=["doc_id", "file", "file_start", "n_tokens"])
        if out:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(write, f"doc_id {kind}, file string, file_start long, n_tokens long").checkpoint())


def read_sequences(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files: ``doc_id, start, n_tokens, ids_crc32``.
    ``start`` counts the ids of all documents before it, over all files."""
    sizes = {r["file"]: r["n"] for r in index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()}
    before = dict(zip(sizes, accumulate(sizes.values(), initial=0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, SequenceFile] = {}
        for batch in batches:
            starts, sums = [], []
            for name, start, n in zip(*(batch[c].to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if name not in opened:
                    opened = {name: SequenceFile(name)}
                sums.append(zlib.crc32(opened[name].ids(start, n).astype("<u4")))
                starts.append(before[name] + start)
            yield pa.record_batch([batch["doc_id"], pa.array(starts, pa.int64()), batch["n_tokens"],
                                   pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token files, read it back, and give each document's place and checksum."""
    vocabulary = Vocabulary(common.tokenizer_file("word_bpe_49k.json"), most_words=1_000_000)
    return read_sequences(write_sequences(common.documents(spark, base), vocabulary,
                                          f"{checkpoint_root(spark)}/token_files", end_id=2))

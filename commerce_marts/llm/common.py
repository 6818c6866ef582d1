"""Helpers shared by the corpus operators: reading tables, running a Python function over
text in Arrow batches of bounded size, and remembering results per distinct word.

Every operator built on :func:`append_columns` handles odd input the same way: a null text
counts as empty unless its docstring says otherwise, all rows are kept (repeated ones too),
an empty table gives an empty result, and an input column that has the name of a result
column is replaced by it, whatever its case.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commerce_marts.sources.tables import read_table

SLICE_BYTES = 4_000_000

# Letters A to Z in lower case; every other ASCII character but a-z and 0-9 is a blank.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_FOLDED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids and whole texts of the ``documents`` table."""
    return read_table(spark, base, "documents").select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(column: str, modulus: int) -> F.Column:
    """crc32 of the id as text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def sample_rows(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, chosen by the hash of their key: the same ones on every run."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(size)


def let(value: F.Column, body: Callable[[F.Column], F.Column]) -> F.Column:
    """Evaluate ``value`` once per row and use it in ``body``, lambdas within it included."""
    return F.transform(F.array(value), body)[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def string_lists(lists: pa.ListArray) -> list[list[str]]:
    """Python lists of an array without null lists; much faster than ``to_pylist``."""
    words = lists.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum([0, *lists.value_lengths().to_numpy(zero_copy_only=False)]).tolist()
    return [words[a:b] for a, b in zip(ends, ends[1:])]


def append_columns(docs: DataFrame, added: str,
                   compute: Callable[[list[str | None]], Sequence[Iterable]],
                   text: str = "text") -> DataFrame:
    """Add the columns declared in ``added`` (DDL), computed from whole texts.

    ``compute`` gets the texts of some rows and returns one sequence of values per added
    column. All other columns are carried along.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    docs = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).alias("__text"))
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in
                           zip(compute(part["__text"].to_pylist()), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns],
                                                 names=[f.name for f in (*kept, *new)])

    return docs.mapInArrow(run, StructType([*kept, *new]))


def folded_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A to Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def folded_positions(text: str) -> list[tuple[int, int]]:
    """Where each of the folded words stands in the text itself, in code points."""
    return [m.span() for m in _FOLDED_WORD.finditer(text)]


class WordTable(dict):
    """Results per distinct word, computed once and kept for later batches.

    ``compute`` maps a list of new words to their results. When ``limit`` words are reached
    the table starts afresh, so its memory is bounded; results don't depend on that.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, texts: Iterable[Iterable[str]]) -> None:
        """Make sure that every word of ``texts`` has its result in the table."""
        words = set().union(*texts)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(words)
        self.update(zip(new, self.compute(new), strict=True))

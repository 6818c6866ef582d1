"""Short codes for vectors: product quantisation in exact integers.

Every vector is cut into parts, and each part is named by the nearest entry of a small codebook.
Codebooks are learned from all vectors in rounds of assigning parts and averaging them.

The parts lie in flat blocks, sorted along a Hilbert curve so that a block holds close neighbours.
A block stores the box around its parts and their sum. In each round the distances between boxes
and entries leave a short list of entries per block. With one entry on it the whole block is
assigned by its stored sum; otherwise exact distances to the listed entries decide. The result
is the same as comparing every part with every entry.

Blocks stay where their rows were read, so rounds shuffle only sums, a few for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.session import stored
from commerce_marts.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
BLOCK = 32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (row of coordinates below 2**bits) along a Hilbert curve.

    After J. Skilling, "Programming the Hilbert curve", 2004. ``bits`` times the number of
    coordinates may be 64 at most."""
    x = cells.T.astype(np.uint64)
    steps = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for q in steps:
        for axis in x:
            turned = (axis & q) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & (q - 1)).astype(np.uint64)
            x[0] ^= np.where(turned, q - 1, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros(x.shape[1], dtype=np.uint64)
    for q in steps:
        flip ^= np.where(x[-1] & q, q - 1, 0).astype(np.uint64)
    x ^= flip
    keys = np.zeros(x.shape[1], dtype=np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << np.uint64(1) | axis >> np.uint64(b) & np.uint64(1)
    return keys


def _hilbert_order(points: np.ndarray) -> np.ndarray:
    """Rows of ``points`` in the order of a Hilbert curve through their first coordinates."""
    points = points[:, :64]
    bits = min(16, 64 // points.shape[1])
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    return np.argsort(hilbert_keys(((points - low) / span * (2 ** bits - 1)).astype(np.uint64), bits), kind="stable")


class Blocks:
    """One part of many vectors: its values in Hilbert order, and box, sum and size of each block."""

    def __init__(self, order: np.ndarray, values: np.ndarray):
        self.order, self.values = order, values
        self.starts = np.arange(0, len(values), BLOCK)
        self.sizes = np.diff(np.append(self.starts, len(values)))
        self.low, self.high, self.sums = (f.reduceat(values, self.starts, axis=0)
                                          for f in (np.minimum, np.maximum, np.add))

    @classmethod
    def sorted_from(cls, values: np.ndarray) -> Blocks:
        order = _hilbert_order(values)
        return cls(order, values[order])

    def short_lists(self, codebook: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry may be the nearest of some part in the block."""
        low, high = self.low[:, None] - codebook, codebook - self.high[:, None]
        nearest = (np.maximum(np.maximum(low, high), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every part, in Hilbert order, ties to the lower one; then, for each
        entry, the number and the sum of its parts."""
        listed = self.short_lists(codebook)
        settled = listed.sum(axis=1) == 1
        codes = np.repeat(listed.argmax(axis=1), self.sizes)
        best = np.full(len(codes), np.iinfo(np.int64).max)
        counts = np.zeros(len(codebook), dtype=np.int64)
        sums = np.zeros(codebook.shape, dtype=np.int64)
        for e, entry in enumerate(codebook):
            rows = np.flatnonzero(np.repeat(listed[:, e] & ~settled, self.sizes))
            distance = ((self.values[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < best[rows]
            best[rows[nearer]], codes[rows[nearer]] = distance[nearer], e
        own = listed.argmax(axis=1)
        single = np.repeat(~settled, self.sizes)
        for e in range(len(codebook)):
            whole, parts = settled & (own == e), single & (codes == e)
            counts[e] = self.sizes[whole].sum() + parts.sum()
            sums[e] = self.sums[whole].sum(axis=0) + self.values[parts].sum(axis=0)
        return codes, counts, sums


def _usable(vectors: DataFrame) -> DataFrame:
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", broken))


def _integers(vectors: pa.Array, length: int) -> np.ndarray:
    """Components times SCALE, rounded down, as rows of parts."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    most = np.abs(values).max(initial=0)
    if 4 * most * most * length >= 2 ** 63:
        raise ValueError("components are too large for exact distances in 64 bits")
    return values.astype(np.int64).reshape(-1, PARTS, length // PARTS)


def sorted_blocks(vectors: DataFrame, length: int) -> DataFrame:
    """The vectors (id, label, vector) as stored groups of rows, each part sorted for :class:`Blocks`."""
    kinds = [vectors.schema[c].dataType.simpleString() for c in ("id", "label")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [Blocks.sorted_from(p) for p in _integers(batch["vector"], length).swapaxes(0, 1)]
                rows = pa.array([0, batch.num_rows], pa.int32())
                yield pa.record_batch([
                    *(pa.ListArray.from_arrays(rows, batch[c]) for c in ("id", "label")),
                    pa.array([np.stack([p.order for p in parts]).astype("<i4").tobytes()]),
                    pa.array([np.stack([p.values for p in parts]).astype("<i4").tobytes()])],
                    names=["id", "label", "orders", "values"])

    return stored(vectors.select("id", "label", "vector").mapInArrow(
        build, f"id array<{kinds[0]}>, label array<{kinds[1]}>, orders binary, values binary"))


def _read_parts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Blocks]]]:
    for row, (orders, values) in enumerate(zip(batch["orders"].to_pylist(), batch["values"].to_pylist())):
        orders = np.frombuffer(orders, "<i4").reshape(PARTS, -1)
        values = np.frombuffer(values, "<i4").astype(np.int64).reshape(*orders.shape, -1)
        yield row, [Blocks(o, v) for o, v in zip(orders, values)]


def learn_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after some rounds over all vectors, from ``first`` on.
    Entries become the average of their parts, rounded down; those without parts stay."""
    codebooks = first.copy()
    for _ in range(rounds):
        now = codebooks.copy()

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(now.shape[:2], dtype=np.int64), np.zeros(now.shape, dtype=np.int64)
            for batch in batches:
                for _, parts in _read_parts(batch):
                    for p, part in enumerate(parts):
                        _, n, s = part.assign(now[p])
                        counts[p] += n
                        sums[p] += s
            at = np.indices(now.shape).reshape(3, -1)
            yield pa.record_batch([*map(pa.array, at), pa.array(np.repeat(counts.ravel(), now.shape[2])),
                                   pa.array(sums.ravel())], names=["part", "entry", "place", "n", "total"])

        sums = (blocks.select("orders", "values")
                .mapInArrow(total, "part long, entry long, place long, n long, total long")
                .groupBy("part", "entry", "place")
                .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        for r in sums.where("n > 0").collect():  # one row for each component of the codebooks
            codebooks[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return codebooks


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id, label, code, error`` of every vector: two hex digits for each part, and the squared
    distance between the vector and the entries that its code names."""
    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("id", "label")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, parts in _read_parts(batch):
                codes = np.zeros((len(parts[0].order), PARTS), dtype=np.uint8)
                error = np.zeros(len(codes), dtype=np.int64)
                for p, part in enumerate(parts):
                    found = part.assign(codebooks[p])[0]
                    codes[part.order, p] = found
                    error[part.order] += ((part.values - codebooks[p][found]) ** 2).sum(axis=1)
                yield pa.record_batch([*(batch[c].slice(row, 1).flatten() for c in ("id", "label")),
                                       pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                                      names=["id", "label", "code", "error"])

    return blocks.mapInArrow(write, f"id {kinds[0]}, label {kinds[1]}, code string, error long")


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``vectors`` (id, label, vector) and the codebooks they refer to.

    Rows whose vector is null, empty or holds null or non-finite components are left out. All
    others must be of one length that PARTS divides, and small enough for exact 64-bit distances,
    else a ValueError is raised. The codebooks start with the parts of the ENTRIES smallest ids
    (null last; rows of equal id by their vector), or of all rows if there are fewer. Repeated rows
    are coded each. Without rows the result is empty.
    """
    vectors = _usable(vectors)
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    length = len(first[0]["vector"]) if first else PARTS
    if length % PARTS or not vectors.where(F.size("vector") != length).isEmpty():
        raise ValueError(f"vectors must be of one length that {PARTS} divides")
    start = _integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), length).swapaxes(0, 1)
    blocks = sorted_blocks(vectors, length)
    codebooks = learn_codebooks(blocks, start) if first else start
    return encode(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label and a digest of the codebooks."""
    rows = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    coded, codebooks = compress(rows)
    coded = stored(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

"""N-gram Jaccard join: documents linked by similar sets of word shingles, and their components.

Equal sets are joined first. Sets that can have a similar partner are found through the smallest
hashes of their shingles; signature trees then find the links within groups that share a hash.

Two sets with a Jaccard similarity of 0.8 share each of the smallest hashes of their union with
that chance. That none of 13 is shared, or fewer than 8 of 32, happens to fewer than one in a
billion linked pairs; small sets are compared by all their hashes. The exact mode leaves nothing to
chance: at most a fifth of either set's hashes are missing from the other one, so they always share
one of the smallest fifth of each, plus one. It compares more groups for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.llm.signature_tree import link
from commerce_marts.operators.components import connected_components
from commerce_marts.session import checkpoint_root, stored

WORDS = 5
SKETCH, KEYS = 32, 13
_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, WORDS + 1)], dtype=np.uint64)
FILTER_BITS = 2**26


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, A to Z in lower case. A text of
    fewer words has one run; one without words has none."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * _POWERS[k]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _key(tokens: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(tokens.tobytes())


def _describe(percent: int, exact: bool) -> Callable[[list[str | None]], tuple[list, list, list]]:
    def describe(texts: list[str | None]) -> tuple[list, list, list]:
        found = [shingles(t) for t in texts]
        most = lambda s: len(s) * (100 - percent) // 100 + 1 if exact else SKETCH
        return [len(s) for s in found], [_key(s) for s in found], [s[:most(s)].view(np.int64) for s in found]

    return describe


def _candidates(sets: DataFrame, exact: bool) -> DataFrame:
    """``set_key, n, doc_id, keys``: sets of which enough of the smallest hashes occur elsewhere, with
    the shared ones among their keys. Enough is a quarter and at least one; in exact mode one.

    Sets go by a short hash of their key here. Should two share it, both may be kept needlessly."""
    short = F.xxhash64("set_key").alias("short")
    tokens = sets.select(short, F.posexplode("sketch").alias("rank", "token"))
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token"))
    key = F.col("token") if exact else F.when(F.col("rank") < KEYS, F.col("token"))
    enough = (tokens.join(shared, "token").groupBy("short")
              .agg(F.count("*").alias("shared"), F.collect_list(key).alias("keys")))
    found = sets.select("set_key", short, "n", "doc_id", F.size("sketch").alias("size")).join(enough, "short")
    found = found if exact else found.where("4 * shared >= size")
    return stored(found.where("size(keys) > 0").select("set_key", "n", "doc_id", "keys"))


def _full_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``set_key, tokens`` of the chosen sets, computed again from one document of each.

    A bitmap of the chosen ids' hashes, of fixed size, spares most other documents."""
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))  # bit positions count from 1
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    parts = (chosen.select(place.alias("p")).groupBy(F.expr("bitmap_bucket_number(p)").alias("b"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bits")))
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        start = (row["b"] - 1) * len(part)
        bitmap[start:start + len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy() - 1
            batch = batch.filter(pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))
            for part in common.slices(batch, "text"):
                found = [shingles(t) for t in part["text"].to_pylist()]
                yield pa.record_batch([part["doc_id"], pa.array(map(_key, found), pa.string()),
                                       pa.array([s.tobytes() for s in found], pa.binary())],
                                      names=["doc_id", "set_key", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = (docs.select("doc_id", "text", place.alias("place")).where("text is not null and doc_id is not null")
            .mapInArrow(compute, f"doc_id {kind}, set_key string, tokens binary"))
    return (sets.join(chosen.select("doc_id", "set_key"), ["doc_id", "set_key"], "left_semi")
            .dropDuplicates(["set_key"]).select("set_key", "tokens").checkpoint())  # dealt by set_key for all joins


def _joined(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``old, new``: components that links join within the cells of ``members`` (cell, set_key,
    component), each with one that stands for all joined with it there."""

    def solve(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(t, dtype=np.uint64) for t in table["tokens"].to_pylist()]
        own = table["component"].to_pylist()
        pairs = {(a, own[i]) for a, i in zip(own, link(sets, own, percent)) if a != own[i]}
        return pa.table({"old": pa.array([a for a, _ in pairs], pa.string()),
                         "new": pa.array([b for _, b in pairs], pa.string())})

    return stored(members.join(full, "set_key").groupBy("cell").applyInArrow(solve, "old string, new string"))


def _cells(members: DataFrame, most: int, only: DataFrame | None = None) -> DataFrame:
    """Groups that span components, as cells of at most about ``most`` shingles. A larger group is
    cut into blocks, and every pair of its blocks is a cell. ``only`` restricts the groups."""
    # Groups are summed up before anything else, so a frequent hash arrives as one row for each task.
    groups = members.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("total"),
        F.count("*").alias("rows"), F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).alias("same")).where("low != high")
    if only is not None:
        groups = groups.join(only, "token", "left_semi")
    # Groups of the same sets need one look only.
    groups = stored(groups.groupBy("rows", "total", "same").agg(F.min("token").alias("token"))
                    .select("token", F.when(F.col("total") > most, F.ceil(2 * F.col("total") / most)).otherwise(1).alias("blocks")))
    block = F.pmod(F.xxhash64("set_key", "token"), F.col("blocks"))
    return (members.join(groups, "token").withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("token", F.least("block", "with"), F.greatest("block", "with")).alias("cell"),
                    "set_key", "component"))


def _renamed(members: DataFrame, names: DataFrame) -> DataFrame:
    """``members`` with their components replaced as ``names`` (old, new) say; others stay."""
    return (members.join(names, F.col("component") == F.col("old"), "left")
            .withColumn("component", F.coalesce("new", "component")).drop("old", "new"))


def _across_cells(joined: DataFrame) -> DataFrame:
    """One name for all components that links of several cells join: ``old, new``."""
    if joined.isEmpty():
        return joined
    found = connected_components(joined.select(F.col("old").alias("u"), F.col("new").alias("v")))
    return stored(found.select(F.col("node").alias("old"), F.col("component").alias("new")).where("old != new"))


def similar_documents(docs: DataFrame, percent: int = 80, most_shingles: int = 2_000_000, exact: bool = False) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shared shingles are at least ``percent`` (80 or more) of all
    shingles of both. The component's id is the smallest doc_id that links reach, whole chains
    included. Texts without words, null ones too, are linked with nothing. Rows without an id are
    kept; their component is that of equal texts, or null. A task compares groups of at most about
    ``most_shingles`` shingles at a time; larger groups are split, with the same result.
    """
    checkpoint_root(docs.sparkSession)
    described = stored(common.append_columns(docs.select("doc_id", "text"), "n int, set_key string, sketch array<long>",
                                             _describe(percent, exact)).drop("text"))
    sets = stored(described.where("n > 0").groupBy("set_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    chosen = _candidates(sets, exact)
    full = _full_sets(docs, chosen)
    # First each set is compared under one of its hashes, which joins most copies. It is in one cell
    # only, so the names found there hold everywhere.
    single = chosen.select("set_key", "n", F.array_min("keys").alias("token"), F.col("set_key").alias("component"))
    sizes = stored(single.groupBy("token").agg(F.sum("n").alias("total"), F.count("*").alias("rows")).where("rows > 1"))
    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("total") / most_shingles))
    first = _joined(single.join(sizes, "token").select(F.xxhash64("token", block).alias("cell"), "set_key", "component"), full, percent)
    # Then one set of each component is compared in every group that spans several components.
    members = stored(_renamed(chosen.select("set_key", "n", F.explode("keys").alias("token"), F.col("set_key").alias("component")), first))
    few = stored(members.groupBy("token", "component").agg(F.min(F.struct("set_key", "n")).alias("s"), F.count("*").alias("sets")))
    second = _across_cells(_joined(_cells(few.select("token", "component", "s.*"), most_shingles), full, percent))
    # At last all sets, in groups that still span several components and had more sets than were compared.
    crowded = few.where("sets > 1").select("token").distinct()
    third = _across_cells(_joined(_cells(_renamed(members, second), most_shingles, crowded), full, percent))
    named = sets.select("set_key", "doc_id", F.col("set_key").alias("component"))
    for names in (first, second, third):
        named = _renamed(named, names)
    named = stored(named)
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (described.select("doc_id", "n", "set_key")
            .join(named.join(least, "component").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups among all documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similar_documents(common.documents(spark, base))

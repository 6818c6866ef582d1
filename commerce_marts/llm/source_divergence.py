"""How far the sources of a corpus differ in their words, language by language.

Words are counted by sorting pointers. Each shard of texts is one Arrow buffer; a pointer marks
the start of every word in it, and a multikey quicksort orders the pointers by the words they
point at, eight bytes at a time. Equal words then stand in one run, which gives their number and
the number of documents that hold them, for every source. No word is copied before that.

Shares are whole numbers in billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.session import stored
from commerce_marts.sources.tables import read_table

SHARD_BYTES = 4_000_000
LEAST_DOCUMENTS, TOP_TERMS, ONE = 10, 10, 1_000_000_000
BLOCK_ROWS, CELLS = 200_000, 2_000_000

# Letters A to Z in lower case; every other ASCII character but a to z ends a word.
_LOWER = np.array([b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 0 for b in range(256)], dtype=np.uint8)


def word_pointers(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and document of every word in lowered ``data``; ``ends`` are the documents' ends."""
    inside = np.concatenate([[False], data != 0, [False]])
    breaks = np.zeros(len(inside), dtype=bool)
    breaks[ends + 1] = True  # a word ends with its document
    breaks[1] = True
    before = inside[:-1] & ~breaks[1:]
    starts = np.flatnonzero(inside[1:] & ~before)
    stops = np.flatnonzero(inside[1:-1] & ~(inside[2:] & ~breaks[2:])) + 1
    return starts, stops - starts, np.searchsorted(ends, starts, side="right")


def sort_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most_levels: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Bring pointers into runs of equal words, in the order of their starts within a run.

    Returns the pointers' order and where runs begin in it. Each level compares eight more bytes,
    within the runs that the levels before left open. Words still equal after ``most_levels`` are
    compared as a whole, so that very long ones don't need many levels.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order, begins = np.arange(len(starts)), np.zeros(len(starts), dtype=bool)
    places, run, depth = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64), 0
    while len(places):
        at = order[places]
        rest = sizes[at] - depth
        if depth < 8 * most_levels:
            cut = (8 * np.clip(8 - rest, 0, 7)).astype(np.uint64)
            key = eight[np.minimum(starts[at] + depth, len(data))].astype(np.uint64) >> cut << cut
            key[rest <= 0] = 0
        else:
            seen: dict[bytes, int] = {}
            key = np.array([seen.setdefault(data[s + depth:s + n].tobytes(), len(seen))
                            for s, n in zip(starts[at].tolist(), sizes[at].tolist())])
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        at, key, rest = at[by], key[by], rest[by]
        order[places] = at
        new = np.append(True, (key[1:] != key[:-1]) | (run[1:] != run[:-1]))
        begins[places[new]] = True
        if depth >= 8 * most_levels:
            break
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(new)))
        unsettled = (np.maximum.reduceat(rest, first) > 8) & (length > 1)
        places, run = places[np.repeat(unsettled, length)], np.repeat(np.arange(len(first)), length)[np.repeat(unsettled, length)]
        depth += 8
    return order, begins


def count_shard(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts: word, group, occurrences and documents for each group that has the word."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    data = _LOWER[data]
    starts, sizes, document = word_pointers(data, offsets[1:] - offsets[0])
    if not len(starts):
        return pa.array([], pa.string()), *(np.zeros(0, dtype=np.int64),) * 3
    order, begins = sort_pointers(data, starts, sizes)
    word, document = np.cumsum(begins) - 1, document[order]
    # One entry for each word and document, then one for each word and group.
    entry = np.flatnonzero(begins | np.append(True, document[1:] != document[:-1]))
    width = int(groups.max()) + 1
    pair, inverse = np.unique(word[entry] * width + groups[document[entry]], return_inverse=True)
    occurrences = np.bincount(inverse, np.diff(np.append(entry, len(order)))).astype(np.int64)
    chosen = order[begins]
    words = [data[s:s + n].tobytes() for s, n in zip(starts[chosen].tolist(), sizes[chosen].tolist())]
    words = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(pair // width))
    return words, pair % width, occurrences, np.bincount(inverse)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, occurrences, documents`` per shard of ``docs`` (lang, source, text).
    Every group of a shard also has one row without a term, so that groups without words show."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (part for batch in batches for part in common.slices(batch, "text", SHARD_BYTES)):
            names = pa.table([*shard.columns[:2], np.arange(len(shard))], names=["lang", "source", "row"])
            groups = names.group_by(["lang", "source"]).aggregate([("row", "list")]).combine_chunks()
            member = np.zeros(len(shard), dtype=np.int64)
            rows = groups["row_list"].combine_chunks()
            member[rows.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), rows.value_lengths().to_numpy())
            words, group, occurrences, documents = count_shard(shard["text"], member)
            none = np.zeros(len(groups), dtype=np.int64)
            group = pa.array(np.concatenate([group, np.arange(len(groups))]))
            yield from pa.table({
                "lang": groups["lang"].take(group), "source": groups["source"].take(group),
                "term": pa.concat_arrays([words, pa.nulls(len(groups), pa.string())]),
                "occurrences": np.concatenate([occurrences, none]), "documents": np.concatenate([documents, none]),
            }).combine_chunks().to_batches(max_chunksize=100_000)

    return (docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
            .mapInArrow(count, "lang string, source string, term string, occurrences long, documents long"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths: 1 + floor(10^9 (count + 2) / (total + 2 terms))."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(ONE), (total + 2 * terms).cast("decimal(20,0)"))


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences between the sources of each language, over all kept terms.

    Terms are dealt over blocks of about BLOCK_ROWS counts; each block has the totals of all
    sources, and gives one sum for each pair of them."""

    def differ(counts: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names, total = groups["source"].combine_chunks(), groups["total"].to_numpy()
        divisor = total + 2 * groups["terms"].to_numpy()
        sums = np.zeros((len(names), len(names)), dtype=np.int64)
        if len(counts):
            term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            source = counts["source"].combine_chunks().dictionary_encode()
            place = np.array([names.index(s).as_py() for s in source.dictionary])[source.indices.to_numpy()]
            order, step = np.argsort(term, kind="stable"), max(1, CELLS // len(names))
            term, place, share = term[order], place[order], counts["share"].to_numpy()[order]
            for low in range(0, int(term[-1]) + 1, step):
                a, b = np.searchsorted(term, [low, low + step])
                shares = np.tile(1 + 2 * ONE // divisor, (min(step, int(term[-1]) + 1 - low), 1))
                shares[term[a:b] - low, place[a:b]] = share[a:b]
                for i in range(len(names) - 1):
                    p, q = shares[:, i:i + 1], shares[:, i + 1:]
                    sums[i, i + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        a, b = np.triu_indices(len(names), 1)
        return pa.table({"lang": groups["lang"].take(pa.array(a)), "source": names.take(pa.array(a)),
                         "item": names.take(pa.array(b)), "value": sums[a, b]})

    blocks = F.greatest(F.lit(1), F.ceil(F.col("counts") / BLOCK_ROWS))
    members = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = counts.withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    one_way = (dealt.select("lang", "block", "source", "term", "share").groupBy("lang", "block")
               .cogroup(members.select("lang", "block", "source", "total", "terms").groupBy("lang", "block"))
               .applyInArrow(differ, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return one_way.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.*", "value")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language, with the difference of both summed over
    its terms. Part ``term`` has the ``top`` terms that the source uses more than its language does. A
    term counts if at least ``least`` documents of the language hold it. Ranks go by value, largest
    first, ties by the item's bytes. A null text, lang or source is read as ''. Repeated rows count
    each; an empty table gives an empty result; a language with a single source has no pairs.
    """
    # All counts of a term in one language meet in one task; a shard has counted them before.
    of_term = Window.partitionBy("lang", "term")
    counted = (term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
               .withColumn("in_lang", F.sum("documents").over(of_term))
               .withColumn("of_lang", F.sum("occurrences").over(of_term))
               .withColumn("first", F.col("source") == F.min("source").over(of_term))
               .where((F.col("in_lang") >= least) | F.col("term").isNull()))
    counted = stored(counted.drop("documents", "in_lang"))
    langs = counted.groupBy("lang").agg(F.sum("occurrences").alias("lang_total"), F.count("term").alias("counts"),
                                        F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"))
    groups = (counted.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")).join(langs, "lang"))
    groups = stored(groups)
    shares = (counted.where("term is not null").join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("occurrences"), F.col("total"), F.col("terms"))))
    q = _share(F.col("of_lang"), F.col("lang_total"), F.col("terms"))
    typical = (shares.withColumn("q", q).where("share > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       F.expr("(share - q) * (share - q) div (share + q)").alias("value")))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs = _pair_sums(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return ranked(pairs).unionByName(ranked(typical).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in the whole ``documents`` table."""
    return audit_sources(read_table(spark, base, "documents"))


# Reference SQL (DuckDB) over the documents table.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
             'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS c FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 10),
v AS (SELECT lang, count(*) AS v, sum(c) AS n FROM k GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS c FROM w GROUP BY ALL),
x AS (SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c, k.c AS lc FROM g JOIN k USING (lang)
      LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
n AS (SELECT lang, source, sum(c) AS n FROM x GROUP BY ALL),
p AS (SELECT x.*, 1 + (1000000000 * (c + 2)::HUGEINT) // (n.n + 2 * v.v) AS p,
             1 + (1000000000 * (lc + 2)::HUGEINT) // (v.n + 2 * v.v) AS q
      FROM x JOIN n USING (lang, source) JOIN v USING (lang)),
s AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source != b.source
      LEFT JOIN s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
      UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE c > 0 AND p > q),
o AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM o WHERE part = 'pair' OR rank <= 10"""

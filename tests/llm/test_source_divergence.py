"""Source divergence against SQL, and the pointer sort against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest

from commerce_marts.llm import source_divergence
from oracle import assert_same_rows, duckdb_over


def test_equals_sql(spark, small):
    assert_same_rows(source_divergence.source_divergence(spark, small), duckdb_over(small), source_divergence.SOURCE_DIVERGENCE_SQL)


def test_odd_rows_equal_sql(spark, tmp_path):
    # Texts are made up for the test: nulls, repeated rows, ties, languages without common terms.
    rows = [("x", s, t) for s in ("a", "b", None) for t in ("Some WORDS and some more", "some Ünï çødé", None, "") for _ in range(4)]
    rows += [(None, "a", "seldom"), (None, "b", None), ("single", "a", "one"), ("x", "empty", "123 !")]
    spark.createDataFrame(rows, "lang string, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "flat").mkdir()
    pa.parquet.write_table(pa.parquet.read_table(tmp_path / "documents.parquet"), tmp_path / "flat" / "documents.parquet")
    got = source_divergence.source_divergence(spark, str(tmp_path))
    assert assert_same_rows(got, duckdb_over(str(tmp_path / "flat")), source_divergence.SOURCE_DIVERGENCE_SQL) > 12
    none = spark.createDataFrame([], "lang string, source string, text string, term string, value int")
    assert source_divergence.audit_sources(none).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_pointer_sort_counts_words(seed):
    random = np.random.default_rng(seed)
    words = ["a", "ab", "abcdefgh", "abcdefghi", "abcdefgi", "x" * 200, "x" * 199 + "y", "é", "日本語の文", "B"]
    texts = ["".join(random.choice(words) + random.choice([" ", "9", "\n", ""]) for _ in range(random.integers(0, 40))) for _ in range(30)]
    groups = random.integers(0, 3, len(texts))
    found = source_divergence.count_shard(pa.array(["skipped", *texts])[1:], groups)
    got = {(w, g): (n, d) for w, g, n, d in zip(found[0].to_pylist(), *(f.tolist() for f in found[1:]))}
    occurrences, documents = Counter(), Counter()
    for text, g in zip(texts, groups.tolist()):
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.replace("B", "b"))
        occurrences.update((w, g) for w in own)
        documents.update({(w, g) for w in own})
    assert got == {k: (n, documents[k]) for k, n in occurrences.items()}

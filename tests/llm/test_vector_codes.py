"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from commerce_marts.llm import vector_codes


def brute_force(rows: list[tuple]) -> set[tuple]:
    """Codes of (id, label, vector) rows, by all distances."""
    rows = sorted(rows, key=lambda r: (r[0], r[2]))
    v = np.floor(np.array([r[2] for r in rows], dtype=float) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = v[:16].swapaxes(0, 1).copy()
    for step in range(7):
        distance = ((v[:, :, None] - books) ** 2).sum(axis=-1)
        codes = distance.argmin(axis=2)
        for p in range(8 if step < 6 else 0):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = v[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    errors = distance.min(axis=2).sum(axis=1).tolist()
    by_label: dict = {}
    for r, e in zip(rows, errors):
        by_label[r[1]] = by_label.get(r[1], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {(r[0], "".join(f"{c:02x}" for c in own), e, by_label[r[1]], digest) for r, own, e in zip(rows, codes, errors)}


def test_equals_all_distances(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    assert {tuple(r) for r in vector_codes.embedding_codes(spark, medium).collect()} == brute_force(rows)


@pytest.mark.parametrize("n", [0, 3, 200])
def test_odd_vectors(spark, tmp_path, n):
    random = np.random.default_rng(n)
    good = [(i // 2, None if i % 3 else 1, [float(x) for x in random.integers(-2, 3, 16)]) for i in range(n)]  # many ties
    bad = [(-1, 1, None), (-2, 1, []), (-3, 1, [None] * 16), (-4, None, [float("nan")] * 16), (-5, 2, [float("-inf")] * 16)]
    spark.createDataFrame(good + bad, "vec_id long, label int, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(got) == n and {tuple(r) for r in got} == (brute_force(good) if n else set())


def test_vectors_of_several_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, 1, [0.0] * 8), (2, 1, [0.0] * 16)], "id int, label int, vector array<double>")
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(rows)


def test_neighbours_on_the_curve_are_neighbours_on_the_grid():
    cells = np.indices((16, 16)).reshape(2, -1).T
    keys = vector_codes.hilbert_keys(cells, 4)
    assert sorted(keys.tolist()) == list(range(256))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_short_lists_keep_every_nearest_entry():
    random = np.random.default_rng(1)
    blocks = vector_codes.Blocks.sorted_from(random.integers(-50, 50, (1000, 2)))
    entries = random.integers(-50, 50, (16, 2))
    codes, counts, sums = blocks.assign(entries)
    distance = ((blocks.values[:, None] - entries) ** 2).sum(axis=2)
    assert (codes == distance.argmin(axis=1)).all() and blocks.short_lists(entries).mean() < 0.5
    assert counts.sum() == 1000 and (sums.sum(axis=0) == blocks.values.sum(axis=0)).all()

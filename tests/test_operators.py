"""Relational operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from commerce_marts.operators.asof import carry_forward, daily_series, day_span
from commerce_marts.operators.components import connected_components
from commerce_marts.operators.dedup import dedup_keep_first, dedup_keep_last, load_counts
from commerce_marts.operators.history import (date_range_chunks, history_upsert, lookback_window,
                                              union_batches)
from commerce_marts.operators.versioned import VersionedTable


def test_keep_first_and_last_survive_repartitioning(spark):
    rows = [(k % 7, i, float(i)) for i, k in enumerate(random.Random(3).choices(range(50), k=400))]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v double")
    first = {k: min((s, v) for kk, s, v in rows if kk == k)[1] for k, _, _ in rows}
    last = {k: max((s, v) for kk, s, v in rows if kk == k)[1] for k, _, _ in rows}
    for parts in (1, 5, 23):
        shuffled = df.repartition(parts)
        got_first = {r.k: r.v for r in dedup_keep_first(shuffled, ["k"], ["seq"], ["v"]).collect()}
        got_last = {r.k: r.v for r in dedup_keep_last(shuffled, ["k"], ["seq"], ["v"]).collect()}
        assert got_first == first and got_last == last


def test_load_counts_composite_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 2), ("b", 2)],
                               "x string, y bigint")
    row = load_counts(df, "t", ["x", "y"]).first()
    assert (row.rows, row.distinct_keys) == (5, 2)


def _history(spark, pairs):
    return spark.createDataFrame([(dt.date(2020, 1, d), r) for d, r in pairs],
                                 "date date, exchange_rate double")


def test_history_upsert_batch_wins_and_is_idempotent(spark):
    history = _history(spark, [(1, 0.20), (2, 0.21)])
    batch = _history(spark, [(2, 0.22), (3, 0.23)])
    once = history_upsert(history, batch)
    twice = history_upsert(once, batch)
    expected = {dt.date(2020, 1, 1): 0.20, dt.date(2020, 1, 2): 0.22, dt.date(2020, 1, 3): 0.23}
    assert {r.date: r.exchange_rate for r in once.collect()} == expected
    assert {r.date: r.exchange_rate for r in twice.collect()} == expected
    assert {r.date: r.exchange_rate for r in history_upsert(None, batch).collect()} == {
        dt.date(2020, 1, 2): 0.22, dt.date(2020, 1, 3): 0.23}
    empty = batch.limit(0)
    assert history_upsert(history, empty).count() == 2


def test_union_batches_skips_missing(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "z")], "x int, y string")
    assert union_batches(None, a, None, b).count() == 2
    assert union_batches(None) is None


def test_date_range_chunks(spark):
    ranges = spark.createDataFrame(
        [(dt.date(2016, 8, 1), dt.date(2016, 12, 31)), (dt.date(2017, 1, 5), dt.date(2017, 1, 5)),
         (dt.date(2017, 2, 1), dt.date(2017, 1, 1))], "range_start date, range_end date")
    got = sorted((r.chunk_start, r.chunk_end) for r in date_range_chunks(ranges).collect())
    assert got == [(dt.date(2016, 8, 1), dt.date(2016, 10, 30)),
                   (dt.date(2016, 10, 31), dt.date(2016, 12, 31)),
                   (dt.date(2017, 1, 5), dt.date(2017, 1, 5))]


def test_lookback_window(spark):
    rates = _history(spark, [(d, 0.1 * d) for d in range(1, 20)])
    got = sorted(r.date.day for r in lookback_window(rates, dt.date(2020, 1, 15)).collect())
    assert got == list(range(8, 16))
    got = sorted(r.date.day for r in lookback_window(rates, dt.date(2020, 1, 15), start="2020-01-02",
                                                     end="2020-01-03").collect())
    assert got == [2, 3]


def test_carry_forward_and_asof_lookup(spark):
    points = _history(spark, [(3, 0.3), (6, 0.6)]).withColumnRenamed("date", "pd")
    bounds = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2020, 1, 8))], "start date, end date")
    cal = carry_forward(day_span(bounds), points, "pd", ["exchange_rate"])
    got = {r.day.day: (r.pd.day if r.pd else None, r.exchange_rate) for r in cal.collect()}
    assert got[1] == (None, None) and got[3] == (3, 0.3) and got[5] == (3, 0.3)
    assert got[6] == (6, 0.6) and got[8] == (6, 0.6)
    series = daily_series(points, "pd", ["exchange_rate"])
    assert (series.first_day, series.last_day, series.days) == (dt.date(2020, 1, 3),
                                                               dt.date(2020, 1, 6), 4)
    facts = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (1, 4, 6, 9)], "d date")
    looked = {r.d.day: r.exchange_rate for r in series.lookup(facts, "d").collect()}
    assert looked == {1: None, 4: 0.3, 6: 0.6, 9: 0.6}


def _components_brute_force(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("shape", ["random", "chain", "hub"])
def test_connected_components_match_union_find(spark, shape):
    rnd = random.Random(11)
    if shape == "random":
        nodes = [f"n{i:03d}" for i in range(120)]
        edges = [tuple(rnd.sample(nodes, 2)) for _ in range(90)]
    elif shape == "chain":
        order = [f"c{i:03d}" for i in range(60)]
        rnd.shuffle(order)
        nodes = order
        edges = list(zip(order, order[1:]))
    else:
        nodes = ["hub"] + [f"s{i:03d}" for i in range(200)]
        edges = [("hub", n) for n in nodes[1:]] + [("s001", "s002")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    touched = sorted({x for e in edges for x in e})
    assert got == _components_brute_force(edges, touched)


def test_versioned_table(spark, scratch):
    import tempfile
    table = VersionedTable(spark, tempfile.mkdtemp(dir=scratch))
    assert table.latest_version() is None and table.read() is None
    v0 = table.write(spark.range(3))
    v1 = table.write(spark.range(5))
    assert (v0, v1) == (0, 1) and table.read().count() == 5
    assert table.read(0).count() == 3
    table.write(spark.range(7), version=1)
    assert table.latest_version() == 1 and table.read().count() == 7
    assert table.latest_version(before=1) == 0

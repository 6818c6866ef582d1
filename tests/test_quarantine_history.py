"""Rows set aside by a build, versions of orders, differences between builds, and anonymous places."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans import anonymous_release, order_history, quarantine, releases
from commerce_marts.plans.quality import BuildFrames, run_tests
from commerce_marts.sources.catalog import table_tags
from commerce_marts.sources.tables import read_table


def test_accepted_rows_pass_every_test_and_the_others_name_what_they_fail(spark, small):
    first = sorted(map(tuple, quarantine.publish_accepted(BuildFrames(spark, small), "aside").collect()))
    accepted, quarantined = quarantine.separate_rows(BuildFrames(spark, small))
    assert run_tests(BuildFrames(spark, raw=accepted)).where("not passed").count() == 0
    assert first == sorted(map(tuple, quarantine.publish_accepted(BuildFrames(spark, small), "aside").collect()))
    assert table_tags(spark, "aside_restricted.quarantine_customer_pii") == ["pii", "sensitive"]
    assert not spark.catalog.tableExists("aside_quarantine.quarantine_customer_pii")
    stored = spark.table("aside_quarantine.quarantine_order_items")
    assert stored.columns == [*read_table(spark, small, "order_items").columns, "failed_tests"]
    assert stored.count() == quarantined["order_items"].count() > 0 == stored.where("size(failed_tests) = 0").count()


def test_a_bad_parent_takes_its_children_along(spark, small):
    raw = {t: read_table(spark, small, t) for t in ("sellers", "order_items")}
    seller = raw["order_items"].join(raw["sellers"].where("seller_state = 'SP'"), "seller_id").groupBy("seller_id").count().orderBy(
        F.desc("count"), "seller_id").first()["seller_id"]
    raw["sellers"] = raw["sellers"].withColumn("seller_state", F.when(F.col("seller_id") == seller, "??").otherwise(F.col("seller_state")))
    accepted, aside = quarantine.separate_rows(BuildFrames(spark, small, raw))
    tests = aside["sellers"].where(F.col("seller_id") == seller).first()["failed_tests"]
    assert tests == ["sellers.seller_state.accepted_values"]
    assert accepted["order_items"].where(F.col("seller_id") == seller).count() == 0
    items = aside["order_items"].where(F.col("seller_id") == seller)
    assert items.where(~F.array_contains("failed_tests", "order_items.seller_id.relationships")).count() == 0 < items.count()


def test_order_versions_over_loads(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "history"))
    time = dt.datetime(2020, 1, 1)
    schema = "order_id string, " + ", ".join(f"{c} timestamp" for c in order_history.STATE_COLUMNS)
    load = lambda day, *rows: order_history.take_in_load(store, spark.createDataFrame(rows, schema), dt.date(2020, 1, day))
    versions = lambda h: sorted((r["order_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["order_approved_at"] is not None)
                                for r in h.collect())
    load(1, ("a", None, None, None), ("a", None, None, None), ("b", time, None, None), (None, time, None, None))
    last = [("a", time, None, None), ("c", None, None, None)]
    expected = [("a", 1, 5, False), ("a", 5, None, True), ("b", 1, None, True), ("c", 5, None, False)]
    assert versions(load(5, *last)) == expected == versions(load(5, *last))
    # A corrected load of the same day replaces what that day opened.
    assert versions(load(5, ("a", time, time, None), ("c", time, None, None))) == [*expected[:3], ("c", 5, None, True)]
    with pytest.raises(ValueError, match="later than"):
        load(4, ("a", None, None, None))


def test_row_differences_count_repeats_and_nulls(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "a long, b string")
    old, new = frame((1, None), (1, None), (1, None), (2, "x")), frame((1, None), (2, "X"), (3, None)).select("b", "a")
    assert tuple(releases.row_differences(old, new).first()) == (4, 3, 3, 2)
    assert tuple(releases.row_differences(old.limit(0), new.limit(0)).first()) == (0, 0, 0, 0)


def test_places_are_coarsened_until_enough_share_them(spark):
    places = [("SP", "a", 1, 3), ("SP", "a", 2, 2), ("SP", "a", None, 1), ("SP", "b", 3, 1), ("SP", None, 4, 2), ("RJ", "c", 5, 1),
              (None, "a", 1, 2)]
    frame = spark.createDataFrame(places, "state string, city string, zip long, persons long")
    shown = lambda k: {tuple(r)[:3]: tuple(r)[4:] for r in anonymous_release.coarsen_places(frame, k).collect()}
    got = shown(3)
    assert got[("SP", "a", 1)] == ("SP", "a", 1) and got[("SP", "a", 2)] == got[("SP", "a", None)] == ("SP", "a", None)
    assert got[("SP", "b", 3)] == got[("SP", None, 4)] == ("SP", None, None)
    assert got[("RJ", "c", 5)] == got[(None, "a", 1)] == (None, None, None)
    assert len(shown(4)) == 7 and shown(13) == {}

"""Failed and repeated writes leave readable tables, and loads don't depend on each other."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions.keys import row_digest
from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans.loads import raw_bulk_load
from commerce_marts.plans.rates import merge_into_history
from commerce_marts.sources.catalog import publish_table


def test_failed_rebuild_keeps_the_old_table(spark):
    name = publish_table(spark.range(3), "safe", prefix="safewrites")
    reader = spark.table(name)
    with pytest.raises(Exception, match="broken"):
        publish_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), "safe", prefix="safewrites")
    assert spark.table(name).count() == 3
    publish_table(spark.range(5), "safe", prefix="safewrites")
    assert reader.count() == 3 and spark.table(name).count() == 5
    publish_table(spark.range(2).withColumn("more", F.lit(1)), "safe", prefix="safewrites")
    assert spark.table(name).columns == ["id", "more"]


def test_failed_retry_keeps_the_published_version(spark, scratch):
    table = VersionedTable(spark, tempfile.mkdtemp(dir=scratch))
    table.write(spark.range(3), version=1)
    with pytest.raises(Exception, match="broken"):
        table.write(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), version=1)
    assert table.read(1).count() == 3
    table.write(spark.range(4), version=1)
    assert table.read().count() == 4


def test_history_follows_its_source(spark, scratch):
    store = VersionedTable(spark, tempfile.mkdtemp(dir=scratch))
    rates = lambda *days: spark.sql("select date'2018-01-01' as date, 'BRL' as source_currency, 'USD' as target_currency, "
                                    "0.3D as exchange_rate").withColumn("date", F.explode(F.array(*(F.lit(d).cast("date") for d in days))))
    assert merge_into_history(store, rates("2018-01-01"), rates("2018-01-02")).count() == 2
    merged = merge_into_history(store, rates("2018-01-01", "2018-01-05"), rates("2018-01-03"))
    assert [str(r["date"]) for r in merged.orderBy("date").collect()] == ["2018-01-01", "2018-01-03", "2018-01-05"]


def test_a_refused_file_leaves_the_others_loaded(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    good = f"{folder}/products.csv"
    with open(good, "w") as file:
        file.write("product_id,weight\na,1\nb,2\n")
    with pytest.raises(Exception):
        raw_bulk_load(spark, [f"{folder}/missing.csv", good], prefix="looseload")
    assert spark.table("looseload_raw.products").count() == 2


def test_row_digest_ignores_the_time_zone(spark):
    rows = spark.sql("select timestamp_micros(1) as at union all select timestamp_micros(2)")
    digests = []
    for zone in ("UTC", "America/Sao_Paulo"):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", zone)
        digests.append({r[0] for r in rows.select(row_digest(rows)).collect()})
        spark.conf.set("spark.sql.session.timeZone", before)
    assert digests[0] == digests[1] and len(digests[0]) == 2

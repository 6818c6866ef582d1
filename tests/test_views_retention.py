"""Stored views, erased customers, removed copies, and the daily run over several files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans import customers, retention, staging, views
from commerce_marts.plans.daily import daily_run
from commerce_marts.plans.publish import CUSTOMER_MARTS, publish_marts
from commerce_marts.plans.quality import BuildFrames
from commerce_marts.session import made_here, remove_made_here
from commerce_marts.sources.catalog import publish_table, remove_superseded, table_copies, table_location, table_overwrite
from commerce_marts.sources.csv import csv_export
from commerce_marts.sources.tables import read_table


def test_views_equal_their_models_and_follow_loads(spark, small):
    result = {r["view_name"]: r for r in views.persistent_model_views(spark, small).collect()}
    assert len(result) == 11 and sum(r["layer"] == "staging" for r in result.values()) == 10
    other = spark.newSession()
    for name, row in result.items():
        model = customers.int_customer_security(spark, small) if name == views.CUSTOMER_VIEW else staging.staged(spark, small, name)
        seen = spark.table(f"commerce_{row['layer']}.{name}")
        assert seen.dtypes == model.dtypes and row["column_count"] == len(model.columns)
        assert seen.exceptAll(model).count() == model.exceptAll(seen).count() == 0
        assert other.table(f"commerce_{row['layer']}.{name}").count() == row["rows"] == model.count()
    # Cities are made up for the test.
    cities = read_table(spark, small, "sellers").limit(3).withColumn("seller_city", F.lit(" 한글 Ünï "))
    table_overwrite(cities, "sellers")
    expected = staging.stage_sellers(cities).first()["seller_city"]
    other.catalog.refreshTable("commerce_raw.sellers")  # this session has read the table before
    for session in (spark, other, spark.newSession()):
        assert [r[0] for r in session.table("commerce_staging.stg_sellers").select("seller_city").collect()] == [expected] * 3


def files_below(spark, table: str) -> str:
    return os.path.dirname(table_location(spark, table).removeprefix("file:"))


def test_purge_leaves_no_file_with_an_expired_customer(spark, small):
    left = retention.expired_pii_purge(spark, small)
    expired = {r[0] for r in retention.expired_customer_ids(spark, small).collect()}
    pii = read_table(spark, small, "customer_pii")
    assert expired and left.count() == pii.where(~F.col("customer_id").isin(list(expired))).count()
    for table in ("commerce_restricted.dim_customers_crm", "commerce_core.dim_customers_anonymized"):
        on_disk = spark.read.option("recursiveFileLookup", "true").parquet(files_below(spark, table))
        assert on_disk.where(F.col("customer_id").isin(list(expired))).count() == 0
        assert on_disk.count() == left.count()


def test_who_expires(spark, tmp_path):
    at = lambda day: dt.datetime.fromisoformat(f"{day}T00:00:00+00:00")
    places = [("a1", "a"), ("a2", "a"), ("b1", "b"), ("b2", "b"), ("c1", "c"), ("a1", "a")]
    orders = [("1", "a1", at("2017-10-31")), ("2", "b1", at("2017-01-01")), ("3", "b2", at("2017-11-01")), ("4", "x", at("2016-01-01"))]
    spark.createDataFrame(places, "customer_id string, customer_unique_id string").write.parquet(str(tmp_path / "customer_places.parquet"))
    spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp").write.parquet(
        str(tmp_path / "order_headers.parquet"))
    assert sorted(r[0] for r in retention.expired_customer_ids(spark, str(tmp_path)).collect()) == ["a1", "a2"]


def test_only_own_copies_are_removed(spark, tmp_path):
    for n in range(4):
        name = publish_table(spark.range(n), "copies", prefix="retention")
    reader = spark.table(name)
    foreign = files_below(spark, name) + "/earlier"
    spark.range(9).write.parquet(foreign)
    os.utime(foreign, (1, 1))
    assert len(table_copies(spark, name)) == 5
    deleted, left = remove_superseded(spark, name, keep=2)
    assert deleted == 2 and len(left) == 3 and os.path.isdir(foreign) and reader.count() == 3
    assert remove_superseded(spark, name, keep=2)[0] == 0
    assert not remove_made_here(spark, str(tmp_path)) and tmp_path.is_dir()
    (tmp_path / "own").mkdir()
    assert remove_made_here(spark, "file:" + made_here(str(tmp_path / "own"))) and not (tmp_path / "own").exists()


def test_old_versions_go_with_their_entries(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 2, 2):
        table.write(spark.range(version + 1), version)
    before = table.read(1)
    assert table.remove_superseded(keep=2) == (2, 2) and before.count() == 2 and table.read().count() == 3
    assert table.version_path(0) is None and table.remove_superseded(keep=2) == (0, 2)


def test_purge_names_copies_it_may_not_delete(spark, small):
    publish_marts(BuildFrames(spark, small), CUSTOMER_MARTS, "purgetest")
    foreign = files_below(spark, "purgetest_restricted.dim_customers_crm") + "/earlier"
    read_table(spark, small, "customer_pii").write.parquet(foreign)
    with pytest.warns(UserWarning, match="earlier"):
        left = retention.purge_customers(spark, retention.expired_customer_ids(spark, small), "purgetest")
    assert list(left) == ["dim_customers_crm"] and left["dim_customers_crm"][0].endswith("/earlier")


RAW = ("customer_pii", "geolocation", "order_items", "order_payments", "order_reviews", "order_headers", "products", "sellers",
       "category_translation")


def test_daily_run_skips_the_build_after_a_refused_file(spark, small, tmp_path):
    tables = {name: read_table(spark, small, name).distinct() for name in RAW}
    files = [csv_export(df, f"{tmp_path}/{name}.csv") for name, df in tables.items()]
    history, answers = read_table(spark, small, "exchange_rates"), read_table(spark, small, "rate_responses")
    run = lambda: {(r["stage"], r["name"]): (r["status"], r["rows_written"])
                   for r in daily_run(spark, files, history, answers, prefix="dailytest").collect()}
    first = run()
    assert len(first) == 21 and first[("mart", "dim_products")] == ("published", tables["products"].count())
    assert all(status == "loaded" for (stage, _), (status, _) in first.items() if stage == "load")
    broken = tables["customer_pii"].withColumn("customer_id", F.lit(None).cast("string"))
    csv_export(broken, f"{tmp_path}/customer_pii.csv")
    second = run()
    assert second[("load", "customer_pii")] == ("refused", 0) and second[("load", "products")][0] == "loaded"
    assert {s for (stage, _), s in second.items() if stage == "mart"} == {("skipped", 0)}
    assert spark.table("dailytest_raw_restricted.customer_pii").count() == tables["customer_pii"].count()
    assert spark.table("dailytest_core.dim_products").count() == first[("mart", "dim_products")][1]
    csv_export(tables["customer_pii"], f"{tmp_path}/customer_pii.csv")
    csv_export(tables["products"].withColumnRenamed("product_photos_qty", "photos"), f"{tmp_path}/products.csv")
    third = run()
    assert third[("mart", "dim_products")] == ("blocked", 0)
    assert {k: v for k, v in third.items() if k[1] != "dim_products"} == {k: v for k, v in first.items() if k[1] != "dim_products"}

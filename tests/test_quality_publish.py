"""Data tests on broken rows, contract checks, and the gated mart build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.plans import staging
from commerce_marts.plans.contracts import ContractViolation, check_contract
from commerce_marts.plans.publish import validated_publish
from commerce_marts.plans.quality import (BuildFrames, check_accepted_values, check_relationships,
                                          check_unique, run_tests, TESTS)
from commerce_marts.sources.catalog import table_tags
from commerce_marts.sources.tables import RAW_TABLES, read_table


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    dup = check_unique(df, "k").collect()
    assert [(r.k, r.occurrences) for r in dup] == [("a", 3)]


def test_accepted_values_counts_distinct_failures(spark):
    df = spark.createDataFrame([(5,), (6,), (6,), (None,)], "s bigint")
    bad = check_accepted_values(df, "s", [1, 2, 3, 4, 5]).collect()
    assert [(r.s, r.rows) for r in bad] == [(6, 2)]


def test_relationships_count_child_rows(spark):
    child = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "k string")
    parent = spark.createDataFrame([("y",)], "k2 string")
    assert check_relationships(child, "k", parent, "k2").count() == 2


def test_contract_ignores_order_and_flags_types_and_extras(spark):
    contract = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    reordered = spark.createDataFrame([("x", 1)], "b string, a bigint")
    assert {r[4] for r in check_contract(reordered, contract)} == {"ok"}
    narrow = spark.createDataFrame([(1, "x")], "a int, b string")
    assert ("a", "mistyped") in {(r[1], r[4]) for r in check_contract(narrow, contract)}
    extra = spark.createDataFrame([(1, "x", 2.0)], "a bigint, b string, c double")
    assert ("c", "extra") in {(r[1], r[4]) for r in check_contract(extra, contract)}
    missing = spark.createDataFrame([(1,)], "a bigint")
    assert ("b", "missing") in {(r[1], r[4]) for r in check_contract(missing, contract)}


def test_test_suite_has_69_declared_tests():
    assert len(TESTS) == 69
    assert len({t.key for t in TESTS}) == 69
    raw = [t for t in TESTS if not t.staged]
    assert len(raw) == 45
    assert sum(t.check_name == "not_null" for t in raw) == 32


def _raw_frames(spark, base):
    return {name: read_table(spark, base, name) for name in RAW_TABLES}


def test_clean_input_passes_and_planted_faults_are_counted(spark, small):
    raw = _raw_frames(spark, small)
    clean = {name: df.distinct() for name, df in raw.items()}
    clean["order_headers"] = clean["order_headers"].withColumn(
        "order_status", F.when(F.col("order_status").isin(
            "approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped",
            "unavailable"), F.col("order_status")).otherwise(F.lit("delivered")))
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in run_tests(BuildFrames(spark, raw=clean)).collect()}
    assert len(report) == 69
    # Planted faults: a repeated product row, an unknown status and a NULL payment value.
    broken = dict(clean)
    broken["products"] = clean["products"].unionByName(clean["products"].limit(1))
    broken["order_headers"] = clean["order_headers"].unionByName(
        clean["order_headers"].limit(1).withColumn("order_id", F.lit("zz-new"))
        .withColumn("order_status", F.lit("returned")))
    broken["order_payments"] = clean["order_payments"].unionByName(
        clean["order_payments"].limit(1).withColumn("payment_value", F.lit(None).cast("double")))
    after = {(r.table_name, r.column_name, r.check_name): r.failures
             for r in run_tests(BuildFrames(spark, raw=broken)).collect()}
    assert after[("products", "product_id", "unique")] == report[("products", "product_id", "unique")] + 1
    assert after[("order_headers", "order_status", "accepted_values")] == 1
    assert after[("stg_order", "order_status", "accepted_values")] == 1
    assert after[("order_payments", "payment_value", "not_null")] == 1
    assert after[("stg_order_payments", "payment_value", "not_null")] == 1


def test_blocked_mart_keeps_old_contents(spark, small):
    raw = {name: df.distinct() for name, df in _raw_frames(spark, small).items()}
    first = {r.mart_name: r for r in validated_publish(BuildFrames(spark, raw=raw),
                                                       prefix="gatetest").collect()}
    assert first["dim_products"].status == "published"
    rows_before = first["dim_products"].rows
    broken = dict(raw)
    broken["products"] = raw["products"].unionByName(raw["products"].limit(1))
    second = {r.mart_name: r for r in validated_publish(BuildFrames(spark, raw=broken),
                                                        prefix="gatetest").collect()}
    assert second["dim_products"].status == "blocked"
    assert second["dim_products"].failed_tests >= 1
    assert second["dim_products"].rows == rows_before
    assert spark.table("gatetest_core.dim_products").count() == rows_before
    for name, row in second.items():
        if name != "dim_products":
            assert row.status == first[name].status
    assert second["dim_customers_crm"].restricted and not second["dim_order"].restricted
    if second["dim_customers_crm"].status == "published":
        assert table_tags(spark, "gatetest_restricted.dim_customers_crm") == ["pii", "sensitive"]
    if second["dim_order"].status == "published":
        assert table_tags(spark, "gatetest_core.dim_order") == ["analytics"]


def test_restricted_mart_is_stored_apart(spark, small):
    from commerce_marts.plans.customers import dim_customers_anonymized, dim_customers_crm
    dim_customers_anonymized(spark, small)
    dim_customers_crm(spark, small)
    core = spark.sql("DESCRIBE DATABASE commerce_core").collect()
    restricted = spark.sql("DESCRIBE DATABASE commerce_restricted").collect()
    loc = lambda rows: [r[1] for r in rows if r[0] == "Location"][0]
    assert os.path.commonpath([loc(core).replace("file:", ""), loc(restricted).replace("file:", "")]) \
        != loc(core).replace("file:", "")
    assert table_tags(spark, "commerce_core.dim_customers_anonymized") == ["analytics"]
    assert table_tags(spark, "commerce_restricted.dim_customers_crm") == ["pii", "sensitive"]


def test_primary_key_check_and_table_scan(spark, small):
    from commerce_marts.plans.quality import check_primary_key
    from commerce_marts.sources.tables import table_scan
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    row = check_primary_key(df, "k", "m").first()
    assert (row.null_rows, row.duplicate_values, row.duplicate_rows, row.passed) == (1, 1, 2, False)
    assert table_scan(spark, "raw", "sellers", small).count() == \
        table_scan(spark, "staging", "stg_sellers", small).count()


def test_core_marts_equal_their_models_and_a_broken_contract_is_refused(spark, small):
    from pyspark.sql import functions as F

    from commerce_marts.plans import publish

    publish.core_marts_publish(spark, small).collect()
    frames = BuildFrames(spark, small)
    for mart in publish.CORE_MARTS:
        written, model = spark.table(publish.mart_table(mart, "commerce")), frames.model(mart.model)
        assert written.dtypes == model.dtypes
        assert written.exceptAll(model).count() == model.exceptAll(written).count() == 0
    orders = frames.raw("order_headers")
    broken = BuildFrames(spark, small)
    broken.model = lambda name: orders.select(F.lit(1).alias("order_id"))
    with pytest.raises(ContractViolation):
        publish._publish(broken, publish.CORE_MARTS[0], "brokenmarts")


def test_a_staging_model_that_breaks_its_contract_is_refused(spark, small, tmp_path):
    orders = read_table(spark, small, "order_headers")
    orders.withColumn("order_id", F.lit(1)).write.parquet(str(tmp_path / "order_headers.parquet"))
    with pytest.raises(ContractViolation, match="order_id mistyped"):
        staging.stg_order(spark, str(tmp_path))


def test_null_counts_without_exploding_rows(spark, small):
    raw = {name: df.distinct() for name, df in _raw_frames(spark, small).items()}
    lng = "geolocation_lng"
    raw["geolocation"] = raw["geolocation"].withColumn(
        lng, F.when(F.xxhash64("geolocation_lat") % 3 != 0, F.col(lng)))
    report = {(r.table_name, r.column_name): r.failures for r in run_tests(BuildFrames(spark, raw=raw)).collect()
              if r.check_name == "not_null"}
    missing = raw["geolocation"].where(F.col(lng).isNull()).count()
    assert missing > 0 and report[("geolocation", lng)] == missing

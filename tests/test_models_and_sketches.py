"""Learning jobs by held-out accuracy; approximate aggregates against exact answers."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from commerce_marts.plans import approx
from commerce_marts.plans.facts import items, orders, with_person
from commerce_marts.plans.staging import stage_products
from commerce_marts.sources.tables import read_table


def test_monthly_buyers_within_five_percent(spark, medium):
    got = {r.month: r for r in approx.monthly_buyers_approx(spark, medium).collect()}
    persons = with_person(read_table(spark, medium, "order_headers"), spark, medium)
    exact = (persons.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
             .agg(F.count_distinct("customer_unique_id").alias("p"),
                  F.count_distinct("customer_id").alias("c")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[r.m].approx_persons - r.p) <= 0.05 * r.p
        assert abs(got[r.m].approx_customers - r.c) <= 0.05 * r.c


def test_price_quantiles_within_rank_bound(spark, medium):
    got = {r.category_name: r for r in approx.price_quantiles_by_category_approx(spark, medium).collect()}
    cats = stage_products(read_table(spark, medium, "products")).select("product_id", "category_name")
    prices = (items(spark, medium, "product_id", "price").where(F.col("price").isNotNull())
              .join(cats, "product_id").groupBy("category_name")
              .agg(F.collect_list("price").alias("p")).collect())
    assert len(prices) == len(got)
    for r in prices:
        values = sorted(r.p)
        n = len(values)
        row = got[r.category_name]
        assert row["items"] == n
        for q, est in ((0.5, row.p50_price), (0.9, row.p90_price)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.category_name, est)
            assert any(abs(k - q * n) <= max(0.01 * n, 1) for k in ranks) or \
                min(abs(k - math.ceil(q * n)) for k in ranks) <= max(0.01 * n, 1)


def test_category_delivery_quantiles_within_rank_bound(spark, medium):
    from commerce_marts.functions.time import days_between
    got = {(r.category_name, r.month): r for r in approx.category_delivery_times(spark, medium).collect()}
    delivered = (orders(spark, medium, "order_purchase_timestamp", "order_delivered_customer_date")
                 .where(F.col("order_delivered_customer_date").isNotNull())
                 .select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"),
                         days_between(F.col("order_delivered_customer_date"),
                                      F.col("order_purchase_timestamp")).alias("d")))
    cats = stage_products(read_table(spark, medium, "products")).select("product_id", "category_name")
    pairs = items(spark, medium, "product_id").join(cats, "product_id").select(
        "order_id", "category_name").distinct()
    exact = (pairs.join(delivered, "order_id").groupBy("category_name", "m")
             .agg(F.collect_list("d").alias("ds")).collect())
    assert len(exact) == len(got)
    for r in exact:
        values = sorted(r.ds)
        n = len(values)
        row = got[(r.category_name, r.m)]
        assert row.orders == n
        assert math.isclose(row.avg_days, sum(values) / n, rel_tol=1e-9)
        for q, est in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)

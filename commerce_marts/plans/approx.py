"""Approximate aggregates for large data: distinct buyers and price quantiles.

Both use mergeable sketches computed map-side (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so a month or a
category of any size is summarised without gathering its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.time import days_between, utc_month
from commerce_marts.plans import facts
from commerce_marts.plans.staging import stage_products
from commerce_marts.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (1%: estimates stay well inside
# a 5% error bound).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def monthly_buyers_approx(spark: SparkSession, base: str) -> DataFrame:
    orders = facts.with_person(
        read_table(spark, base, "order_headers").select("customer_id", "order_purchase_timestamp"),
        spark, base)
    return (orders.groupBy(utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_persons"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers")))


def price_quantiles_by_category_approx(spark: SparkSession, base: str) -> DataFrame:
    items = facts.items(spark, base, "product_id", "price").where(F.col("price").isNotNull())
    categories = stage_products(read_table(spark, base, "products")).select(
        "product_id", "category_name").distinct()
    priced = items.join(categories, "product_id")
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (priced.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select("category_name", "items", F.col("_q")[0].alias("p50_price"),
                    F.col("_q")[1].alias("p90_price")))


def category_delivery_times(spark: SparkSession, base: str) -> DataFrame:
    """Per product category and purchase month: delivered orders holding the category, mean
    days from purchase to delivery, and approximate median and 90th percentile, to set
    delivery promises per category.

    An order counts once per category it holds; quantiles come from a mergeable summary, so a
    dominant category is summarised without gathering its orders in one task."""
    orders = (facts.orders(spark, base, "order_purchase_timestamp", "order_delivered_customer_date")
              .where(F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("month"),
                      days_between(F.col("order_delivered_customer_date"),
                                   F.col("order_purchase_timestamp")).alias("delivery_days")))
    categories = stage_products(read_table(spark, base, "products")).select(
        "product_id", "category_name").distinct()
    order_categories = (facts.items(spark, base, "product_id").join(categories, "product_id")
                        .select("order_id", "category_name").distinct())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (order_categories.join(orders, "order_id")
            .groupBy("category_name", "month")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("delivery_days").alias("avg_days"),
                 q.alias("_q"))
            .select("category_name", "month", "orders", "avg_days",
                    F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")))

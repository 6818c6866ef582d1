"""Distinct fact frames shared by the analytics reports.

Raw tables carry exact repeats. Every report counts a repeated row once, so each fact frame
here projects the columns a report needs (always including the full row key, under which
equal rows are copies) and removes repeats. De-duplication combines map-side and shuffles on
all projected columns, so even an order, seller or person holding a large share of the rows
is spread over many tasks; per-order aggregations then combine map-side again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.casts import cents
from commerce_marts.functions.text import upper_trimmed
from commerce_marts.sources.tables import read_table

UNKNOWN_STATE = "(unknown)"


def distinct_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct rows of ``columns``."""
    return df.select(*columns).dropDuplicates(list(columns))


def orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct orders with ``order_id`` and the requested columns."""
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return distinct_by(read_table(spark, base, "order_headers"), cols)


def items(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct order items: (order_id, order_item_id) plus the requested columns."""
    cols = ["order_id", "order_item_id",
            *[c for c in columns if c not in ("order_id", "order_item_id")]]
    return distinct_by(read_table(spark, base, "order_items"), cols)


def payments(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = ["order_id", "payment_sequential",
            *[c for c in columns if c not in ("order_id", "payment_sequential")]]
    return distinct_by(read_table(spark, base, "order_payments"), cols)


def reviews(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct reviews per (review_id, order_id); a review shared by orders counts per order."""
    cols = ["review_id", "order_id",
            *[c for c in columns if c not in ("review_id", "order_id")]]
    return distinct_by(read_table(spark, base, "order_reviews"), cols)


def customers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = ["customer_id", *[c for c in columns if c != "customer_id"]]
    return distinct_by(read_table(spark, base, "customer_places"), cols)


def item_value(price: Column, freight: Column) -> Column:
    """Price plus freight of an item in cents, each rounded first, NULL parts as 0."""
    zero = F.lit(0).cast("decimal(38,2)")
    return F.coalesce(cents(price), zero) + F.coalesce(cents(freight), zero)


def order_item_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per order with items: items_brl (sum of item values) and item_rows."""
    return (items(spark, base, "price", "freight_value")
            .groupBy("order_id")
            .agg(F.sum(item_value(F.col("price"), F.col("freight_value")))
                 .cast("decimal(38,2)").alias("items_brl"),
                 F.count(F.lit(1)).alias("item_rows")))


def with_customer_state(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Attach customer_state (trimmed, upper case) of the order's customer, or '(unknown)'
    when the customer has no record."""
    cust = customers(spark, base, "customer_state").select(
        F.col("customer_id").alias("_cid"),
        upper_trimmed(F.col("customer_state")).alias("_state"), F.lit(True).alias("_known"))
    joined = df.join(cust, df["customer_id"] == cust["_cid"], "left")
    return joined.withColumn(
        "customer_state", F.when(F.col("_known").isNull(), F.lit(UNKNOWN_STATE))
        .otherwise(F.col("_state"))).drop("_cid", "_state", "_known")


def with_person(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Inner-join the person (customer_unique_id) of each order's customer_id."""
    persons = customers(spark, base, "customer_unique_id")
    return df.join(persons, "customer_id")


"""Marts that BI tools and analysts query: one row per item sold, and one per person.

Both are written to the core database and hold no clear personal data. Facts of different
tables are brought to one row per order before they meet, so that they never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.casts import cents
from commerce_marts.functions.text import upper_trimmed
from commerce_marts.functions.time import days_between, utc_date
from commerce_marts.plans import facts
from commerce_marts.plans import reference_sql as sql
from commerce_marts.plans.customers import anonymized_customers, customer_security
from commerce_marts.plans.sales import rate_series
from commerce_marts.plans.staging import (TRIM_SQL, stage_customer_pii, stage_product_category_translation,
                                          stage_products)
from commerce_marts.sources.catalog import publish_table
from commerce_marts.sources.tables import read_table

SALES_FACT_COLUMNS = ("order_id", "order_item_id", "purchase_date", "order_status", "customer_unique_id", "customer_state",
                      "product_id", "category", "seller_id", "seller_state", "price_brl", "freight_brl", "value_usd",
                      "delivery_days", "late", "review_score")


def _order_scores(spark: SparkSession, base: str) -> DataFrame:
    """Sum and number of the valid review scores of each order."""
    return (facts.reviews(spark, base, "review_score").where(F.col("review_score").between(1, 5))
            .groupBy("order_id").agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("scores")))


def sales_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per item sold, with its customer, seller, category, values, delivery and review, and
    the first day of its purchase month. Columns of missing rows are NULL."""
    orders = facts.orders(spark, base, "customer_id", "order_status", "order_purchase_timestamp",
                          "order_delivered_customer_date", "order_estimated_delivery_date")
    customers = facts.customers(spark, base, "customer_unique_id", "customer_state").withColumn(
        "customer_state", upper_trimmed(F.col("customer_state")))
    english = stage_product_category_translation(read_table(spark, base, "category_translation")).distinct()
    products = (stage_products(read_table(spark, base, "products")).select("product_id", "category_name").distinct()
                .join(english, F.col("category_name") == F.col("product_category_name"), "left")
                .select("product_id", F.coalesce("category_name_english", "category_name").alias("category")))
    sellers = read_table(spark, base, "sellers").select(
        "seller_id", upper_trimmed(F.col("seller_state")).alias("seller_state")).distinct()
    delivered, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    # Everything known of an order is joined once per order, not once per item.
    per_order = (orders.join(customers, "customer_id", "left").join(_order_scores(spark, base), "order_id", "left")
                 .select("order_id", utc_date(bought).alias("purchase_date"), "order_status", "customer_unique_id",
                         "customer_state", days_between(delivered, bought).alias("delivery_days"),
                         (delivered > F.col("order_estimated_delivery_date")).alias("late"),
                         (F.col("score_sum") / F.col("scores")).alias("review_score")))
    priced = rate_series(spark, base).lookup(per_order, "purchase_date").drop("date")
    value = facts.item_value(F.col("price"), F.col("freight_value")).cast("double") * F.col("exchange_rate")
    return (facts.items(spark, base, "product_id", "seller_id", "price", "freight_value")
            .join(priced, "order_id", "left").join(products, "product_id", "left").join(sellers, "seller_id", "left")
            .withColumns({"price_brl": cents(F.col("price")), "freight_brl": cents(F.col("freight_value")), "value_usd": value,
                          "order_item_id": F.col("order_item_id").cast("bigint")})
            .select(*SALES_FACT_COLUMNS, F.trunc("purchase_date", "month").alias("purchase_month")))


def sales_fact_mart(spark: SparkSession, base: str) -> DataFrame:
    """Write the sales facts as a table partitioned by purchase month, so that reports on a period
    read only its months. Each month is written in files of balanced size."""
    table = publish_table(sales_facts(spark, base).hint("rebalance", "purchase_month"), "fact_sales",
                          partition_by=["purchase_month"])
    return spark.table(table).select(*SALES_FACT_COLUMNS)


SALES_FACT_MART_SQL = (
    "WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp AS t, "
    "order_delivered_customer_date AS d, order_estimated_delivery_date AS e FROM order_headers), "
    f"c AS (SELECT DISTINCT customer_id, customer_unique_id, upper({TRIM_SQL.format('customer_state')}) AS customer_state "
    "FROM customer_places), "
    "p AS (SELECT DISTINCT product_id, coalesce(product_category_name_english, x.product_category_name, 'unknown') AS category "
    "FROM products x LEFT JOIN category_translation y ON y.product_category_name = x.product_category_name), "
    f"s AS (SELECT DISTINCT seller_id, upper({TRIM_SQL.format('seller_state')}) AS seller_state FROM sellers), "
    "r AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT review_id, order_id, review_score "
    "FROM order_reviews WHERE review_score BETWEEN 1 AND 5) GROUP BY 1), "
    "x AS (SELECT date, max(exchange_rate) AS rate FROM exchange_rates WHERE exchange_rate IS NOT NULL GROUP BY 1), "
    "i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items), "
    f"j AS (SELECT i.*, o.*  EXCLUDE (order_id), {sql.utc_day('o.t')} AS purchase_date FROM i LEFT JOIN o USING (order_id)) "
    "SELECT j.order_id, order_item_id, purchase_date, order_status, customer_unique_id, customer_state, j.product_id, "
    f"category, j.seller_id, seller_state, CAST({sql.cents('price')} AS DECIMAL(38,2)) AS price_brl, "
    f"CAST({sql.cents('freight_value')} AS DECIMAL(38,2)) AS freight_brl, CAST({sql.item_value()} AS DOUBLE) * x.rate AS value_usd, "
    f"{sql.days('d', 't')} AS delivery_days, d > e AS late, review_score "
    "FROM j ASOF LEFT JOIN x ON j.purchase_date >= x.date LEFT JOIN c ON c.customer_id = j.customer_id "
    "LEFT JOIN p ON p.product_id = j.product_id LEFT JOIN s ON s.seller_id = j.seller_id LEFT JOIN r ON r.order_id = j.order_id")


def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One row per person over all their customer ids: purchases, spend, late deliveries, review
    score, favourite category, and state and hashed e-mail as of the latest purchase.

    Each fact table is summed up per order first, then per person; a person with very many orders
    is combined on the map side. Ties for the favourite category go to the smallest name."""
    customers = facts.customers(spark, base, "customer_unique_id", "customer_state")
    orders = facts.orders(spark, base, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                          "order_estimated_delivery_date")
    payments = (facts.payments(spark, base, "payment_value").groupBy("order_id")
                .agg(F.sum(cents(F.col("payment_value"))).alias("paid_brl")))
    bought = F.col("order_purchase_timestamp")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    totals = (orders.join(customers, "customer_id").join(facts.order_item_totals(spark, base), "order_id", "left")
              .join(payments, "order_id", "left").join(_order_scores(spark, base), "order_id", "left")
              .groupBy("customer_unique_id").agg(
                  F.count(F.lit(1)).alias("orders"), F.min(bought).alias("first_purchase"), F.max(bought).alias("last_purchase"),
                  F.coalesce(F.sum("item_rows"), F.lit(0)).alias("items"), money("items_brl"), money("paid_brl"),
                  F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late_orders"),
                  (F.sum("score_sum") / F.sum("scores")).alias("avg_review_score"),
                  F.max(F.struct(bought, "order_id", "customer_id", "customer_state")).alias("latest")))
    categories = stage_products(read_table(spark, base, "products")).select("product_id", "category_name").distinct()
    favourites = (facts.items(spark, base, "product_id").join(categories, "product_id")
                  .join(facts.with_person(facts.orders(spark, base, "customer_id"), spark, base), "order_id")
                  .groupBy("customer_unique_id", "category_name").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("customer_unique_id").agg(F.min(F.struct(-F.col("n"), "category_name")).alias("top")))
    contacts = (anonymized_customers(customer_security(stage_customer_pii(read_table(spark, base, "customer_pii"))))
                .select("customer_id", "email_id").distinct())
    known = F.coalesce("orders", F.lit(0))
    zero = F.lit(0).cast("decimal(38,2)")
    return (customers.select("customer_unique_id").distinct().join(totals, "customer_unique_id", "left")
            .withColumn("customer_id", F.col("latest.customer_id")).join(contacts, "customer_id", "left")
            .join(favourites, "customer_unique_id", "left")
            .select("customer_unique_id", "email_id", upper_trimmed(F.col("latest.customer_state")).alias("customer_state"),
                    known.alias("orders"), "first_purchase", "last_purchase", F.coalesce("items", F.lit(0)).alias("items"),
                    F.coalesce("items_brl", zero).alias("items_brl"), F.coalesce("paid_brl", zero).alias("paid_brl"),
                    F.coalesce("late_orders", F.lit(0)).alias("late_orders"), "avg_review_score",
                    F.col("top.category_name").alias("top_category")))


def customer_profile_mart(spark: SparkSession, base: str) -> DataFrame:
    """Write the profiles to the core database for analysts."""
    return spark.table(publish_table(customer_profiles(spark, base), "dim_customer_profiles"))


CUSTOMER_PROFILE_MART_SQL = (
    "WITH c AS (SELECT DISTINCT customer_id, customer_unique_id AS person, customer_state FROM customer_places), "
    "o AS (SELECT DISTINCT order_id, customer_id, person, customer_state, order_purchase_timestamp AS t, "
    "order_delivered_customer_date > order_estimated_delivery_date AS late FROM order_headers JOIN c USING (customer_id)), "
    "i AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items), "
    "t AS (SELECT person, count(*) AS orders, min(t) AS a, max(t) AS b, count(*) FILTER (late) AS late_orders FROM o GROUP BY 1), "
    f"m AS (SELECT person, count(*) AS items, sum({sql.item_value()}) AS items_brl FROM i JOIN o USING (order_id) GROUP BY 1), "
    f"y AS (SELECT person, sum(coalesce({sql.cents('payment_value')}, 0)) AS paid_brl FROM (SELECT DISTINCT order_id, "
    "payment_sequential, payment_value FROM order_payments) JOIN o USING (order_id) GROUP BY 1), "
    "r AS (SELECT person, avg(review_score) AS s FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews "
    "WHERE review_score BETWEEN 1 AND 5) JOIN o USING (order_id) GROUP BY 1), "
    "l AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY t DESC, order_id DESC) AS k FROM o), "
    "g AS (SELECT person, coalesce(product_category_name, 'unknown') AS category, count(*) AS n FROM i JOIN o USING (order_id) "
    "JOIN products USING (product_id) GROUP BY ALL), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY n DESC, category) AS k FROM g), "
    f"e AS (SELECT DISTINCT customer_id, sha256(lower({TRIM_SQL.format('email')})) AS email_id FROM customer_pii) "
    f"SELECT p.person AS customer_unique_id, email_id, upper({TRIM_SQL.format('l.customer_state')}) AS customer_state, "
    f"coalesce(orders, 0) AS orders, {sql.utc_ts('a')} AS first_purchase, {sql.utc_ts('b')} AS last_purchase, "
    "coalesce(items, 0) AS items, coalesce(items_brl, 0) AS items_brl, coalesce(paid_brl, 0) AS paid_brl, "
    "coalesce(late_orders, 0) AS late_orders, s AS avg_review_score, f.category AS top_category "
    "FROM (SELECT DISTINCT person FROM c) p LEFT JOIN t USING (person) LEFT JOIN m USING (person) LEFT JOIN y USING (person) "
    "LEFT JOIN r USING (person) LEFT JOIN l ON l.person = p.person AND l.k = 1 LEFT JOIN f ON f.person = p.person AND f.k = 1 "
    "LEFT JOIN e ON e.customer_id = l.customer_id")

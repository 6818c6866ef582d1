"""Sales, delivery, payment and review reports over the order facts.

All reports count exact repeated rows once and take calendar months and days in UTC. Money
is summed as exact decimals, each value rounded half up to cents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions.casts import cents
from commerce_marts.functions.time import (days_between, hours_between, months_between_starts,
                                           utc_date, utc_month)
from commerce_marts.operators.asof import DailySeries, daily_series
from commerce_marts.plans import facts
from commerce_marts.plans.quality import ORDER_STATUSES
from commerce_marts.plans import reference_sql as sql
from commerce_marts.plans.staging import (TRIM_SQL, stage_order_reviews,
                                          stage_product_category_translation, stage_products,
                                          staging_ctes)
from commerce_marts.sources.tables import read_table



def _zero():
    return F.lit(0).cast("decimal(38,2)")


NO_PRODUCT = "(no product)"


def rate_series(spark: SparkSession, base: str) -> DailySeries:
    """Daily BRL to USD calendar over the published history, each day carrying the latest
    non-NULL rate on or before it."""
    points = (read_table(spark, base, "exchange_rates").where(F.col("exchange_rate").isNotNull())
              .groupBy("date").agg(F.max("exchange_rate").alias("exchange_rate")))
    return daily_series(points, "date", ["exchange_rate"])


def order_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct order valued in BRL (items plus freight) and in USD at the latest
    published rate on or before its UTC purchase day."""
    orders = facts.orders(spark, base, "order_purchase_timestamp").select(
        "order_id", utc_date(F.col("order_purchase_timestamp")).alias("purchase_date"))
    totals = facts.order_item_totals(spark, base).select("order_id", "items_brl")
    valued = (orders.join(totals, "order_id", "left")
              .withColumn("items_brl", F.coalesce("items_brl", _zero()).cast("decimal(38,2)")))
    priced = rate_series(spark, base).lookup(valued, "purchase_date").withColumnRenamed(
        "date", "rate_date")
    usd = F.round(F.col("items_brl").cast("decimal(18,2)")
                  * F.col("exchange_rate").cast("decimal(18,9)"), 2).cast("decimal(38,2)")
    return priced.select("order_id", "purchase_date", "items_brl", "rate_date", "exchange_rate",
                         F.when(F.col("rate_date").isNotNull(), usd).alias("value_usd"))


def order_value_usd(spark: SparkSession, base: str) -> DataFrame:
    return order_values(spark, base)


def daily_sales_usd(spark: SparkSession, base: str) -> DataFrame:
    return (order_values(spark, base).groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("items_brl").cast("decimal(38,2)").alias("revenue_brl"),
                 F.sum("value_usd").cast("decimal(38,2)").alias("revenue_usd")))


def seller_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per seller and purchase month: items, orders, item revenue and freight. The hot seller
    is reduced map-side by the partial aggregation."""
    items = facts.items(spark, base, "seller_id", "price", "freight_value")
    orders = facts.orders(spark, base, "order_purchase_timestamp")
    joined = items.join(orders, "order_id")
    return (joined.groupBy("seller_id",
                           utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(F.coalesce(cents(F.col("price")), _zero())).cast("decimal(38,2)")
                 .alias("revenue_brl"),
                 F.sum(F.coalesce(cents(F.col("freight_value")), _zero())).cast("decimal(38,2)")
                 .alias("freight_brl")))


def _product_categories(spark: SparkSession, base: str) -> DataFrame:
    return stage_products(read_table(spark, base, "products")).select(
        "product_id", "category_name").distinct()


def category_sales_english(spark: SparkSession, base: str) -> DataFrame:
    """Item revenue and mean review score per product category, with the English name."""
    items = facts.items(spark, base, "product_id", "price")
    products = _product_categories(spark, base).withColumn("_known", F.lit(True))
    categorised = (items.join(products, "product_id", "left")
                   .withColumn("category_name",
                               F.when(F.col("_known").isNull(), F.lit(NO_PRODUCT))
                               .otherwise(F.col("category_name"))))
    sales = categorised.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(cents(F.col("price")), _zero())).cast("decimal(38,2)").alias("revenue_brl"))
    order_categories = categorised.select("order_id", "category_name").distinct()
    scores = (facts.reviews(spark, base, "review_score")
              .where(F.col("review_score").between(1, 5)))
    review_means = (order_categories.join(scores, "order_id")
                    .groupBy("category_name")
                    .agg(F.avg(F.col("review_score").cast("double")).alias("avg_review_score")))
    english = (
        stage_product_category_translation(read_table(spark, base, "category_translation"))
        .distinct()
        .withColumnRenamed("product_category_name", "category_name"))
    return (sales.join(english, "category_name", "left").join(review_means, "category_name", "left")
            .select("category_name", "category_name_english", "items", "revenue_brl",
                    "avg_review_score"))


def delivery_lateness_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Share of delivered orders arriving after their estimate, per customer state and month."""
    delivered = (facts.orders(spark, base, "customer_id", "order_status",
                              "order_purchase_timestamp", "order_delivered_customer_date",
                              "order_estimated_delivery_date")
                 .where((F.col("order_status") == "delivered")
                        & F.col("order_delivered_customer_date").isNotNull()))
    located = facts.with_customer_state(delivered, spark, base)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    delay = days_between(F.col("order_delivered_customer_date"),
                         F.col("order_estimated_delivery_date"))
    return (located.groupBy("customer_state",
                            utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.avg(F.when(late, delay)).alias("avg_delay_days"))
            .withColumn("late_share", F.col("late") / F.col("delivered"))
            .select("customer_state", "month", "delivered", "late", "late_share",
                    "avg_delay_days"))


def payment_type_mix(spark: SparkSession, base: str) -> DataFrame:
    """Payments, paying orders, value and mean instalments per payment type and month."""
    pays = facts.payments(spark, base, "payment_type", "payment_installments", "payment_value")
    months = facts.orders(spark, base, "order_purchase_timestamp").select(
        "order_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
    return (pays.join(months, "order_id", "left")
            .groupBy("payment_type", "month")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(cents(F.col("payment_value"))).cast("decimal(38,2)").alias("value_brl"),
                 F.avg(F.col("payment_installments").cast("double")).alias("avg_installments")))


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Persons with two or more orders: first and last purchase, and total item value."""
    orders = facts.with_person(facts.orders(spark, base, "customer_id",
                                            "order_purchase_timestamp"), spark, base)
    totals = facts.order_item_totals(spark, base).select("order_id", "items_brl")
    per_order = orders.join(totals, "order_id", "left")
    return (per_order.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.coalesce(F.sum("items_brl"), _zero()).cast("decimal(38,2)").alias("items_brl"))
            .where(F.col("orders") >= 2))


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Buyers per first-purchase cohort month and months since, with the cohort's size.

    Distinct person-months are found with map-side combining, so a person with very many
    orders reaches the per-person window as at most one row per month. Every person buys in
    their cohort month, so the cohort size is the offset-0 buyer count.
    """
    orders = facts.with_person(facts.orders(spark, base, "customer_id",
                                            "order_purchase_timestamp"), spark, base)
    person_months = (orders.select(
        "customer_unique_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
        .dropDuplicates(["customer_unique_id", "month"]))
    by_person = Window.partitionBy("customer_unique_id")
    active = (person_months.withColumn("cohort_month", F.min("month").over(by_person))
              .withColumn("month_offset",
                          months_between_starts(F.col("month"), F.col("cohort_month"))))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    by_cohort = Window.partitionBy("cohort_month")
    return counts.select(
        "cohort_month", "month_offset", "buyers",
        F.max(F.when(F.col("month_offset") == 0, F.col("buyers"))).over(by_cohort)
        .alias("cohort_size"))


def _seller_revenue(spark: SparkSession, base: str) -> DataFrame:
    return (facts.items(spark, base, "seller_id", "price").groupBy("seller_id")
            .agg(F.sum(F.coalesce(cents(F.col("price")), _zero())).cast("decimal(38,2)")
                 .alias("revenue_brl"), F.count(F.lit(1)).alias("items")))


def top_sellers_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k sellers with the highest item revenue (ties by seller id); a distributed top-k."""
    top = _seller_revenue(spark, base).orderBy(F.desc("revenue_brl"), F.asc("seller_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("revenue_brl"), F.asc("seller_id"))).cast("bigint"))
    return ranked.select("rank", "seller_id", "revenue_brl", "items")


def top_products_per_category(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k best-selling products by item rows in each category. The rank filter is planned
    as a group limit before the shuffle, so only k rows per category leave each task."""
    items = facts.items(spark, base, "product_id")
    counted = (items.join(_product_categories(spark, base), "product_id")
               .groupBy("category_name", "product_id").agg(F.count(F.lit(1)).alias("items")))
    w = Window.partitionBy("category_name").orderBy(F.desc("items"), F.asc("product_id"))
    return (counted.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k).select("category_name", "rank", "product_id", "items"))


def order_status_funnel(spark: SparkSession, base: str) -> DataFrame:
    orders = facts.orders(spark, base, "order_status", "order_purchase_timestamp",
                          "order_approved_at", "order_delivered_carrier_date",
                          "order_delivered_customer_date")
    return (orders.groupBy(utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
                 F.count("order_delivered_customer_date").alias("delivered"),
                 F.count(F.when(F.col("order_status") == "canceled", 1)).alias("canceled"),
                 F.count(F.when(~F.col("order_status").isin(list(ORDER_STATUSES)), 1))
                 .alias("other_status")))


def review_answer_delay(spark: SparkSession, base: str) -> DataFrame:
    rv = facts.reviews(spark, base, "review_creation_date", "review_answer_timestamp")
    delay = hours_between(F.col("review_answer_timestamp"), F.col("review_creation_date"))
    return (rv.withColumn("delay_hours", delay)
            .groupBy(utc_month(F.col("review_creation_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("delay_hours").alias("avg_delay_hours"),
                 F.max("delay_hours").alias("max_delay_hours"),
                 F.count(F.when(F.col("delay_hours") <= 24, 1)).alias("answered_within_day")))


def review_score_by_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score of delivered orders by whole days early or late (clipped)."""
    orders = (facts.orders(spark, base, "order_delivered_customer_date",
                           "order_estimated_delivery_date")
              .where(F.col("order_delivered_customer_date").isNotNull()))
    lateness = F.floor(days_between(F.col("order_delivered_customer_date"),
                                    F.col("order_estimated_delivery_date")))
    clipped = F.least(F.greatest(lateness, F.lit(-30)), F.lit(60)).cast("bigint")
    scored = (orders.select("order_id", clipped.alias("lateness_days"))
              .join(facts.reviews(spark, base, "review_score")
                    .where(F.col("review_score").between(1, 5)), "order_id"))
    return (scored.groupBy("lateness_days")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share")))


def order_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight by over a cent."""
    orders = facts.orders(spark, base).select("order_id")
    totals = facts.order_item_totals(spark, base).withColumnRenamed("items_brl", "items_total")
    paid = (facts.payments(spark, base, "payment_value").groupBy("order_id")
            .agg(F.sum(cents(F.col("payment_value"))).cast("decimal(38,2)").alias("paid_total"),
                 F.count(F.lit(1)).alias("payment_rows")))
    joined = orders.join(totals, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        F.coalesce("items_total", _zero()).cast("decimal(38,2)").alias("items_total"),
        F.coalesce("paid_total", _zero()).cast("decimal(38,2)").alias("paid_total"),
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"))
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(38,2)")
    return (joined.withColumn("difference", diff).where(F.abs(F.col("difference")) > 0.01)
            .select("order_id", "items_total", "paid_total", "difference", "item_rows",
                    "payment_rows"))


# Reference SQL (DuckDB) over the raw tables registered as views.
_ORDERS = "orders AS (SELECT DISTINCT * FROM order_headers)"
_PERSONS = "persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM customer_places)"
_POINTS = ("pts AS (SELECT date, max(exchange_rate) AS exchange_rate FROM exchange_rates "
           "WHERE exchange_rate IS NOT NULL GROUP BY date)")
_VALUES = (
    f"{_ORDERS}, {sql.ITEM_TOTALS}, {_POINTS}, "
    "valued AS (SELECT o.order_id, " + sql.utc_day("o.order_purchase_timestamp")
    + " AS purchase_date, CAST(coalesce(t.items_brl, 0) AS DECIMAL(38,2)) AS items_brl "
      "FROM orders o LEFT JOIN item_totals t ON t.order_id = o.order_id), "
      "order_values AS (SELECT v.order_id, v.purchase_date, v.items_brl, p.date AS rate_date, "
      "p.exchange_rate, CAST(ROUND(CAST(v.items_brl AS DECIMAL(18,2)) "
      "* CAST(p.exchange_rate AS DECIMAL(18,9)), 2) AS DECIMAL(38,2)) AS value_usd "
      "FROM valued v ASOF LEFT JOIN pts p ON v.purchase_date >= p.date)")

ORDER_VALUE_USD_SQL = f"WITH {_VALUES} SELECT * FROM order_values"

DAILY_SALES_USD_SQL = (
    f"WITH {_VALUES} SELECT purchase_date, CAST(count(*) AS BIGINT) AS orders, "
    "CAST(sum(items_brl) AS DECIMAL(38,2)) AS revenue_brl, "
    "CAST(sum(value_usd) AS DECIMAL(38,2)) AS revenue_usd FROM order_values GROUP BY purchase_date")

SELLER_MONTHLY_REVENUE_SQL = (
    f"WITH {_ORDERS}, items AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, "
    "freight_value FROM order_items) SELECT i.seller_id, "
    + sql.utc_month("o.order_purchase_timestamp") + " AS month, CAST(count(*) AS BIGINT) AS items, "
    "CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders, "
    + sql.money_sum(f"coalesce({sql.cents('i.price')}, 0)") + " AS revenue_brl, "
    + sql.money_sum(f"coalesce({sql.cents('i.freight_value')}, 0)") + " AS freight_brl "
    "FROM items i JOIN orders o ON o.order_id = i.order_id GROUP BY 1, 2")

CATEGORY_SALES_ENGLISH_SQL = (
    "WITH items AS (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items), "
    "products_c AS (SELECT DISTINCT product_id, coalesce(product_category_name, 'unknown') "
    "AS category_name FROM products), "
    "ic AS (SELECT i.*, CASE WHEN p.product_id IS NULL THEN '(no product)' ELSE p.category_name "
    "END AS category_name FROM items i LEFT JOIN products_c p ON p.product_id = i.product_id), "
    "sales AS (SELECT category_name, CAST(count(*) AS BIGINT) AS items, "
    + sql.money_sum(f"coalesce({sql.cents('price')}, 0)") + " AS revenue_brl FROM ic GROUP BY 1), "
    "oc AS (SELECT DISTINCT order_id, category_name FROM ic), "
    "rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews "
    "WHERE review_score BETWEEN 1 AND 5), "
    "sc AS (SELECT oc.category_name, avg(rv.review_score) AS avg_review_score FROM oc "
    "JOIN rv ON rv.order_id = oc.order_id GROUP BY 1), "
    "tr AS (SELECT DISTINCT product_category_name, product_category_name_english "
    "FROM category_translation) "
    "SELECT s.category_name, tr.product_category_name_english AS category_name_english, s.items, "
    "s.revenue_brl, sc.avg_review_score FROM sales s "
    "LEFT JOIN tr ON tr.product_category_name = s.category_name "
    "LEFT JOIN sc ON sc.category_name = s.category_name")

DELIVERY_LATENESS_BY_STATE_SQL = (
    f"WITH {_ORDERS}, cust AS (SELECT DISTINCT customer_id, customer_state FROM customer_places), "
    "x AS (SELECT o.*, CASE WHEN c.customer_id IS NULL THEN '(unknown)' ELSE "
    "upper(" + TRIM_SQL.format("c.customer_state") + ") END AS customer_state, "
    + sql.utc_month("o.order_purchase_timestamp") + " AS month, "
    "o.order_delivered_customer_date > o.order_estimated_delivery_date AS is_late, "
    + sql.days("o.order_delivered_customer_date", "o.order_estimated_delivery_date")
    + " AS delay FROM orders o LEFT JOIN cust c ON c.customer_id = o.customer_id "
      "WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL) "
      "SELECT customer_state, month, CAST(count(*) AS BIGINT) AS delivered, "
      "CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late, "
      "count(*) FILTER (WHERE is_late) / count(*) AS late_share, "
      "avg(delay) FILTER (WHERE is_late) AS avg_delay_days FROM x GROUP BY 1, 2")

PAYMENT_TYPE_MIX_SQL = (
    f"WITH {_ORDERS}, pay AS (SELECT DISTINCT order_id, payment_sequential, payment_type, "
    "payment_installments, payment_value FROM order_payments) "
    "SELECT p.payment_type, " + sql.utc_month("o.order_purchase_timestamp") + " AS month, "
    "CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders, "
    + sql.money_sum(sql.cents("p.payment_value")) + " AS value_brl, "
    "avg(p.payment_installments) AS avg_installments FROM pay p "
    "LEFT JOIN orders o ON o.order_id = p.order_id GROUP BY 1, 2")

REPEAT_BUYERS_SQL = (
    f"WITH {_ORDERS}, {_PERSONS}, {sql.ITEM_TOTALS} "
    "SELECT pe.customer_unique_id, CAST(count(*) AS BIGINT) AS orders, "
    + sql.utc_ts("min(o.order_purchase_timestamp)") + " AS first_purchase, "
    + sql.utc_ts("max(o.order_purchase_timestamp)") + " AS last_purchase, "
    "CAST(coalesce(sum(t.items_brl), 0) AS DECIMAL(38,2)) AS items_brl FROM orders o "
    "JOIN persons pe ON pe.customer_id = o.customer_id "
    "LEFT JOIN item_totals t ON t.order_id = o.order_id GROUP BY 1 HAVING count(*) >= 2")

MONTHLY_COHORT_RETENTION_SQL = (
    f"WITH {_ORDERS}, {_PERSONS}, pm AS (SELECT DISTINCT pe.customer_unique_id AS person, "
    + sql.utc_month("o.order_purchase_timestamp") + " AS month FROM orders o "
    "JOIN persons pe ON pe.customer_id = o.customer_id), "
    "cohorts AS (SELECT person, min(month) AS cohort_month FROM pm GROUP BY person), "
    "sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) "
    "SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, pm.month) AS BIGINT) "
    "AS month_offset, CAST(count(*) AS BIGINT) AS buyers, CAST(any_value(s.cohort_size) AS BIGINT) "
    "AS cohort_size FROM pm JOIN cohorts c ON c.person = pm.person "
    "JOIN sizes s ON s.cohort_month = c.cohort_month GROUP BY 1, 2")

TOP_SELLERS_BY_REVENUE_SQL = (
    "WITH items AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items), "
    "rev AS (SELECT seller_id, " + sql.money_sum(f"coalesce({sql.cents('price')}, 0)")
    + " AS revenue_brl, CAST(count(*) AS BIGINT) AS items FROM items GROUP BY 1) "
      "SELECT CAST(row_number() OVER (ORDER BY revenue_brl DESC, seller_id) AS BIGINT) AS rank, "
      "seller_id, revenue_brl, items FROM rev QUALIFY rank <= 10")

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    "WITH items AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items), "
    "products_c AS (SELECT DISTINCT product_id, coalesce(product_category_name, 'unknown') "
    "AS category_name FROM products), "
    "cnt AS (SELECT p.category_name, i.product_id, CAST(count(*) AS BIGINT) AS items FROM items i "
    "JOIN products_c p ON p.product_id = i.product_id GROUP BY 1, 2) "
    "SELECT category_name, CAST(row_number() OVER (PARTITION BY category_name ORDER BY items DESC, "
    "product_id) AS BIGINT) AS rank, product_id, items FROM cnt QUALIFY rank <= 3")

_ACCEPTED = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
ORDER_STATUS_FUNNEL_SQL = (
    f"WITH {_ORDERS} SELECT " + sql.utc_month("order_purchase_timestamp") + " AS month, "
    "CAST(count(*) AS BIGINT) AS orders, CAST(count(order_approved_at) AS BIGINT) AS approved, "
    "CAST(count(order_delivered_carrier_date) AS BIGINT) AS handed_to_carrier, "
    "CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered, "
    "CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled, "
    f"CAST(count(*) FILTER (WHERE order_status NOT IN ({_ACCEPTED})) AS BIGINT) AS other_status "
    "FROM orders GROUP BY 1")

REVIEW_ANSWER_DELAY_SQL = (
    "WITH rv AS (SELECT DISTINCT review_id, order_id, review_creation_date, "
    "review_answer_timestamp FROM order_reviews), d AS (SELECT "
    + sql.utc_month("review_creation_date") + " AS month, "
    + sql.hours("review_answer_timestamp", "review_creation_date") + " AS delay FROM rv) "
    "SELECT month, CAST(count(*) AS BIGINT) AS reviews, avg(delay) AS avg_delay_hours, "
    "max(delay) AS max_delay_hours, CAST(count(*) FILTER (WHERE delay <= 24) AS BIGINT) "
    "AS answered_within_day FROM d GROUP BY 1")

REVIEW_SCORE_BY_LATENESS_SQL = (
    f"WITH {_ORDERS}, rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews "
    "WHERE review_score BETWEEN 1 AND 5), x AS (SELECT CAST(least(greatest(floor("
    + sql.days("o.order_delivered_customer_date", "o.order_estimated_delivery_date")
    + "), -30), 60) AS BIGINT) AS lateness_days, rv.review_score FROM orders o "
      "JOIN rv ON rv.order_id = o.order_id WHERE o.order_delivered_customer_date IS NOT NULL) "
      "SELECT lateness_days, CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score, "
      "avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share FROM x GROUP BY 1")

ORDER_PAYMENT_RECONCILIATION_SQL = (
    f"WITH {_ORDERS}, {sql.ITEM_TOTALS}, paid AS (SELECT order_id, "
    + sql.money_sum(sql.cents("payment_value")) + " AS paid_total, count(*) AS payment_rows "
    "FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) "
    "GROUP BY 1), x AS (SELECT o.order_id, CAST(coalesce(t.items_brl, 0) AS DECIMAL(38,2)) "
    "AS items_total, CAST(coalesce(p.paid_total, 0) AS DECIMAL(38,2)) AS paid_total, "
    "CAST(coalesce(t.item_rows, 0) AS BIGINT) AS item_rows, "
    "CAST(coalesce(p.payment_rows, 0) AS BIGINT) AS payment_rows "
    "FROM (SELECT DISTINCT order_id FROM orders) o "
    "LEFT JOIN item_totals t ON t.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id) "
    "SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(38,2)) "
    "AS difference, item_rows, payment_rows FROM x WHERE abs(paid_total - items_total) > 0.01")


def seller_dispatch_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per seller and purchase month: items, items handed to the carrier after their shipping
    limit date, and that share, to rank sellers on dispatch discipline.

    Items of orders without a carrier hand-over time count as items, not as late ones."""
    items = facts.items(spark, base, "seller_id", "shipping_limit_date")
    orders = facts.orders(spark, base, "order_purchase_timestamp", "order_delivered_carrier_date")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (items.join(orders, "order_id")
            .groupBy("seller_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count(F.when(late, 1)).alias("late_dispatch_items"))
            .withColumn("late_share", F.col("late_dispatch_items") / F.col("items")))


SELLER_DISPATCH_DELAYS_SQL = (
    f"WITH {_ORDERS}, items AS (SELECT DISTINCT order_id, order_item_id, seller_id, "
    "shipping_limit_date FROM order_items) SELECT i.seller_id, "
    + sql.utc_month("o.order_purchase_timestamp") + " AS month, CAST(count(*) AS BIGINT) AS items, "
    "CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) "
    "AS late_dispatch_items, count(*) FILTER (WHERE o.order_delivered_carrier_date > "
    "i.shipping_limit_date) / count(*) AS late_share FROM items i "
    "JOIN orders o ON o.order_id = i.order_id GROUP BY 1, 2")


def review_text_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per review creation month: reviews, how many carry a title or a message, how many
    messages are empty, and the share with a message, to track how much customers write.

    Uses the staged review text ('NaN' markers are NULL), distinct (review_id, order_id)."""
    staged = stage_order_reviews(read_table(spark, base, "order_reviews"))
    rv = staged.select("review_id", "order_id", "review_creation_date", "review_comment_title",
                       "review_comment_message").distinct()
    titled = F.col("review_comment_title").isNotNull() & (F.col("review_comment_title") != "")
    written = (F.col("review_comment_message").isNotNull()
               & (F.col("review_comment_message") != ""))
    return (rv.groupBy(utc_month(F.col("review_creation_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(titled, 1)).alias("with_title"),
                 F.count(F.when(written, 1)).alias("with_message"),
                 F.count(F.when(F.col("review_comment_message") == "", 1)).alias("empty_message"))
            .withColumn("message_share", F.col("with_message") / F.col("reviews")))


REVIEW_TEXT_ENGAGEMENT_SQL = (
    staging_ctes("stg_order_reviews")
    + ", rv AS (SELECT DISTINCT review_id, order_id, review_creation_date, review_comment_title, "
      "review_comment_message FROM stg_order_reviews) SELECT "
    + sql.utc_month("review_creation_date") + " AS month, CAST(count(*) AS BIGINT) AS reviews, "
    "CAST(count(*) FILTER (WHERE review_comment_title <> '') AS BIGINT) AS with_title, "
    "CAST(count(*) FILTER (WHERE review_comment_message <> '') AS BIGINT) AS with_message, "
    "CAST(count(*) FILTER (WHERE review_comment_message = '') AS BIGINT) AS empty_message, "
    "count(*) FILTER (WHERE review_comment_message <> '') / count(*) AS message_share "
    "FROM rv GROUP BY 1")


def seller_review_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per seller and purchase month: reviewed orders, mean review score and share of low
    scores (1 or 2) over the reviews of orders holding the seller's items, to flag sellers
    behind bad reviews.

    Each (seller, order) pair counts once however many items the order has from the seller;
    every distinct review of the order counts, scores outside 1 to 5 left out."""
    seller_orders = facts.items(spark, base, "seller_id").select("seller_id", "order_id").distinct()
    months = facts.orders(spark, base, "order_purchase_timestamp").select(
        "order_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
    scores = (facts.reviews(spark, base, "review_score")
              .where(F.col("review_score").between(1, 5)).select("order_id", "review_score"))
    reviewed = seller_orders.join(months, "order_id").join(scores, "order_id")
    return (reviewed.groupBy("seller_id", "month")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share")))


SELLER_REVIEW_SCORES_SQL = (
    f"WITH {_ORDERS}, so AS (SELECT DISTINCT seller_id, order_id FROM order_items), "
    "rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews "
    "WHERE review_score BETWEEN 1 AND 5) SELECT so.seller_id, "
    + sql.utc_month("o.order_purchase_timestamp") + " AS month, "
    "CAST(count(DISTINCT so.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS reviews, "
    "avg(rv.review_score) AS avg_score, avg(CASE WHEN rv.review_score <= 2 THEN 1.0 ELSE 0.0 END) "
    "AS low_share FROM so JOIN orders o ON o.order_id = so.order_id "
    "JOIN rv ON rv.order_id = so.order_id GROUP BY 1, 2")


def seller_capacity_peaks(spark: SparkSession, base: str, peaks: int = 3) -> DataFrame:
    """The busiest purchase weeks of each seller by items, and how far dispatch slips in them, to
    plan seller capacity.

    Items are counted per seller and week before the weeks are ranked, so a seller with very many
    items is ranked over a few hundred rows. Slips are days past the shipping limit; items handed
    over in time count 0, and those not handed over have none."""
    weeks = facts.orders(spark, base, "order_purchase_timestamp", "order_delivered_carrier_date").select(
        "order_id", F.trunc(utc_date(F.col("order_purchase_timestamp")), "week").alias("week"),
        F.col("order_delivered_carrier_date").alias("handed_over"))
    slip = (F.unix_micros("handed_over") - F.unix_micros("shipping_limit_date")) / 86_400_000_000
    per_week = (facts.items(spark, base, "seller_id", "shipping_limit_date").join(weeks, "order_id")
                .groupBy("seller_id", "week")
                .agg(F.count(F.lit(1)).alias("items"), F.count("handed_over").alias("dispatched_items"),
                     F.count_if(slip > 0).alias("late_items"),
                     F.avg(F.when(slip.isNotNull(), F.greatest(slip, F.lit(0.0)))).alias("avg_slip_days")))
    order = Window.partitionBy("seller_id").orderBy(F.desc("items"), "week")
    return (per_week.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= peaks)
            .select("seller_id", "rank", "week", "items", "dispatched_items", "late_items", "avg_slip_days"))


SELLER_CAPACITY_PEAKS_SQL = (
    "WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp AS bought, "
    "order_delivered_carrier_date AS handed FROM order_headers), "
    "i AS (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date AS due FROM order_items), "
    "w AS (SELECT seller_id, CAST(date_trunc('week', bought) AS DATE) AS week, count(*) AS items, "
    "count(handed) AS dispatched_items, count(*) FILTER (handed > due) AS late_items, "
    "avg(CASE WHEN handed IS NOT NULL THEN greatest(epoch_us(handed) - epoch_us(due), 0) / 86400000000.0 END) "
    "AS avg_slip_days FROM i JOIN o USING (order_id) GROUP BY 1, 2), "
    "r AS (SELECT seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY items DESC, week) AS rank, "
    "week, items, dispatched_items, late_items, avg_slip_days FROM w) SELECT * FROM r WHERE rank <= 3")

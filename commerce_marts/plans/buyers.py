"""Reports on what persons buy and when they come back, over all customer ids of a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions.time import utc_date, utc_month
from commerce_marts.plans import facts
from commerce_marts.plans import reference_sql as sql
from commerce_marts.plans.staging import stage_products
from commerce_marts.sources.tables import read_table


def customer_order_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days between consecutive purchases of each person and their median, to time
    repeat-purchase campaigns.

    Purchases are ordered within a person's month, and the months of a person are linked through
    one row per month, so a person with very many orders is spread over many tasks."""
    orders = facts.with_person(facts.orders(spark, base, "customer_id", "order_purchase_timestamp"), spark, base)
    bought = orders.select("customer_unique_id", utc_month(F.col("order_purchase_timestamp")).alias("month"),
                           F.col("order_purchase_timestamp").alias("next_purchase"))
    key = ["customer_unique_id", "month"]
    by_month = Window.partitionBy("customer_unique_id").orderBy("month")
    months = (bought.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("next_purchase").alias("last"))
              .select(*key, F.lag("last").over(by_month).alias("last_before"),
                      (F.sum("n").over(by_month) - F.col("n")).alias("n_before")))
    within = Window.partitionBy(key).orderBy("next_purchase")
    previous = F.coalesce(F.lag("next_purchase").over(within), F.col("last_before"))
    gaps = (bought.join(months, key)
            .select(*key, (F.col("n_before") + F.row_number().over(within) - 1).alias("gap_no"),
                    previous.alias("previous_purchase"), "next_purchase")
            .where("gap_no > 0")
            .withColumn("gap_days", F.datediff(utc_date(F.col("next_purchase")), utc_date(F.col("previous_purchase")))
                        .cast("bigint")))
    medians = gaps.groupBy("customer_unique_id").agg(F.percentile("gap_days", F.lit(0.5)).alias("median_gap_days"))
    return (gaps.join(months.select(key).join(medians, "customer_unique_id"), key)
            .select("customer_unique_id", "gap_no", "previous_purchase", "next_purchase", "gap_days", "median_gap_days"))


CUSTOMER_ORDER_GAPS_SQL = (
    "WITH p AS (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS t FROM order_headers "
    "JOIN customer_places USING (customer_id)), "
    "g AS (SELECT customer_unique_id, row_number() OVER w - 1 AS gap_no, lag(t) OVER w AS a, t AS b FROM p "
    "WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)), "
    f"d AS (SELECT *, {sql.utc_day('b')} - {sql.utc_day('a')} AS gap_days FROM g WHERE gap_no > 0) "
    f"SELECT customer_unique_id, gap_no, {sql.utc_ts('a')} AS previous_purchase, {sql.utc_ts('b')} AS next_purchase, "
    "gap_days, median(gap_days) OVER (PARTITION BY customer_unique_id) AS median_gap_days FROM d")


def category_cross_sell(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of product categories bought by the same persons, and how much more often than by
    chance (lift), to choose cross-selling offers.

    Persons are first counted per set of categories, so pairs are made once for each different
    set and not for each person."""
    categories = stage_products(read_table(spark, base, "products")).select(
        "product_id", F.col("category_name").alias("category")).distinct()
    orders = facts.with_person(facts.orders(spark, base, "customer_id"), spark, base)
    bought = (facts.items(spark, base, "product_id").join(categories, "product_id").select("order_id", "category")
              .distinct().join(orders, "order_id").select("customer_unique_id", "category").distinct())
    sets = (bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    all_persons = sets.agg(F.sum("n")).scalar()
    buyers = bought.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    later = lambda i: F.slice("categories", i + 2, F.size("categories"))
    pairs = (sets.select("n", F.posexplode("categories").alias("i", "category_a"), "categories")
             .select("n", "category_a", F.explode(later(F.col("i"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("persons")))
    return (pairs.join(buyers.toDF("category_a", "persons_a"), "category_a")
            .join(buyers.toDF("category_b", "persons_b"), "category_b")
            .select("category_a", "category_b", "persons", "persons_a", "persons_b",
                    (F.col("persons").cast("double") * all_persons
                     / (F.col("persons_a").cast("double") * F.col("persons_b"))).alias("lift")))


CATEGORY_CROSS_SELL_SQL = (
    "WITH b AS (SELECT DISTINCT customer_unique_id AS person, coalesce(product_category_name, 'unknown') AS category "
    "FROM order_items JOIN order_headers USING (order_id) JOIN customer_places USING (customer_id) "
    "JOIN products USING (product_id)), "
    "c AS (SELECT category, count(*) AS n FROM b GROUP BY 1), "
    "p AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons FROM b x "
    "JOIN b y ON x.person = y.person AND x.category < y.category GROUP BY 1, 2) "
    "SELECT category_a, category_b, persons, ca.n AS persons_a, cb.n AS persons_b, "
    "CAST(persons AS DOUBLE) * (SELECT count(DISTINCT person) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift "
    "FROM p JOIN c ca ON ca.category = category_a JOIN c cb ON cb.category = category_b")

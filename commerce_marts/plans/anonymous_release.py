"""Purchase totals per person for analysis outside the company, without singling anybody out by place."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions.text import fold_accents, upper_trimmed
from commerce_marts.plans import facts
from commerce_marts.plans import reference_sql as sql
from commerce_marts.plans.staging import TRIM_SQL

PLACE = ("state", "city", "zip")


def coarsen_places(places: DataFrame, k: int) -> DataFrame:
    """What may be shown of each place: ``places`` holds (state, city, zip, persons), one row each.

    A place shows all parts if it has ``k`` persons. Those of the others are counted again by state
    and city, then by state, and show what they share with enough of each other; the last ones show
    nothing. Adds shown_state, shown_city and shown_zip and leaves out places whose persons can't be
    hidden among ``k``. The work is on places, whose number geography bounds, not on persons."""
    places = places.withColumn("shown", F.lit(0))
    for parts in (3, 2, 1):
        known = reduce(and_, [F.col(c).isNotNull() for c in PLACE[:parts]])
        left = F.when((F.col("shown") == 0) & known, F.col("persons"))
        enough = F.sum(left).over(Window.partitionBy(*PLACE[:parts])) >= k
        places = places.withColumn("shown", F.when(left.isNotNull() & enough, parts).otherwise(F.col("shown")))
    places = places.withColumns({f"shown_{c}": F.when(F.col("shown") > i, F.col(c)) for i, c in enumerate(PLACE)})
    alike = Window.partitionBy("shown", *(f"shown_{c}" for c in PLACE))
    return places.withColumn("alike", F.sum("persons").over(alike)).where(F.col("alike") >= k).drop("shown", "alike")


def person_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders and spend of each person with an order, and the place of their latest purchase."""
    places = facts.customers(spark, base, "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    orders = facts.orders(spark, base, "customer_id", "order_purchase_timestamp")
    latest = F.max(F.struct("order_purchase_timestamp", "order_id", "customer_state", "customer_city", "customer_zip_code_prefix"))
    return (orders.join(places, "customer_id").join(facts.order_item_totals(spark, base), "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("items_brl"), F.lit(0)).cast("decimal(38,2)").alias("spend_brl"),
                 latest.alias("latest"))
            .select("orders", "spend_brl", upper_trimmed(F.col("latest.customer_state")).alias("state"),
                    fold_accents(F.col("latest.customer_city")).alias("city"),
                    F.col("latest.customer_zip_code_prefix").cast("bigint").alias("zip")))


def k_anonymous_customer_release(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """One row per person, without any id. Every combination of shown parts of a place has at least
    ``k`` rows."""
    persons = person_totals(spark, base)
    shown = coarsen_places(persons.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("persons")), k)
    shown = shown.select(*(F.col(c).alias(f"of_{c}") for c in PLACE), *(f"shown_{c}" for c in PLACE))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PLACE]
    return persons.join(shown, same).select(*(F.col(f"shown_{c}").alias(c) for c in PLACE), "orders", "spend_brl")


K_ANONYMOUS_CUSTOMER_RELEASE_SQL = (
    "WITH c AS (SELECT DISTINCT customer_id, customer_unique_id AS person, customer_zip_code_prefix AS zip, "
    f"lower(strip_accents({TRIM_SQL.format('customer_city')})) AS city, upper({TRIM_SQL.format('customer_state')}) AS state FROM customer_places), "
    f"o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS t FROM order_headers), {sql.ITEM_TOTALS}, "
    "l AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY t DESC, order_id DESC) AS latest FROM o JOIN c USING (customer_id)), "
    "s AS (SELECT person, count(*) AS orders, coalesce(sum(items_brl), 0) AS spend_brl FROM l LEFT JOIN item_totals USING (order_id) GROUP BY 1), "
    "p AS (SELECT person, orders, spend_brl, state, city, zip FROM s JOIN l USING (person) WHERE latest = 1), "
    "a AS (SELECT *, zip IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL "
    "AND count(*) OVER (PARTITION BY state, city, zip) >= 10 AS one FROM p), "
    "b AS (SELECT *, NOT one AND city IS NOT NULL AND state IS NOT NULL "
    "AND count(*) FILTER (NOT one) OVER (PARTITION BY state, city) >= 10 AS two FROM a), "
    "d AS (SELECT *, NOT one AND NOT two AND state IS NOT NULL "
    "AND count(*) FILTER (NOT one AND NOT two) OVER (PARTITION BY state) >= 10 AS three FROM b), "
    "e AS (SELECT *, count(*) FILTER (NOT one AND NOT two AND NOT three) OVER () AS rest FROM d) "
    "SELECT CASE WHEN one OR two OR three THEN state END AS state, CASE WHEN one OR two THEN city END AS city, "
    "CASE WHEN one THEN zip END AS zip, orders, CAST(spend_brl AS DECIMAL(38,2)) AS spend_brl "
    "FROM e WHERE one OR two OR three OR rest >= 10")

"""Geolocation checks and distances.

Geolocation is the largest raw table and one zip holds a large share of its rows. Every
step here either aggregates it map-side first (counts, distinct (zip, city) pairs, first row
per zip) or joins against such a reduced form, so the hot zip never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.casts import cast_zip, cents
from commerce_marts.functions.text import fold_accents, upper_trimmed
from commerce_marts.plans import facts
from commerce_marts.plans.customers import geolocation_first_per_zip
from commerce_marts.plans.staging import TRIM_SQL, stage_sellers, staging_ctes
from commerce_marts.sources.tables import read_table

# Bounding box of the country's territory, bounds included.
LAT_MIN, LAT_MAX = -33.75, 5.30
LNG_MIN, LNG_MAX = -73.99, -34.79
EARTH_RADIUS_KM = 6371.0


def inside_box(lat: Column, lng: Column) -> Column:
    return lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def geolocation_coordinate_outliers(spark: SparkSession, base: str) -> DataFrame:
    geo = read_table(spark, base, "geolocation")
    outside = ~inside_box(F.col("geolocation_lat"), F.col("geolocation_lng"))
    return (geo.groupBy("geolocation_zip_code_prefix")
            .agg(F.count(F.when(outside, 1)).alias("outlier_rows"),
                 F.count(F.lit(1)).alias("total_rows"))
            .where(F.col("outlier_rows") > 0))


def seller_city_geo_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Sellers whose cleaned city or state does not occur among their zip's geolocation rows
    (sellers whose zip has no geolocation rows are left out).

    Geolocation repeats each (zip, city) spelling many times, so the distinct raw pairs are
    found first (map-side combined) and only those are cleaned, which is the same as cleaning
    every row and then de-duplicating."""
    sellers = stage_sellers(read_table(spark, base, "sellers"))
    raw = read_table(spark, base, "geolocation")
    zip_text = cast_zip(F.col("geolocation_zip_code_prefix")).alias("seller_zip_code_prefix")
    zips = raw.select("geolocation_zip_code_prefix").distinct().select(zip_text)
    cities = (raw.select("geolocation_zip_code_prefix", "geolocation_city").distinct()
              .select(zip_text, fold_accents(F.col("geolocation_city")).alias("seller_city"))
              .distinct().withColumn("city_found", F.lit(True)))
    states = (raw.select("geolocation_zip_code_prefix", "geolocation_state").distinct()
              .select(zip_text, upper_trimmed(F.col("geolocation_state")).alias("seller_state"))
              .distinct().withColumn("state_found", F.lit(True)))
    checked = (sellers.join(zips, "seller_zip_code_prefix", "left_semi")
               .join(cities, ["seller_zip_code_prefix", "seller_city"], "left")
               .join(states, ["seller_zip_code_prefix", "seller_state"], "left")
               .select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                       F.coalesce("city_found", F.lit(False)).alias("city_found"),
                       F.coalesce("state_found", F.lit(False)).alias("state_found")))
    return checked.where(~F.col("city_found") | ~F.col("state_found"))


def seller_customer_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance between seller and customer of every item whose order, customer, seller and
    both zip coordinates exist. Sellers and customers are placed first (each joined once to
    one coordinate per zip), so items join to them on their ids only. The item rows of the
    dominant seller meet a single seller row; adaptive execution broadcasts the placed
    sellers when they are small and splits skewed partitions otherwise."""
    coords = geolocation_first_per_zip(spark, base).select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("geolocation_lat").alias("_lat"), F.col("geolocation_lng").alias("_lng"))
    sellers = (read_table(spark, base, "sellers").select("seller_id", "seller_zip_code_prefix")
               .distinct())
    seller_at = (sellers.join(coords, F.col("seller_zip_code_prefix") == F.col("_zip"))
                 .select("seller_id", F.col("_lat").alias("s_lat"), F.col("_lng").alias("s_lng")))
    customer_at = (facts.customers(spark, base, "customer_zip_code_prefix")
                   .join(coords, F.col("customer_zip_code_prefix") == F.col("_zip"))
                   .select("customer_id", F.col("_lat").alias("c_lat"),
                           F.col("_lng").alias("c_lng")))
    orders = facts.orders(spark, base, "customer_id")
    items = facts.items(spark, base, "seller_id", "freight_value")
    placed = (items.join(orders, "order_id")
              .join(customer_at, "customer_id")
              .join(seller_at, "seller_id"))
    return placed.select(
        "order_id", "order_item_id", "seller_id", "customer_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
        .alias("distance_km"), "freight_value")


# Reference SQL (DuckDB) over the raw tables registered as views.
GEOLOCATION_COORDINATE_OUTLIERS_SQL = (
    "SELECT geolocation_zip_code_prefix, CAST(count(*) FILTER (WHERE NOT ("
    f"geolocation_lat BETWEEN {LAT_MIN} AND {LAT_MAX} AND geolocation_lng BETWEEN {LNG_MIN} AND "
    f"{LNG_MAX})) AS BIGINT) AS outlier_rows, CAST(count(*) AS BIGINT) AS total_rows "
    "FROM geolocation GROUP BY 1 HAVING outlier_rows > 0")

SELLER_CITY_GEO_MISMATCH_SQL = (
    staging_ctes("stg_sellers", "stg_geolocation")
    + ", checked AS (SELECT s.*, EXISTS (SELECT 1 FROM stg_geolocation g WHERE "
      "g.geolocation_zip_code_prefix = s.seller_zip_code_prefix AND g.city = s.seller_city) "
      "AS city_found, EXISTS (SELECT 1 FROM stg_geolocation g WHERE g.geolocation_zip_code_prefix "
      "= s.seller_zip_code_prefix AND g.state = s.seller_state) AS state_found FROM stg_sellers s "
      "WHERE EXISTS (SELECT 1 FROM stg_geolocation g WHERE g.geolocation_zip_code_prefix = "
      "s.seller_zip_code_prefix)) SELECT * FROM checked WHERE NOT city_found OR NOT state_found")


def state_shipping_flows(spark: SparkSession, base: str) -> DataFrame:
    """Orders, items and freight per (seller state, customer state) route, to see where goods
    travel and what shipping costs on each route.

    States are trimmed and upper-cased; items whose seller or customer record is missing are
    left out. The dominant route is reduced map-side like any other group."""
    sellers = stage_sellers(read_table(spark, base, "sellers")).select("seller_id", "seller_state")
    customers = facts.customers(spark, base, "customer_state").select(
        "customer_id", upper_trimmed(F.col("customer_state")).alias("customer_state"))
    items = (facts.items(spark, base, "seller_id", "freight_value")
             .join(facts.orders(spark, base, "customer_id"), "order_id")
             .join(customers, "customer_id").join(sellers, "seller_id"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (items.groupBy("seller_state", "customer_state")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
                 F.sum(F.coalesce(cents(F.col("freight_value")), zero)).cast("decimal(38,2)")
                 .alias("freight_brl"),
                 F.avg("freight_value").alias("avg_freight")))


STATE_SHIPPING_FLOWS_SQL = (
    staging_ctes("stg_sellers")
    + ", orders AS (SELECT DISTINCT order_id, customer_id FROM order_headers), "
      "items AS (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items), "
      "cust AS (SELECT DISTINCT customer_id, upper(" + TRIM_SQL.format("customer_state")
    + ") AS customer_state FROM customer_places) "
      "SELECT s.seller_state, c.customer_state, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders, "
      "CAST(count(*) AS BIGINT) AS items, CAST(sum(coalesce(ROUND(CAST(i.freight_value AS "
      "DECIMAL(38,9)), 2), 0)) AS DECIMAL(38,2)) AS freight_brl, avg(i.freight_value) AS avg_freight "
      "FROM items i JOIN orders o ON o.order_id = i.order_id JOIN cust c ON c.customer_id = o.customer_id "
      "JOIN stg_sellers s ON s.seller_id = i.seller_id GROUP BY 1, 2")


# Upper bounds (km) of the distance bands for shipping-cost studies; the last band is open.
DISTANCE_BANDS_KM = (100.0, 500.0, 1000.0, 2000.0)


def distance_band(km: Column) -> Column:
    """Band label of a distance: '0-100', '100-500', '500-1000', '1000-2000' or '2000+'."""
    expr = F.when(km.isNull(), F.lit(None).cast("string"))
    lower = 0.0
    for upper in DISTANCE_BANDS_KM:
        expr = expr.when(km < upper, F.lit(f"{lower:g}-{upper:g}"))
        lower = upper
    return expr.otherwise(F.lit(f"{lower:g}+"))


def freight_share_by_distance_band(spark: SparkSession, base: str) -> DataFrame:
    """Per seller-to-customer distance band: items, mean distance, mean freight, and freight as
    a share of item price (sum of freight over sum of price), to price shipping by distance.

    Built on the located items of ``seller_customer_distance``; items with a NULL price or
    freight are left out of the sums, not of the item count."""
    located = seller_customer_distance(spark, base)
    prices = facts.items(spark, base, "price").select("order_id", "order_item_id", "price")
    banded = (located.join(prices, ["order_id", "order_item_id"])
              .withColumn("distance_band", distance_band(F.col("distance_km"))))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return (banded.groupBy("distance_band")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.avg("distance_km").alias("avg_distance_km"),
                 F.avg("freight_value").alias("avg_freight"),
                 (F.sum(F.when(both, F.col("freight_value")))
                  / F.sum(F.when(both, F.col("price")))).alias("freight_share")))

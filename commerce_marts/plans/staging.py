"""Staging models: one cleaned, typed view per raw table.

Each ``stage_*`` function maps a raw DataFrame to its staging DataFrame and keeps every row,
repeats included: the models only project, cast and clean. The ``stg_*`` functions run a model
over the raw tables below a base path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.casts import (cast_double, cast_int, cast_money, cast_timestamp,
                                            cast_zip)
from commerce_marts.functions.keys import surrogate_key
from commerce_marts.functions.text import (fill_default, flatten_newlines, fold_accents,
                                           lower_trimmed, sentinel_to_null, trim_text,
                                           upper_trimmed)
from commerce_marts.plans.contracts import enforce_contract
from commerce_marts.sources.tables import read_table

_PII_TEXT = ("real_name", "email", "phone_number", "home_address", "original_city",
             "original_state")
_ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date")

_S, _L, _D, _TS, _M = (T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(),
                       T.DecimalType(38, 9))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared output contracts of the staging models (column order is not part of a contract).
CONTRACTS: dict[str, T.StructType] = {
    "stg_customer_pii": _schema(("customer_id", _S), *[(c, _S) for c in _PII_TEXT]),
    "stg_order": _schema(("order_id", _S), ("customer_id", _S), ("order_status", _S),
                         *[(c, _TS) for c in _ORDER_TIMES]),
    "stg_order_items": _schema(("order_item_sk", _S), ("order_id", _S), ("order_item_id", _L),
                               ("product_id", _S), ("seller_id", _S),
                               ("shipping_limit_date", _TS), ("price", _M),
                               ("freight_value", _M)),
    "stg_order_payments": _schema(("payment_sk", _S), ("order_id", _S),
                                  ("payment_sequential", _L), ("payment_type", _S),
                                  ("payment_installments", _L), ("payment_value", _M)),
    "stg_order_reviews": _schema(("review_id", _S), ("order_id", _S), ("review_score", _L),
                                 ("review_comment_title", _S), ("review_comment_message", _S),
                                 ("review_creation_date", _TS),
                                 ("review_answer_timestamp", _TS)),
    "stg_sellers": _schema(("seller_id", _S), ("seller_zip_code_prefix", _S),
                           ("seller_city", _S), ("seller_state", _S)),
    "stg_geolocation": _schema(("geolocation_zip_code_prefix", _S), ("latitude", _D),
                               ("longitude", _D), ("city", _S), ("state", _S)),
}

# Staged columns that pass a raw column through unchanged: (model, column) -> (table, column).
PASS_THROUGH: dict[tuple[str, str], tuple[str, str]] = {
    ("stg_customer_pii", "customer_id"): ("customer_pii", "customer_id"),
    ("stg_order", "order_id"): ("order_headers", "order_id"),
    ("stg_order", "customer_id"): ("order_headers", "customer_id"),
    ("stg_order", "order_status"): ("order_headers", "order_status"),
    ("stg_order_items", "order_id"): ("order_items", "order_id"),
    ("stg_order_payments", "order_id"): ("order_payments", "order_id"),
    ("stg_order_payments", "payment_type"): ("order_payments", "payment_type"),
    ("stg_order_reviews", "order_id"): ("order_reviews", "order_id"),
    ("stg_products", "product_id"): ("products", "product_id"),
    ("stg_sellers", "seller_id"): ("sellers", "seller_id"),
    ("stg_product_category_translation", "product_category_name"):
        ("category_translation", "product_category_name"),
    ("stg_exchange_rates", "source_currency"): ("exchange_rates", "source_currency"),
}

# Prefix of raw columns carried through a model next to its output (used by fused checks).
RAW_PREFIX = "__raw__"


def _select(raw: DataFrame, cols: list, carry: Sequence[str]) -> DataFrame:
    """Project the model's columns, optionally carrying raw columns under ``RAW_PREFIX``
    so raw and staged checks can share one scan."""
    return raw.select(*cols, *[F.col(c).alias(RAW_PREFIX + c) for c in carry])


def stage_customer_pii(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Trim every text field, lower-case emails; ``customer_id`` untouched."""
    cols = [F.col("customer_id")]
    for c in _PII_TEXT:
        expr = lower_trimmed(F.col(c)) if c == "email" else trim_text(F.col(c))
        cols.append(expr.alias(c))
    return _select(raw, cols, carry)


def stage_order(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Ids and status as given; the five order times as timestamps."""
    return _select(raw, ["order_id", "customer_id", "order_status",
                         *[cast_timestamp(F.col(c)).alias(c) for c in _ORDER_TIMES]], carry)


def stage_order_items(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Surrogate item key from (order_id, order_item_id); money as decimal(38,9)."""
    return _select(raw, [
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"),
        "order_id", F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "product_id", "seller_id",
        cast_timestamp(F.col("shipping_limit_date")).alias("shipping_limit_date"),
        cast_money(F.col("price")).alias("price"),
        cast_money(F.col("freight_value")).alias("freight_value"),
    ], carry)


def stage_order_payments(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Surrogate payment key from (order_id, payment_sequential); value as decimal(38,9)."""
    return _select(raw, [
        surrogate_key("order_id", "payment_sequential").alias("payment_sk"),
        "order_id", F.col("payment_sequential").cast("bigint").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("bigint").alias("payment_installments"),
        cast_money(F.col("payment_value")).alias("payment_value"),
    ], carry)


def stage_order_reviews(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Integer score; 'NaN' text to NULL; line feeds in the message (only) to spaces."""
    return _select(raw, [
        "review_id", "order_id",
        cast_int(F.col("review_score")).alias("review_score"),
        sentinel_to_null(F.col("review_comment_title")).alias("review_comment_title"),
        flatten_newlines(sentinel_to_null(F.col("review_comment_message")))
        .alias("review_comment_message"),
        cast_timestamp(F.col("review_creation_date")).alias("review_creation_date"),
        cast_timestamp(F.col("review_answer_timestamp")).alias("review_answer_timestamp"),
    ], carry)


def stage_products(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rename the misspelt 'lenght' columns, default a missing category to 'unknown'."""
    return _select(raw, [
        "product_id",
        fill_default(F.col("product_category_name")).alias("category_name"),
        cast_int(F.col("product_name_lenght")).alias("name_length"),
        cast_int(F.col("product_description_lenght")).alias("description_length"),
        cast_int(F.col("product_photos_qty")).alias("photos_quantity"),
        cast_double(F.col("product_weight_g")).alias("weight_g"),
        cast_double(F.col("product_length_cm")).alias("length_cm"),
        cast_double(F.col("product_height_cm")).alias("height_cm"),
        cast_double(F.col("product_width_cm")).alias("width_cm"),
    ], carry)


def stage_sellers(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Zip as unpadded text; city folded (trim, no accents, lower); state trimmed upper."""
    return _select(raw, [
        "seller_id",
        cast_zip(F.col("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        fold_accents(F.col("seller_city")).alias("seller_city"),
        upper_trimmed(F.col("seller_state")).alias("seller_state"),
    ], carry)


def stage_geolocation(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Zip as text, coordinates as doubles, city and state cleaned as for sellers.
    No de-duplication: a zip keeps all of its rows."""
    return _select(raw, [
        cast_zip(F.col("geolocation_zip_code_prefix")).alias("geolocation_zip_code_prefix"),
        cast_double(F.col("geolocation_lat")).alias("latitude"),
        cast_double(F.col("geolocation_lng")).alias("longitude"),
        fold_accents(F.col("geolocation_city")).alias("city"),
        upper_trimmed(F.col("geolocation_state")).alias("state"),
    ], carry)


def stage_product_category_translation(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return _select(raw, ["product_category_name",
                      F.col("product_category_name_english").alias("category_name_english")], carry)


def stage_exchange_rates(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed and reordered: date, exchange_rate, source_currency, target_currency."""
    return _select(raw, [F.col("date").cast("date").alias("date"),
                      cast_double(F.col("exchange_rate")).alias("exchange_rate"),
                      "source_currency", "target_currency"], carry)


# Staging model name -> (raw table, model function).
MODELS = {
    "stg_customer_pii": ("customer_pii", stage_customer_pii),
    "stg_order": ("order_headers", stage_order),
    "stg_order_items": ("order_items", stage_order_items),
    "stg_order_payments": ("order_payments", stage_order_payments),
    "stg_order_reviews": ("order_reviews", stage_order_reviews),
    "stg_products": ("products", stage_products),
    "stg_sellers": ("sellers", stage_sellers),
    "stg_geolocation": ("geolocation", stage_geolocation),
    "stg_product_category_translation": ("category_translation",
                                         stage_product_category_translation),
    "stg_exchange_rates": ("exchange_rates", stage_exchange_rates),
}


def staged(spark: SparkSession, base: str, model: str) -> DataFrame:
    """Build one staging model from the raw tables below ``base``. Raises ``ContractViolation``
    when the model has a contract and breaks it."""
    table, fn = MODELS[model]
    built = fn(read_table(spark, base, table))
    return enforce_contract(built, CONTRACTS[model], model) if model in CONTRACTS else built


def stg_customer_pii(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_customer_pii")


def stg_order(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_order")


def stg_order_items(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_order_items")


def stg_order_payments(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_order_reviews")


def stg_products(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_products")


def stg_sellers(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_sellers")


def stg_geolocation(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_geolocation")


def stg_product_category_translation(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_product_category_translation")


def stg_exchange_rates(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "stg_exchange_rates")


# Reference SQL (DuckDB) of each staging model over the raw tables registered as views.
_WS = " || ".join(f"chr({ord(c)})" for c in "\t\n\x0b\x0c\r \x85\xa0 ") + " || " + \
    " || ".join(f"chr({c})" for c in [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                      0x3000])
TRIM_SQL = "trim({}, " + _WS + ")"
_NULL_PART = "'_dbt_utils_surrogate_key_null_'"


def _utc(c: str) -> str:
    return f"timezone('UTC', {c}) AS {c}"


def _sk(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), {_NULL_PART})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _fold(c: str) -> str:
    return f"lower(strip_accents({TRIM_SQL.format(c)}))"


STAGING_SQL: dict[str, str] = {
    "stg_customer_pii": "SELECT customer_id, " + ", ".join(
        (f"lower({TRIM_SQL.format(c)}) AS {c}" if c == "email" else f"{TRIM_SQL.format(c)} AS {c}")
        for c in _PII_TEXT) + " FROM customer_pii",
    "stg_order": "SELECT order_id, customer_id, order_status, "
                 + ", ".join(_utc(c) for c in _ORDER_TIMES) + " FROM order_headers",
    "stg_order_items": f"SELECT {_sk('order_id', 'order_item_id')} AS order_item_sk, order_id, "
                       "order_item_id, product_id, seller_id, "
                       f"{_utc('shipping_limit_date')}, CAST(price AS DECIMAL(38,9)) AS price, "
                       "CAST(freight_value AS DECIMAL(38,9)) AS freight_value FROM order_items",
    "stg_order_payments": f"SELECT {_sk('order_id', 'payment_sequential')} AS payment_sk, "
                          "order_id, payment_sequential, payment_type, payment_installments, "
                          "CAST(payment_value AS DECIMAL(38,9)) AS payment_value "
                          "FROM order_payments",
    "stg_order_reviews": "SELECT review_id, order_id, CAST(review_score AS BIGINT) AS review_score, "
                         "nullif(review_comment_title, 'NaN') AS review_comment_title, "
                         "replace(nullif(review_comment_message, 'NaN'), chr(10), ' ') "
                         "AS review_comment_message, "
                         f"{_utc('review_creation_date')}, {_utc('review_answer_timestamp')} "
                         "FROM order_reviews",
    "stg_products": "SELECT product_id, coalesce(product_category_name, 'unknown') AS category_name, "
                    "CAST(product_name_lenght AS BIGINT) AS name_length, "
                    "CAST(product_description_lenght AS BIGINT) AS description_length, "
                    "CAST(product_photos_qty AS BIGINT) AS photos_quantity, "
                    "CAST(product_weight_g AS DOUBLE) AS weight_g, "
                    "CAST(product_length_cm AS DOUBLE) AS length_cm, "
                    "CAST(product_height_cm AS DOUBLE) AS height_cm, "
                    "CAST(product_width_cm AS DOUBLE) AS width_cm FROM products",
    "stg_sellers": "SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix, "
                   f"{_fold('seller_city')} AS seller_city, upper({TRIM_SQL.format('seller_state')}) "
                   "AS seller_state FROM sellers",
    "stg_geolocation": "SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS "
                       "geolocation_zip_code_prefix, CAST(geolocation_lat AS DOUBLE) AS latitude, "
                       "CAST(geolocation_lng AS DOUBLE) AS longitude, "
                       f"{_fold('geolocation_city')} AS city, "
                       f"upper({TRIM_SQL.format('geolocation_state')}) AS state FROM geolocation",
    "stg_product_category_translation": "SELECT product_category_name, "
                                        "product_category_name_english AS category_name_english "
                                        "FROM category_translation",
    "stg_exchange_rates": "SELECT CAST(date AS DATE) AS date, CAST(exchange_rate AS DOUBLE) AS "
                          "exchange_rate, source_currency, target_currency FROM exchange_rates",
}


def staging_ctes(*models: str) -> str:
    """A WITH clause defining the given staging models by their reference SQL."""
    return "WITH " + ", ".join(f"{m} AS ({STAGING_SQL[m]})" for m in models)

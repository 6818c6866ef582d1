"""Staging models and the intermediate customer model as stored views.

A stored view holds SQL, not rows, so every session on the catalog can query it, and it shows
what the raw tables hold now. (Spark remembers the files of tables that a session has read; such
a session sees a later load after ``REFRESH TABLE`` on the raw table.) The SQL here says the same as the models in ``plans.staging`` and
``plans.customers``; tests compare both row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.keys import NULL_MARKER
from commerce_marts.functions.privacy import MASK
from commerce_marts.functions.text import WHITESPACE, decomposition_table
from commerce_marts.plans.loads import raw_layer
from commerce_marts.plans.staging import MODELS
from commerce_marts.sources.catalog import DEFAULT_PREFIX, database_name, ensure_database, point_table
from commerce_marts.sources.tables import table_path

STAGING_LAYER, INTERMEDIATE_LAYER = "staging", "intermediate"
CUSTOMER_VIEW = "int_customer_security"


def _literal(text: str) -> str:
    """A text as an SQL literal of ASCII characters."""
    return "'" + "".join(c if c.isascii() and c.isalnum() else f"\\u{ord(c):04x}" if ord(c) < 0x10000 else f"\\U{ord(c):08x}"
                         for c in text) + "'"


def _trim(column: str) -> str:
    return f"btrim({column}, {_literal(WHITESPACE)})"


def _plain(column: str) -> str:
    """Trimmed and without accents, but for Hangul syllables."""
    source, base = map(_literal, decomposition_table())
    return f"translate({_trim(column)}, {source}, {base})"


def _folded(plain: str) -> str:
    """Lower case, with Hangul syllables taken apart into their letters."""
    letter = lambda code: f"decode(unhex(lpad(hex({code}), 4, '0')), 'UTF-16BE')"
    place = "(ascii(c) - 44032)"
    parts = (f"concat({letter(f'4352 + {place} div 588')}, {letter(f'4449 + {place} % 588 div 28')}, "
             f"if({place} % 28 > 0, {letter(f'4519 + {place} % 28')}, ''))")
    first, last = _literal("가"), _literal("힣")
    letters = f"array_join(transform(split({plain}, ''), c -> if(c BETWEEN {first} AND {last}, {parts}, c)), '')"
    return f"lower(if({plain} RLIKE '[\\uac00-\\ud7a3]', {letters}, {plain}))"


def _key(*columns: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({c} AS STRING), '{NULL_MARKER}')" for c in columns) + "))"


def view_sql(prefix: str = DEFAULT_PREFIX) -> dict[str, str]:
    """The SELECT of every view by name, over the raw tables of ``prefix``."""
    raw = lambda name: f"`{database_name(raw_layer(name), prefix)}`.`{name}`"
    text = ", ".join(f"{_trim(c)} AS {c}" for c in ("phone_number", "home_address", "original_city", "original_state"))
    return {
        "stg_customer_pii": f"SELECT customer_id, {_trim('real_name')} AS real_name, lower({_trim('email')}) AS email, {text} "
                            f"FROM {raw('customer_pii')}",
        "stg_order": "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
                     "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date "
                     f"FROM {raw('order_headers')}",
        "stg_order_items": f"SELECT {_key('order_id', 'order_item_id')} AS order_item_sk, order_id, CAST(order_item_id AS BIGINT) "
                           "AS order_item_id, product_id, seller_id, shipping_limit_date, CAST(price AS DECIMAL(38,9)) AS price, "
                           f"CAST(freight_value AS DECIMAL(38,9)) AS freight_value FROM {raw('order_items')}",
        "stg_order_payments": f"SELECT {_key('order_id', 'payment_sequential')} AS payment_sk, order_id, "
                              "CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, CAST(payment_installments "
                              "AS BIGINT) AS payment_installments, CAST(payment_value AS DECIMAL(38,9)) AS payment_value "
                              f"FROM {raw('order_payments')}",
        "stg_order_reviews": "SELECT review_id, order_id, CAST(round(review_score) AS BIGINT) AS review_score, "
                             "nullif(review_comment_title, 'NaN') AS review_comment_title, "
                             "replace(nullif(review_comment_message, 'NaN'), '\\n', ' ') AS review_comment_message, "
                             f"review_creation_date, review_answer_timestamp FROM {raw('order_reviews')}",
        "stg_products": "SELECT product_id, coalesce(product_category_name, 'unknown') AS category_name, "
                        + ", ".join(f"CAST(round({c}) AS BIGINT) AS {name}" for c, name in (
                            ("product_name_lenght", "name_length"), ("product_description_lenght", "description_length"),
                            ("product_photos_qty", "photos_quantity"))) + ", "
                        + ", ".join(f"CAST(product_{c} AS DOUBLE) AS {c}" for c in ("weight_g", "length_cm", "height_cm", "width_cm"))
                        + f" FROM {raw('products')}",
        "stg_sellers": f"SELECT seller_id, CAST(seller_zip_code_prefix AS STRING) AS seller_zip_code_prefix, {_folded('plain')} "
                       f"AS seller_city, upper({_trim('seller_state')}) AS seller_state "
                       f"FROM (SELECT *, {_plain('seller_city')} AS plain FROM {raw('sellers')})",
        "stg_geolocation": "SELECT CAST(geolocation_zip_code_prefix AS STRING) AS geolocation_zip_code_prefix, "
                           "CAST(geolocation_lat AS DOUBLE) AS latitude, CAST(geolocation_lng AS DOUBLE) AS longitude, "
                           f"{_folded('plain')} AS city, upper({_trim('geolocation_state')}) AS state "
                           f"FROM (SELECT *, {_plain('geolocation_city')} AS plain FROM {raw('geolocation')})",
        "stg_product_category_translation": "SELECT product_category_name, product_category_name_english AS category_name_english "
                                            f"FROM {raw('category_translation')}",
        "stg_exchange_rates": "SELECT CAST(date AS DATE) AS date, CAST(exchange_rate AS DOUBLE) AS exchange_rate, source_currency, "
                              f"target_currency FROM {raw('exchange_rates')}",
        CUSTOMER_VIEW: "SELECT *, sha2(email, 256) AS email_hash, sha2(phone_number, 256) AS phone_number_hash, "
                       f"'{MASK}' AS real_name_masked, {_trim('''get(regexp_extract_all(home_address, ',([^\\\\n]*)', 1), 0)''')} "
                       f"AS home_address_generalized FROM `{database_name(STAGING_LAYER, prefix)}`.stg_customer_pii",
    }


def publish_model_views(spark: SparkSession, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Store the ten staging views and the customer view over the raw tables of ``prefix``, in place
    of earlier ones. One row per view with its columns and the rows read through it. The views of
    customer data show clear values, so access to them needs the same care as to the raw table."""
    parts = []
    for name, select in view_sql(prefix).items():
        layer = INTERMEDIATE_LAYER if name == CUSTOMER_VIEW else STAGING_LAYER
        view = f"`{ensure_database(spark, database_name(layer, prefix))}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select}")
        rows = spark.table(view)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("view_name"), F.lit(len(rows.columns)).cast("bigint").alias("column_count"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def register_raw_tables(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX) -> None:
    """Make the raw Parquet files below ``base`` the raw tables of ``prefix``, where they lie."""
    for name, _ in MODELS.values():
        point_table(spark, ensure_database(spark, database_name(raw_layer(name), prefix)), name, table_path(base, name))


def persistent_model_views(spark: SparkSession, base: str) -> DataFrame:
    """Publish the views over the raw tables below ``base``."""
    register_raw_tables(spark, base)
    return publish_model_views(spark)

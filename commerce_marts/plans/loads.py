"""Loading raw files into raw tables, and load statistics.

Every raw file becomes one raw table named after the file (without '.csv', dots as '_'). Files
with a declared schema load by position under it, the others take names from the header and
inferred types. A load replaces the table, so a rerun gives identical tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.operators.dedup import load_counts as table_load_counts
from commerce_marts.session import storage_path
from commerce_marts.sources.catalog import DEFAULT_PREFIX, publish_table, table_overwrite
from commerce_marts.sources.csv import csv_load_declared, csv_load_inferred
from commerce_marts.sources.tables import read_table

_STRING = T.StringType()

# Schemas declared for files loaded by position (all strings), and their required columns.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "customer_pii": T.StructType([T.StructField(c, _STRING) for c in (
        "customer_id", "real_name", "email", "phone_number", "home_address", "original_city",
        "original_state")]),
    "category_translation": T.StructType([T.StructField(c, _STRING) for c in (
        "product_category_name", "product_category_name_english")]),
}
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {"customer_pii": ("customer_id",)}

RAW_LAYER = "raw"
# Raw files holding clear personal data; their raw tables live in the restricted store.
PII_FILES = frozenset({"customer_pii"})
RESTRICTED_RAW_LAYER = "raw_restricted"


def raw_table_name(path: str) -> str:
    """File name without '.csv', dots turned to '_'."""
    name = os.path.basename(path.rstrip("/"))
    if name.lower().endswith(".csv"):
        name = name[:-4]
    return name.replace(".", "_")


def load_file(spark: SparkSession, name: str, path: str,
              schemas: Mapping[str, T.StructType] = DECLARED_SCHEMAS,
              required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    if name in schemas:
        return csv_load_declared(spark, path, schemas[name], required.get(name, ()))
    return csv_load_inferred(spark, path)


def raw_bulk_load(spark: SparkSession, files: Sequence[str],
                  schemas: Mapping[str, T.StructType] = DECLARED_SCHEMAS,
                  required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
                  prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Load each file into its raw table in '<prefix>_raw', replacing old contents.

    Returns table_name and rows_loaded, counted on the table read back after the write. A
    NULL in a required column fails that file's load before its table is touched. Files load
    independently: the others are loaded before the failures are raised together. Files with
    clear personal data load into '<prefix>_raw_restricted', stored under the restricted
    root and tagged 'pii' and 'sensitive' like the CRM mart.
    """
    outcomes = load_files(spark, files, schemas, required, prefix)
    failures = [o.error for o in outcomes if o.error]
    if len(failures) == 1:
        raise failures[0]
    if failures:
        raise ExceptionGroup("several files were refused", failures)
    return reduce(DataFrame.unionByName, [
        spark.table(o.table).agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
        .select(F.lit(o.name).alias("table_name"), "rows_loaded") for o in outcomes])


class LoadOutcome(NamedTuple):
    """What became of one file: its raw table, or the reason why it was refused."""

    name: str
    table: str | None = None
    error: Exception | None = None


def load_files(spark: SparkSession, files: Sequence[str], schemas: Mapping[str, T.StructType] = DECLARED_SCHEMAS,
               required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS, prefix: str = DEFAULT_PREFIX,
               at_once: int = 4) -> list[LoadOutcome]:
    """Load each file into its raw table, several at a time. A refused file leaves its old table as
    it was and stops no other load."""

    def load(path: str) -> LoadOutcome:
        name = raw_table_name(path)
        try:
            return LoadOutcome(name, _load_table(spark, name, path, schemas, required, prefix))
        except Exception as error:  # any reason to refuse a file must leave the others alone
            return LoadOutcome(name, error=error)

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(load, files))


def raw_layer(name: str) -> str:
    """Layer of a raw table: clear personal data is kept apart."""
    return RESTRICTED_RAW_LAYER if name in PII_FILES else RAW_LAYER


def _load_table(spark: SparkSession, name: str, path: str, schemas: Mapping[str, T.StructType],
                required: Mapping[str, Sequence[str]], prefix: str) -> str:
    df = load_file(spark, name, path, schemas, required)
    if name not in PII_FILES:
        return table_overwrite(df, name, layer=RAW_LAYER, prefix=prefix)
    root = storage_path(spark, "restricted", f"{prefix}_{RESTRICTED_RAW_LAYER}.db")
    return publish_table(df, name, layer=RESTRICTED_RAW_LAYER, tags=("raw", "pii", "sensitive"),
                         prefix=prefix, location_root=root)


# Key of each raw table, as the load scripts report distinct keys.
LOAD_KEYS = (
    ("customer_places", ("customer_id",)),
    ("geolocation", ("geolocation_zip_code_prefix",)),
    ("exchange_rates", ("date",)),
    ("customer_pii", ("customer_id",)),
    ("order_headers", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
)


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct non-NULL keys per raw table."""
    parts = [table_load_counts(read_table(spark, base, t), t, keys) for t, keys in LOAD_KEYS]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over the raw tables registered as views.
LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t} WHERE "
    + " AND ".join(f"{k} IS NOT NULL" for k in keys)
    + f")) AS BIGINT) AS distinct_keys FROM {t}"
    for t, keys in LOAD_KEYS)

"""Readers for raw tables stored as Parquet, one ``<name>.parquet`` per table below a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw input tables of the marketplace, by logical name.
RAW_TABLES = (
    "customer_pii", "customer_places", "geolocation", "order_headers", "order_items",
    "order_payments", "order_reviews", "products", "sellers", "category_translation",
    "exchange_rates", "rate_responses",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table by logical name; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base, name))


def read_ordered(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its read order as explicit columns ``_file`` and ``_row``.

    Read order is files by name, rows in file order. Both come from the Parquet file
    metadata, so they are stable under any split or partition count.
    """
    df = read_table(spark, base, name)
    return df.select("*", df["_metadata.file_path"].alias("_file"),
                     df["_metadata.row_index"].alias("_row"))


def table_scan(spark: SparkSession, layer: str, name: str, base: str | None = None,
               prefix: str = "commerce") -> DataFrame:
    """Read a table by layer and logical name.

    ``raw`` reads the raw table below ``base``; ``staging`` builds the staging model from the
    raw tables below ``base``; any other layer reads the published table
    ``<prefix>_<layer>.<name>`` from the catalog.
    """
    if layer == "raw":
        return read_table(spark, base, name)
    if layer == "staging":
        from commerce_marts.plans.staging import staged
        return staged(spark, base, name)
    return spark.table(f"{prefix}_{layer}.{name}")

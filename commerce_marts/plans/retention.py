"""Keeping data no longer than needed: expired customers, and superseded copies of tables.

Rebuilding a mart writes a new copy and leaves the old one to readers that still use it. These
jobs delete such copies with their files. They delete only what their own process wrote; copies
that earlier runs left are reported, for the storage's owner to remove.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans import facts
from commerce_marts.plans.customers import dim_customers_anonymized, dim_customers_crm
from commerce_marts.plans.publish import ALL_MARTS, mart_table
from commerce_marts.sources.catalog import (CORE_LAYER, DEFAULT_PREFIX, RESTRICTED_LAYER, database_name,
                                            publish_restricted, publish_table, remove_superseded, table_exists)

KEEP_FROM = dt.datetime(2017, 11, 1, tzinfo=dt.timezone.utc)


def expired_customer_ids(spark: SparkSession, base: str, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """All customer_ids of persons who have ordered, but not since ``keep_from``.

    Orders of any status count. A person's ids expire together; ids without a person and those
    of persons without orders don't expire."""
    persons = facts.customers(spark, base, "customer_unique_id")
    last = (facts.orders(spark, base, "customer_id", "order_purchase_timestamp").join(persons, "customer_id")
            .groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("last")))
    limit = F.timestamp_seconds(F.lit(keep_from.timestamp()))
    return persons.join(last.where(F.col("last") < limit), "customer_unique_id").select("customer_id").distinct()


def purge_customers(spark: SparkSession, expired: DataFrame, prefix: str = DEFAULT_PREFIX) -> dict[str, list[str]]:
    """Rewrite both customer marts without the customers in ``expired`` (customer_id), then delete
    every older copy. Returns, per mart, folders of older copies that other processes wrote and
    that still hold the removed rows; a warning names them too."""
    left: dict[str, list[str]] = {}
    for name, restricted in (("dim_customers_crm", True), ("dim_customers_anonymized", False)):
        layer = RESTRICTED_LAYER if restricted else CORE_LAYER
        table = f"{database_name(layer, prefix)}.{name}"
        remaining = spark.table(table).join(expired, "customer_id", "left_anti").select(spark.table(table).columns)
        if restricted:
            publish_restricted(remaining, name, prefix=prefix)
        else:
            publish_table(remaining, name, prefix=prefix)
        _, folders = remove_superseded(spark, table, keep=1)
        if older := folders[1:]:
            left[name] = older
            warnings.warn(f"{name}: older copies written by other processes remain: {', '.join(older)}", stacklevel=2)
    return left


def expired_pii_purge(spark: SparkSession, base: str, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """Build both customer marts and erase the persons who stopped buying before ``keep_from`` from
    them, so that contact data isn't kept longer than needed. Returns the CRM mart afterwards."""
    dim_customers_anonymized(spark, base)
    dim_customers_crm(spark, base)
    purge_customers(spark, expired_customer_ids(spark, base, keep_from))
    return spark.table(f"{database_name(RESTRICTED_LAYER)}.dim_customers_crm")


def clean_up_copies(spark: SparkSession, history: VersionedTable, keep: int = 2, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep the newest ``keep`` copies of every published mart and of the rate history and delete the
    others with their files. One row per table: what was deleted, what is left, and the rows of the
    newest copy, read afterwards."""
    rows = []
    for mart in ALL_MARTS:
        table = mart_table(mart, prefix)
        if table_exists(spark, table):
            deleted, left = remove_superseded(spark, table, keep)
            rows.append((mart.name, deleted, len(left), spark.table(table).count()))
    deleted, kept = history.remove_superseded(keep)
    newest = history.read()
    rows.append(("rate_history", deleted, kept, newest.count() if newest else 0))
    return spark.createDataFrame(rows, "table_name string, copies_deleted long, copies_kept long, rows long")

"""Publishing marts: the pass-through core marts, and the gated daily build.

The daily build stages the raw tables, runs the 69 declared tests once, and publishes each
mart only if every test declared on its raw table or staging model passed. A blocked mart
keeps its previous contents; the others are rebuilt in full. Only the per-test failure
counts (69 rows) reach the driver.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.plans.contracts import ContractViolation, enforce_contract
from commerce_marts.plans.customers import anonymized_customers, crm_customers, customer_security
from commerce_marts.plans.quality import TESTS, BuildFrames, run_tests
from commerce_marts.plans.staging import CONTRACTS, MODELS
from commerce_marts.sources.catalog import (CORE_LAYER, DEFAULT_PREFIX, RESTRICTED_LAYER,
                                            database_name, publish_restricted, publish_table,
                                            publish_view, table_exists)


@dataclass(frozen=True)
class Mart:
    name: str
    model: str          # staging model it is built from
    restricted: bool = False


# The nine pass-through core marts, each storing one staging model.
CORE_MARTS = (
    Mart("dim_order", "stg_order"),
    Mart("dim_order_items", "stg_order_items"),
    Mart("dim_order_payments", "stg_order_payments"),
    Mart("dim_order_reviews", "stg_order_reviews"),
    Mart("dim_products", "stg_products"),
    Mart("dim_sellers", "stg_sellers"),
    Mart("dim_geolocation", "stg_geolocation"),
    Mart("dim_product_category_translation", "stg_product_category_translation"),
    Mart("dim_exchange_rates", "stg_exchange_rates"),
)
CUSTOMER_MARTS = (
    Mart("dim_customers_anonymized", "stg_customer_pii"),
    Mart("dim_customers_crm", "stg_customer_pii", restricted=True),
)
ALL_MARTS = CORE_MARTS + CUSTOMER_MARTS


def _mart_frame(frames: BuildFrames, mart: Mart) -> DataFrame:
    if mart.name == "dim_customers_anonymized":
        return anonymized_customers(customer_security(frames.model(mart.model)))
    if mart.name == "dim_customers_crm":
        return crm_customers(customer_security(frames.model(mart.model)))
    return frames.model(mart.model)


def _publish(frames: BuildFrames, mart: Mart, prefix: str) -> str:
    """Write one mart; a model that breaks its contract is refused before anything is written."""
    if mart.model in CONTRACTS:
        enforce_contract(frames.model(mart.model), CONTRACTS[mart.model], mart.model)
    df = _mart_frame(frames, mart)
    if mart.restricted:
        return publish_restricted(df, mart.name, prefix=prefix)
    return publish_table(df, mart.name, layer=CORE_LAYER, tags=("analytics",), prefix=prefix)


def mart_table(mart: Mart, prefix: str) -> str:
    layer = RESTRICTED_LAYER if mart.restricted else CORE_LAYER
    return f"{database_name(layer, prefix)}.{mart.name}"


# Marts written at the same time: each write is its own Spark job, so independent marts can
# share the cluster instead of waiting for one another's last tasks.
CONCURRENT_WRITES = 4


def publish_marts(frames: BuildFrames, marts: tuple[Mart, ...] | list[Mart],
                  prefix: str) -> dict[str, str]:
    """Publish several marts as concurrent Spark jobs; mart name -> qualified table."""
    if not marts:
        return {}
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_WRITES, len(marts))) as pool:
        futures = {m.name: pool.submit(_publish, frames, m, prefix) for m in marts}
        return {name: f.result() for name, f in futures.items()}


def publish_core_marts(frames: BuildFrames, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rebuild the nine core marts from their staging models; rows per mart after the write."""
    spark = frames.spark
    tables = publish_marts(frames, CORE_MARTS, prefix)
    rows = []
    for mart in CORE_MARTS:
        rows.append(spark.table(tables[mart.name]).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(mart.name).alias("mart_name"), F.col("rows").cast("bigint")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def core_marts_publish(spark: SparkSession, base: str) -> DataFrame:
    return publish_core_marts(BuildFrames(spark, base))


def _columns(frames: BuildFrames, name: str) -> list[str]:
    """Columns of a raw table or model; none if the model can't be built from its raw table."""
    try:
        return frames.frame(name).columns
    except AnalysisException:
        return []


def validated_publish(frames: BuildFrames, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Stage, test, then publish each mart whose inputs passed. The staging models are exposed
    as session views under their names. One status row per mart.

    A raw table that lacks a column blocks only the marts that need it: tests on missing columns
    count as failed."""
    spark = frames.spark
    present = {name: _columns(frames, name) for name in {*MODELS, *(t.raw_table for t in TESTS)}}
    for model in MODELS:
        if present[model]:
            publish_view(frames.model(model), model)
    possible = [t for t in TESTS if t.column_name in present[t.table_name]
                and (not t.parent or t.parent[1] in present[t.parent[0]])]
    failed = Counter(t.table_name for t in TESTS if t not in possible)
    failed.update(r["table_name"] for r in run_tests(frames, possible).collect() if not r["passed"])
    contract_broken = {model for model in MODELS if not present[model]}
    for model, contract in CONTRACTS.items():
        try:
            enforce_contract(frames.model(model), contract, model)
        except (ContractViolation, AnalysisException):
            contract_broken.add(model)

    decisions = []
    for mart in ALL_MARTS:
        raw_table = MODELS[mart.model][0]
        n_failed = failed[raw_table] + failed[mart.model]
        decisions.append((mart, n_failed, n_failed > 0 or mart.model in contract_broken))
    published = publish_marts(frames, [m for m, _, blocked in decisions if not blocked], prefix)
    status_rows = []
    for mart, n_failed, blocked in decisions:
        qualified = published.get(mart.name, mart_table(mart, prefix))
        status_rows.append((mart.name, mart.restricted, "blocked" if blocked else "published",
                            n_failed, qualified if table_exists(spark, qualified) else None))

    parts = []
    for name, restricted, status, n_failed, table in status_rows:
        counted = (spark.table(table).agg(F.count(F.lit(1)).alias("rows")) if table
                   else spark.range(1).select(F.lit(0).alias("rows")))
        parts.append(counted.select(F.lit(name).alias("mart_name"),
                                    F.lit(restricted).alias("restricted"),
                                    F.lit(status).alias("status"),
                                    F.lit(n_failed).cast("bigint").alias("failed_tests"),
                                    F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validated_mart_build(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """The gated daily build over the raw tables below ``base``.

    With ``prefix`` (``DEFAULT_PREFIX`` for the core database that analysts read) the marts go to
    that prefix's databases. Without it they go to databases named after the input folder, so
    trial builds over different inputs never share marts."""
    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return validated_publish(BuildFrames(spark, base), prefix=prefix or f"daily_{tag}")

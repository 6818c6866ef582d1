"""Building all marts although some input rows are bad.

Instead of holding back a mart whose inputs fail a declared test, the build sets the failing rows
aside, together with the names of the tests that they fail, and publishes the others. A row whose
parent is set aside has no parent any more, so it is set aside too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.plans.publish import ALL_MARTS, mart_table, publish_marts
from commerce_marts.plans.quality import MODEL_OF_TABLE, ORDER_STATUSES, PAYMENT_TYPES, STATE_CODES, TESTS, BuildFrames, DataTest
from commerce_marts.plans.staging import MODELS, PASS_THROUGH, RAW_PREFIX
from commerce_marts.session import stored
from commerce_marts.sources.catalog import DEFAULT_PREFIX, publish_restricted, publish_table

QUARANTINE_LAYER = "quarantine"
# Tables of clear personal data: they are written nowhere but to the restricted database.
RESTRICTED_TABLES = {MODELS[m.model][0] for m in ALL_MARTS if m.restricted}


def _tested_column(test: DataTest) -> str:
    """The column that a test looks at, in a model that carries its raw columns. A staged column
    that passes a raw one through is looked at in the raw one, so both tests share their work."""
    if not test.staged:
        return RAW_PREFIX + test.column_name
    source = PASS_THROUGH.get((test.table_name, test.column_name))
    return RAW_PREFIX + source[1] if source else test.column_name


def mark_failures(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of a raw table with ``failed_tests``, the names of all declared tests that each fails.

    Exact repeats are dropped first where a test asks for unique values. ``parents`` holds the
    accepted rows of the tables that relationship tests refer to. Repeated values and parent keys
    are reduced to one row each before they are joined, so a frequent value costs one row there.
    """
    tests = [t for t in TESTS if t.raw_table == table]
    columns = raw.columns
    if any(t.check_name == "unique" for t in tests):
        raw = raw.dropDuplicates()
    rows = MODELS[MODEL_OF_TABLE[table]][1](raw, carry=columns)
    for column in sorted({_tested_column(t) for t in tests if t.check_name == "unique"}):
        repeated = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__value")).count()
                    .where("count > 1").select("__value", F.lit(True).alias(f"__repeated_{column}")))
        rows = rows.join(repeated, F.col(column) == F.col("__value"), "left").drop("__value")
    for k, test in enumerate(tests):
        if test.check_name == "relationships":
            keys = (parents[test.parent[0]].select(F.col(test.parent[1]).alias("__key")).where("__key is not null").distinct()
                    .withColumn(f"__parent_{k}", F.lit(True)))
            rows = rows.join(keys, F.col(_tested_column(test)) == F.col("__key"), "left").drop("__key")
    failed = []
    for k, test in enumerate(tests):
        value = F.col(_tested_column(test))
        broken = {"not_null": lambda: value.isNull(),
                  "accepted_values": lambda: value.isNotNull() & ~value.isin(list(test.accepted)),
                  "unique": lambda: F.col(f"__repeated_{_tested_column(test)}"),
                  "relationships": lambda: value.isNotNull() & F.col(f"__parent_{k}").isNull()}[test.check_name]()
        failed.append(F.when(broken, F.lit(test.key)))
    return rows.select(*(F.col(RAW_PREFIX + c).alias(c) for c in columns), F.array_compact(F.array(*failed)).alias("failed_tests"))


def separate_rows(frames: BuildFrames) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Accepted rows, and quarantined rows with ``failed_tests``, of every raw table with a mart."""
    accepted: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}

    def separate(table: str) -> None:
        if table in accepted:
            return
        for test in TESTS:
            if test.raw_table == table and test.parent:
                separate(test.parent[0])
        marked = mark_failures(frames.raw(table), table, accepted)
        if table not in RESTRICTED_TABLES:
            marked = stored(marked)
        accepted[table] = marked.where(F.size("failed_tests") == 0).drop("failed_tests")
        quarantined[table] = marked.where(F.size("failed_tests") > 0)

    for mart in ALL_MARTS:
        separate(MODELS[mart.model][0])
    return accepted, quarantined


def publish_accepted(frames: BuildFrames, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Publish every mart from its accepted rows, and the others as ``quarantine_<raw table>``.

    Quarantined customer data stays in the restricted database. All tables are replaced, so a rerun
    gives the same ones. One row per mart tells what became of the rows of its raw table."""
    spark = frames.spark
    accepted, quarantined = separate_rows(frames)
    publish_marts(BuildFrames(spark, raw=accepted), ALL_MARTS, prefix)
    aside = {table: publish_restricted(rows, f"quarantine_{table}", prefix) if table in RESTRICTED_TABLES
             else publish_table(rows, f"quarantine_{table}", QUARANTINE_LAYER, (QUARANTINE_LAYER,), prefix)
             for table, rows in quarantined.items()}
    counts = []
    for mart in ALL_MARTS:
        table = MODELS[mart.model][0]
        for kind, rows in (("read", frames.raw(table)), ("quarantined", spark.table(aside[table])),
                           ("published", spark.table(mart_table(mart, prefix)))):
            counts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(mart.name).alias("mart_name"), F.lit(kind).alias("kind"), "n"))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return reduce(DataFrame.unionByName, counts).groupBy("mart_name").agg(
        of("read").alias("rows_read"), (of("read") - of("quarantined") - of("published")).alias("repeats_dropped"),
        of("quarantined").alias("rows_quarantined"), of("published").alias("rows_published"))


def quarantined_mart_build(spark: SparkSession, base: str) -> DataFrame:
    """Build all marts from the raw tables below ``base``, with failing rows set aside."""
    return publish_accepted(BuildFrames(spark, base))


def _table_sql(table: str, fails: str, repeats: bool = True) -> str:
    """Rows of a table without repeats, if they are dropped, and whether each fails a test."""
    return f"{table}_rows AS (SELECT *, coalesce({fails}, false) AS bad FROM (SELECT {'DISTINCT ' if repeats else ''}* FROM {table}))"


def _missing(*columns: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def _repeated(*columns: str) -> str:
    return f"count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"


# Every published table with its raw table.
_SQL_MARTS = [("dim_order", "order_headers"), ("dim_order_items", "order_items"), ("dim_order_payments", "order_payments"),
              ("dim_order_reviews", "order_reviews"), ("dim_products", "products"), ("dim_sellers", "sellers"),
              ("dim_geolocation", "geolocation"), ("dim_product_category_translation", "category_translation"),
              ("dim_exchange_rates", "exchange_rates"), ("dim_customers_anonymized", "customer_pii"), ("dim_customers_crm", "customer_pii")]

QUARANTINED_MART_BUILD_SQL = "WITH " + ", ".join([
    _table_sql("order_headers", _missing("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date")
               + f" OR {_repeated('order_id')} OR order_status NOT IN {ORDER_STATUSES}"),
    _table_sql("sellers", _missing("seller_id", "seller_zip_code_prefix", "seller_state")
               + f" OR {_repeated('seller_id')} OR seller_state NOT IN {STATE_CODES}"),
    _table_sql("order_items", _missing("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
               + f" OR {_repeated('order_id', 'order_item_id')} OR seller_id NOT IN (SELECT seller_id FROM sellers_rows WHERE NOT bad)"),
    _table_sql("order_payments", _missing("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
               + f" OR {_repeated('order_id', 'payment_sequential')} OR payment_type NOT IN {PAYMENT_TYPES}"
               " OR order_id NOT IN (SELECT order_id FROM order_headers_rows WHERE NOT bad)"),
    _table_sql("order_reviews", _missing("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")
               + " OR review_score NOT BETWEEN 1 AND 5 OR order_id NOT IN (SELECT order_id FROM order_headers_rows WHERE NOT bad)", False),
    _table_sql("products", _missing("product_id") + f" OR {_repeated('product_id')}"),
    _table_sql("geolocation", _missing("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"), False),
    _table_sql("category_translation", _missing("product_category_name", "product_category_name_english")
               + f" OR {_repeated('product_category_name')}"),
    _table_sql("exchange_rates", _missing("date", "exchange_rate")
               + f" OR {_repeated('date')} OR source_currency != 'BRL' OR target_currency != 'USD'"),
    _table_sql("customer_pii", _missing("customer_id") + f" OR {_repeated('customer_id')}"),
]) + " " + " UNION ALL ".join(
    f"SELECT '{mart}' AS mart_name, (SELECT count(*) FROM {table}) AS rows_read, (SELECT count(*) FROM {table}) - count(*) AS repeats_dropped, "
    f"count(*) FILTER (bad) AS rows_quarantined, count(*) FILTER (NOT bad) AS rows_published FROM {table}_rows"
    for mart, table in _SQL_MARTS)

"""Declared data tests on raw tables and staging models, and reports built from them.

The 69 tests (45 on raw tables, 24 on staging models) are data, in ``TESTS``. The report runs
them with few passes over the data:

* the not-null, unique and accepted-values tests of a raw table and of its staging model
  share one scan of a frame that carries the raw columns through the model; each row turns
  into ``(test, value)`` pairs, grouped once for all tests (map-side combined, so a hot value
  is reduced before the shuffle);
* relationship tests count child keys per value and join them to the parent keys once, for
  all tests together.

Failure units: not_null counts NULL rows; unique counts distinct non-NULL values seen more
than once; accepted_values counts distinct non-NULL values outside the list (exact match);
relationships counts child rows whose non-NULL key has no equal parent key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.plans.contracts import check_contract
from commerce_marts.plans.staging import CONTRACTS, MODELS, PASS_THROUGH, RAW_PREFIX, staging_ctes
from commerce_marts.sources.tables import read_table

# Accepted values of the declared tests.
ORDER_STATUSES = ("approved", "canceled", "created", "delivered", "invoiced", "processing",
                  "shipped", "unavailable")
PAYMENT_TYPES = ("credit_card", "voucher", "not_defined", "boleto", "debit_card")
REVIEW_SCORES = (1, 2, 3, 4, 5)
STATE_CODES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT",
               "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP",
               "TO")


@dataclass(frozen=True)
class DataTest:
    table_name: str         # raw table or staging model
    column_name: str
    check_name: str         # not_null, unique, accepted_values, relationships
    accepted: tuple = ()    # accepted_values list
    parent: tuple = ()      # relationships: (parent table, parent column)

    @property
    def key(self) -> str:
        return f"{self.table_name}.{self.column_name}.{self.check_name}"

    @property
    def raw_table(self) -> str:
        return MODELS[self.table_name][0] if self.table_name in MODELS else self.table_name

    @property
    def staged(self) -> bool:
        return self.table_name in MODELS


def _nn(table: str, *cols: str) -> list[DataTest]:
    return [DataTest(table, c, "not_null") for c in cols]


# The declared tests: 45 on raw tables, then 24 on staging models.
SOURCE_TESTS: list[DataTest] = [
    *_nn("customer_pii", "customer_id"),
    DataTest("customer_pii", "customer_id", "unique"),
    *_nn("geolocation", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    *_nn("order_items", "order_id", "order_item_id", "product_id", "seller_id",
         "shipping_limit_date"),
    DataTest("order_items", "seller_id", "relationships", parent=("sellers", "seller_id")),
    *_nn("order_payments", "order_id", "payment_sequential", "payment_type",
         "payment_installments", "payment_value"),
    DataTest("order_payments", "order_id", "relationships",
             parent=("order_headers", "order_id")),
    *_nn("order_reviews", "review_id", "order_id", "review_score", "review_creation_date",
         "review_answer_timestamp"),
    DataTest("order_reviews", "order_id", "relationships", parent=("order_headers", "order_id")),
    *_nn("order_headers", "order_id", "customer_id", "order_status",
         "order_purchase_timestamp", "order_estimated_delivery_date"),
    DataTest("order_headers", "order_id", "unique"),
    DataTest("order_headers", "order_status", "accepted_values", accepted=ORDER_STATUSES),
    *_nn("products", "product_id"),
    DataTest("products", "product_id", "unique"),
    *_nn("sellers", "seller_id", "seller_zip_code_prefix", "seller_state"),
    DataTest("sellers", "seller_id", "unique"),
    DataTest("sellers", "seller_state", "accepted_values", accepted=STATE_CODES),
    *_nn("category_translation", "product_category_name", "product_category_name_english"),
    DataTest("category_translation", "product_category_name", "unique"),
    *_nn("exchange_rates", "date", "exchange_rate"),
    DataTest("exchange_rates", "date", "unique"),
    DataTest("exchange_rates", "source_currency", "accepted_values", accepted=("BRL",)),
    DataTest("exchange_rates", "target_currency", "accepted_values", accepted=("USD",)),
]

STAGING_TESTS: list[DataTest] = [
    *_nn("stg_customer_pii", "customer_id"),
    DataTest("stg_customer_pii", "customer_id", "unique"),
    *_nn("stg_order", "order_id"),
    DataTest("stg_order", "order_id", "unique"),
    DataTest("stg_order", "order_status", "accepted_values", accepted=ORDER_STATUSES),
    *_nn("stg_order_items", "order_item_sk", "price", "freight_value"),
    DataTest("stg_order_items", "order_item_sk", "unique"),
    *_nn("stg_order_payments", "payment_sk", "payment_value"),
    DataTest("stg_order_payments", "payment_sk", "unique"),
    DataTest("stg_order_payments", "payment_type", "accepted_values", accepted=PAYMENT_TYPES),
    *_nn("stg_order_reviews", "review_score"),
    DataTest("stg_order_reviews", "review_score", "accepted_values", accepted=REVIEW_SCORES),
    *_nn("stg_products", "product_id"),
    DataTest("stg_products", "product_id", "unique"),
    *_nn("stg_sellers", "seller_id", "seller_zip_code_prefix"),
    DataTest("stg_sellers", "seller_id", "unique"),
    *_nn("stg_geolocation", "geolocation_zip_code_prefix"),
    *_nn("stg_product_category_translation", "product_category_name"),
    DataTest("stg_product_category_translation", "product_category_name", "unique"),
    *_nn("stg_exchange_rates", "date"),
]

TESTS: list[DataTest] = SOURCE_TESTS + STAGING_TESTS

# Raw table -> staging model built from it.
MODEL_OF_TABLE = {table: model for model, (table, _) in MODELS.items()}

# The nine declared foreign keys between staging models: (child, column, parent, column).
FOREIGN_KEYS = (
    ("stg_order_items", "order_id", "stg_order", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    ("stg_order_payments", "order_id", "stg_order", "order_id"),
    ("stg_order_reviews", "order_id", "stg_order", "order_id"),
    ("stg_order", "customer_id", "stg_customer_pii", "customer_id"),
    ("stg_sellers", "seller_zip_code_prefix", "stg_geolocation", "geolocation_zip_code_prefix"),
    ("stg_sellers", "seller_city", "stg_geolocation", "city"),
    ("stg_sellers", "seller_state", "stg_geolocation", "state"),
)

# The five declared primary keys of staging models.
PRIMARY_KEYS = (
    ("stg_customer_pii", "customer_id"),
    ("stg_order_items", "order_item_sk"),
    ("stg_order_payments", "payment_sk"),
    ("stg_order", "order_id"),
    ("stg_sellers", "seller_id"),
)


# ---------------------------------------------------------------------------------------------
# Single checks, each returning the offending rows or values (empty means pass).


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str] | str) -> DataFrame:
    """Non-NULL values seen more than once, with their row counts."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


# ---------------------------------------------------------------------------------------------
# Fused evaluation of the declared tests.


class BuildFrames:
    """Raw tables and staging models of one build, read lazily from a base path or given."""

    def __init__(self, spark: SparkSession, base: str | None = None,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._raw = dict(raw or {})

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.base, table)
        return self._raw[table]

    def model(self, name: str) -> DataFrame:
        table, fn = MODELS[name]
        return fn(self.raw(table))

    def frame(self, name: str) -> DataFrame:
        return self.model(name) if name in MODELS else self.raw(name)

    def fused(self, table: str) -> DataFrame:
        """The staging model of a raw table with the raw columns carried alongside."""
        raw = self.raw(table)
        model = MODEL_OF_TABLE[table]
        return MODELS[model][1](raw, carry=raw.columns)


def _column_in_fused(t: DataTest) -> Column:
    return F.col(t.column_name) if t.staged else F.col(RAW_PREFIX + t.column_name)


def _value_to_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _frame_of_table(frames: BuildFrames, table: str, tests: Sequence[DataTest]) -> DataFrame:
    """The raw table, or its staging model carrying the raw columns when a test needs it."""
    if any(t.staged for t in tests):
        return frames.fused(table)
    raw = frames.raw(table)
    return raw.select(*[F.col(c).alias(RAW_PREFIX + c) for c in raw.columns])


_VALUE_CHECKS = ("not_null", "unique", "accepted_values")


def _twins(tests: Sequence[DataTest]) -> dict[str, str]:
    """Staged test key -> raw test key, where the staged column passes the raw column through
    unchanged and the raw table carries the same check: both see the same values."""
    by_key = {(t.table_name, t.column_name, t.check_name, t.accepted): t.key for t in tests}
    twins = {}
    for t in tests:
        source = PASS_THROUGH.get((t.table_name, t.column_name))
        if source is not None and t.check_name in _VALUE_CHECKS:
            raw_key = by_key.get((*source, t.check_name, t.accepted))
            if raw_key is not None:
                twins[t.key] = raw_key
    return twins


def _null_counts(frame: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """(test_key, value '', rows) for the not-null tests that fail, from one aggregation."""
    counts = frame.agg(*[F.count_if(_column_in_fused(t).isNull()).alias(f"n{i}")
                         for i, t in enumerate(tests)])
    rows = [F.struct(F.lit(t.key).alias("test_key"), F.lit("").alias("value"), F.col(f"n{i}").alias("rows"))
            for i, t in enumerate(tests)]
    return counts.select(F.inline(F.array(*rows))).where(F.col("rows") > 0)


def _value_rows(frames: BuildFrames, tests: Sequence[DataTest]) -> DataFrame:
    """(test_key, value, rows) for the not-null, unique and accepted-values tests.

    Each raw table is scanned once for all of these tests, raw and staged. A table with only
    not-null tests is counted in one aggregation (value ''). In the others every row is
    exploded into one (test, value) pair per test that keeps it -- a not-null test keeps the
    row only when its column is NULL (value ''), a unique test keeps every non-NULL value, an
    accepted-values test keeps non-NULL rejected values -- and the pairs are grouped once,
    combining map-side so a frequent value is reduced before the shuffle. A staged test whose
    column passes the raw column through is not emitted again: it takes its raw twin's rows.
    """
    twins = _twins(tests)
    by_table: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.check_name in _VALUE_CHECKS and t.key not in twins:
            by_table.setdefault(t.raw_table, []).append(t)
    parts, counts = [], []
    for table, ts in by_table.items():
        frame = _frame_of_table(frames, table, ts)
        if all(t.check_name == "not_null" for t in ts):
            counts.append(_null_counts(frame, ts))
            continue
        pairs = []
        for t in ts:
            col = _column_in_fused(t)
            dtype = frame.schema[t.column_name if t.staged else RAW_PREFIX + t.column_name].dataType
            if t.check_name == "not_null":
                value = F.when(col.isNull(), F.lit(""))
            else:
                keep = col.isNotNull()
                if t.check_name == "accepted_values":
                    keep = keep & ~col.isin(list(t.accepted))
                value = F.when(keep, _value_to_text(col, dtype))
            pairs.append(F.struct(F.lit(t.key).alias("test_key"), value.alias("value")))
        exploded = frame.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
        parts.append(exploded.where(F.col("value").isNotNull()))
    if parts:
        counts.append(reduce(DataFrame.unionByName, parts).groupBy("test_key", "value")
                      .agg(F.count(F.lit(1)).alias("rows")))
    counted = reduce(DataFrame.unionByName, counts)
    if not twins:
        return counted
    shared: dict[str, list[str]] = {}
    for twin, raw_key in twins.items():
        shared.setdefault(raw_key, []).append(twin)
    copies = F.create_map(*[x for raw_key, keys in shared.items()
                            for x in (F.lit(raw_key), F.array(*[F.lit(k) for k in keys]))])
    keys = F.concat(F.array(F.col("test_key")),
                    F.coalesce(copies[F.col("test_key")], F.array().cast("array<string>")))
    return counted.select(F.explode(keys).alias("test_key"), "value", "rows")


def orphan_counts(children: DataFrame, parents: DataFrame) -> DataFrame:
    """(test_key, value, rows) for child values with no equal parent value, per test.

    ``children`` and ``parents`` hold (test_key, value) rows. Child values are counted per
    distinct value before the anti join (map-side combined), so a value held by a large share
    of the child rows travels as one row; parent values are de-duplicated the same way. All
    tests share one shuffle on (test_key, value).
    """
    child_counts = (children.where(F.col("value").isNotNull())
                    .groupBy("test_key", "value").agg(F.count(F.lit(1)).alias("rows")))
    parent_values = (parents.where(F.col("value").isNotNull()).distinct()
                     .withColumn("_has_parent", F.lit(True)))
    # An outer join plus a NULL filter rather than an anti join: the optimizer would push an
    # anti join below the per-value counts and the union, giving up the pre-aggregation.
    return (child_counts.join(parent_values, ["test_key", "value"], "left")
            .where(F.col("_has_parent").isNull()).drop("_has_parent"))


def _key_pairs(frame: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """(test_key, value) rows for several (test_key, column) pairs in one scan."""
    return (frame.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("test_key"), F.col(c).cast("string").alias("value"))
        for k, c in columns])).alias("p")).select("p.*"))


def _orphan_rows(frames: BuildFrames, tests: Sequence[DataTest]) -> DataFrame:
    """(test_key, value, rows) for every child key value without a parent."""
    rel = [t for t in tests if t.check_name == "relationships"]
    child_cols: dict[str, list[tuple[str, str]]] = {}
    parent_cols: dict[str, list[tuple[str, str]]] = {}
    for t in rel:
        child_cols.setdefault(t.table_name, []).append((t.key, t.column_name))
        parent_cols.setdefault(t.parent[0], []).append((t.key, t.parent[1]))
    children = reduce(DataFrame.unionByName, [_key_pairs(frames.frame(name), cols)
                                              for name, cols in child_cols.items()])
    parents = reduce(DataFrame.unionByName, [_key_pairs(frames.frame(name), cols)
                                             for name, cols in parent_cols.items()])
    return orphan_counts(children, parents)


def _spec(spark: SparkSession, tests: Sequence[DataTest]) -> DataFrame:
    rows = [(t.key, t.table_name, t.column_name, t.check_name, i) for i, t in enumerate(tests)]
    return spark.createDataFrame(rows, "test_key string, table_name string, column_name string, "
                                       "check_name string, ordinal int")


def run_tests(frames: BuildFrames, tests: Sequence[DataTest] = TESTS) -> DataFrame:
    """Failures per declared test: table_name, column_name, check_name, failures, passed."""
    spec = _spec(frames.spark, tests)
    checks = F.broadcast(spec.select("test_key", "check_name"))
    value_failures = (_value_rows(frames, tests).join(checks, "test_key")
                      .groupBy("test_key").agg(
                          F.sum(F.when(F.col("check_name") == "not_null", F.col("rows"))
                                .when((F.col("check_name") == "unique") & (F.col("rows") > 1), 1)
                                .when(F.col("check_name") == "accepted_values", 1)
                                .otherwise(0)).cast("bigint").alias("failures")))
    orphan_failures = (_orphan_rows(frames, tests).groupBy("test_key")
                       .agg(F.sum("rows").cast("bigint").alias("failures")))
    failures = value_failures.unionByName(orphan_failures)
    return (spec.join(failures, "test_key", "left")
            .select("table_name", "column_name", "check_name",
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                    "ordinal")
            .withColumn("passed", F.col("failures") == 0)
            .orderBy("ordinal").drop("ordinal"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return run_tests(BuildFrames(spark, base))


def not_null_failures(spark: SparkSession, base: str) -> DataFrame:
    tests = [t for t in TESTS if t.check_name == "not_null"]
    counts = (_value_rows(BuildFrames(spark, base), tests).groupBy("test_key")
              .agg(F.sum("rows").alias("failures")))
    return (_spec(spark, tests).join(counts, "test_key", "left")
            .select("table_name", "column_name",
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("null_rows")))


def duplicate_key_values(spark: SparkSession, base: str) -> DataFrame:
    tests = [t for t in TESTS if t.check_name == "unique"]
    values = _value_rows(BuildFrames(spark, base), tests).where(F.col("rows") > 1)
    return (values.join(F.broadcast(_spec(spark, tests)), "test_key")
            .select("table_name", "column_name", "value",
                    F.col("rows").cast("bigint").alias("occurrences")))


def unaccepted_values(spark: SparkSession, base: str) -> DataFrame:
    tests = [t for t in TESTS if t.check_name == "accepted_values"]
    values = _value_rows(BuildFrames(spark, base), tests)
    return (values.join(F.broadcast(_spec(spark, tests)), "test_key")
            .select("table_name", "column_name", "value", F.col("rows").cast("bigint")))


def orphan_child_keys(spark: SparkSession, base: str) -> DataFrame:
    tests = [t for t in TESTS if t.check_name == "relationships"]
    orphans = _orphan_rows(BuildFrames(spark, base), tests)
    return (orphans.join(F.broadcast(_spec(spark, tests)), "test_key")
            .select(F.col("table_name").alias("child_table"),
                    F.col("column_name").alias("child_column"), "value",
                    F.col("rows").cast("bigint")))


def check_primary_key(df: DataFrame, key: str, model_name: str = "") -> DataFrame:
    """One row: NULL key rows, duplicated key values and the rows holding them, passed.
    Both checks come from one aggregation by key (map-side combined)."""
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.agg(
            F.lit(model_name).alias("model_name"), F.lit(key).alias("key_column"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("null_rows"),
            F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1))
            .cast("bigint").alias("duplicate_values"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))),
                       F.lit(0)).cast("bigint").alias("duplicate_rows"))
            .withColumn("passed", (F.col("null_rows") == 0) & (F.col("duplicate_values") == 0)
                        & (F.col("duplicate_rows") == 0)))


def primary_key_report(spark: SparkSession, base: str) -> DataFrame:
    """NULLs and duplicates of the five staging primary keys; reported, never blocking."""
    frames = BuildFrames(spark, base)
    return reduce(DataFrame.unionByName, [check_primary_key(frames.model(m), k, m)
                                          for m, k in PRIMARY_KEYS])


def foreign_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Child rows without a parent for the nine staging foreign keys; never blocking."""
    return check_foreign_keys(BuildFrames(spark, base))


def check_foreign_keys(frames: "BuildFrames", keys=FOREIGN_KEYS) -> DataFrame:
    """Orphan rows per declared foreign key (child model, column, parent model, column).

    Each child and parent model is scanned once for all of its keys, and all checks share
    one pre-aggregated anti join."""
    spark = frames.spark
    child_cols: dict[str, list[tuple[str, str]]] = {}
    parent_cols: dict[str, list[tuple[str, str]]] = {}
    for i, (child, ccol, parent, pcol) in enumerate(keys):
        child_cols.setdefault(child, []).append((str(i), ccol))
        parent_cols.setdefault(parent, []).append((str(i), pcol))
    children = reduce(DataFrame.unionByName, [_key_pairs(frames.model(m), cols)
                                              for m, cols in child_cols.items()])
    parents = reduce(DataFrame.unionByName, [_key_pairs(frames.model(m), cols)
                                             for m, cols in parent_cols.items()])
    orphans = (orphan_counts(children, parents).groupBy("test_key")
               .agg(F.sum("rows").cast("bigint").alias("orphan_rows")))
    spec = spark.createDataFrame([(str(i), *fk) for i, fk in enumerate(keys)],
                                 "test_key string, child_model string, child_column string, "
                                 "parent_model string, parent_column string")
    return (spec.join(orphans, "test_key", "left")
            .select("child_model", "child_column", "parent_model", "parent_column",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))
            .withColumn("passed", F.col("orphan_rows") == 0))


CONTRACT_REPORT_SCHEMA = ("model_name string, column_name string, expected_type string, "
                          "actual_type string, status string")


def contract_rows(frames: BuildFrames) -> list[tuple]:
    rows = []
    for model, contract in CONTRACTS.items():
        rows.extend(check_contract(frames.model(model), contract, model))
    return rows


def schema_contract_report(spark: SparkSession, base: str) -> DataFrame:
    """Schema of each contract-enforced model against its contract, ignoring order."""
    return spark.createDataFrame(contract_rows(BuildFrames(spark, base)), CONTRACT_REPORT_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reports, over the raw tables registered as views, with the
# staging models defined as CTEs.


def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _test_failures_sql(t: DataTest) -> str:
    frame, col = t.table_name, t.column_name
    if t.check_name == "not_null":
        return f"SELECT count(*) FILTER (WHERE {col} IS NULL) FROM {frame}"
    if t.check_name == "unique":
        return (f"SELECT count(*) FROM (SELECT {col} FROM {frame} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)")
    if t.check_name == "accepted_values":
        values = ", ".join(_sql_literal(v) for v in t.accepted)
        return (f"SELECT count(DISTINCT {col}) FROM {frame} WHERE {col} IS NOT NULL "
                f"AND {col} NOT IN ({values})")
    parent, pcol = t.parent
    return (f"SELECT count(*) FROM {frame} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


_ALL_STAGING = staging_ctes(*MODELS)


def _report_sql(tests: Sequence[DataTest]) -> str:
    parts = [f"SELECT '{t.table_name}' AS table_name, '{t.column_name}' AS column_name, "
             f"'{t.check_name}' AS check_name, CAST(({_test_failures_sql(t)}) AS BIGINT) AS failures"
             for t in tests]
    return (_ALL_STAGING + ", report AS (" + " UNION ALL ".join(parts) + ") "
            "SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM report")


QUALITY_REPORT_SQL = _report_sql(TESTS)

NOT_NULL_FAILURES_SQL = _ALL_STAGING + " " + " UNION ALL ".join(
    f"SELECT '{t.table_name}' AS table_name, '{t.column_name}' AS column_name, "
    f"CAST(({_test_failures_sql(t)}) AS BIGINT) AS null_rows"
    for t in TESTS if t.check_name == "not_null")

DUPLICATE_KEY_VALUES_SQL = _ALL_STAGING + " " + " UNION ALL ".join(
    f"SELECT '{t.table_name}' AS table_name, '{t.column_name}' AS column_name, "
    f"CAST({t.column_name} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM {t.table_name} WHERE {t.column_name} IS NOT NULL GROUP BY {t.column_name} "
    f"HAVING count(*) > 1"
    for t in TESTS if t.check_name == "unique")

UNACCEPTED_VALUES_SQL = _ALL_STAGING + " " + " UNION ALL ".join(
    f"SELECT '{t.table_name}' AS table_name, '{t.column_name}' AS column_name, "
    f"CAST({t.column_name} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t.table_name} WHERE {t.column_name} IS NOT NULL AND {t.column_name} NOT IN "
    f"({', '.join(_sql_literal(v) for v in t.accepted)}) GROUP BY {t.column_name}"
    for t in TESTS if t.check_name == "accepted_values")

ORPHAN_CHILD_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t.table_name}' AS child_table, '{t.column_name}' AS child_column, "
    f"CAST(c.{t.column_name} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t.table_name} c WHERE c.{t.column_name} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {t.parent[0]} p WHERE p.{t.parent[1]} = c.{t.column_name}) "
    f"GROUP BY c.{t.column_name}"
    for t in TESTS if t.check_name == "relationships")

PRIMARY_KEY_REPORT_SQL = _ALL_STAGING + ", keyed AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS model_name, '{k}' AS key_column, "
    f"CAST((SELECT count(*) FROM {m} WHERE {k} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST((SELECT count(*) FROM (SELECT {k} FROM {m} WHERE {k} IS NOT NULL GROUP BY {k} "
    f"HAVING count(*) > 1)) AS BIGINT) AS duplicate_values, "
    f"CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {m} WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS duplicate_rows"
    for m, k in PRIMARY_KEYS) + ") SELECT *, null_rows = 0 AND duplicate_values = 0 AND " \
    "duplicate_rows = 0 AS passed FROM keyed"

FOREIGN_KEY_REPORT_SQL = _ALL_STAGING + ", fk AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS child_model, '{cc}' AS child_column, '{p}' AS parent_model, "
    f"'{pc}' AS parent_column, CAST((SELECT count(*) FROM {c} x WHERE x.{cc} IS NOT NULL AND "
    f"NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS BIGINT) AS orphan_rows"
    for c, cc, p, pc in FOREIGN_KEYS) + ") SELECT *, orphan_rows = 0 AS passed FROM fk"

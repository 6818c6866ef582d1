"""Exchange-rate history jobs: flattening saved answers, refreshes, backfills, audits.

The published history holds one BRL to USD rate per published day. Jobs merge batches of
saved service answers into it (new values win on equal dates), write every result as a new
history version, and export the sorted history as CSV for downstream loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.operators.asof import daily_series, days_between_literals
from commerce_marts.operators.dedup import dedup_keep_last
from commerce_marts.operators.history import (date_range_chunks, history_sort, history_upsert,
                                              lookback_window)
from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.session import job_output
from commerce_marts.sources.csv import csv_export
from commerce_marts.sources.rates_json import rates_json_flatten as flatten_answers
from commerce_marts.sources.tables import read_table

HISTORY_COLUMNS = ("date", "source_currency", "target_currency", "exchange_rate")
SOURCE_CURRENCY = "BRL"
TARGET_CURRENCY = "USD"

DEFAULT_REFRESH_DATE = dt.date(2019, 1, 15)
DEFAULT_LOOKBACK_DATE = dt.date(2018, 6, 15)
BACKFILL_START = dt.date(2016, 8, 1)
BACKFILL_END = dt.date(2018, 12, 31)
BACKFILL_RUN_DATE = dt.date(2019, 1, 1)
CHUNK_DAYS = 90


def published_history(rates: DataFrame) -> DataFrame:
    """The rate history as published: exact repeats collapsed, columns in history order."""
    return rates.select(*HISTORY_COLUMNS).distinct()


def latest_per_date(flat: DataFrame) -> DataFrame:
    """Per date, the answer row with the greatest (run_date, request_id); a NULL rate wins
    like any other value."""
    return dedup_keep_last(flat, ["date"], ["run_date", "request_id"],
                           ["exchange_rate", "run_date", "request_id"])


def as_history_rows(batch: DataFrame) -> DataFrame:
    return batch.select("date", F.lit(SOURCE_CURRENCY).alias("source_currency"),
                        F.lit(TARGET_CURRENCY).alias("target_currency"), "exchange_rate")


def refresh_batch(responses: DataFrame, run_date: dt.date, days: int = 7) -> DataFrame:
    """One run's usable answers for its look-back week; per date the highest request wins."""
    flat = flatten_answers(responses.where(F.col("run_date") == F.lit(run_date)))
    window = lookback_window(flat, run_date, days)
    return as_history_rows(dedup_keep_last(window, ["date"], ["request_id"], ["exchange_rate"]))


def backfill_batch(responses: DataFrame, run_date: dt.date, start: dt.date, end: dt.date,
                   days: int = CHUNK_DAYS) -> DataFrame:
    """Usable answers of the backfill run for exactly the expected chunks of [start, end];
    rate dates outside their chunk are ignored and the highest request wins per date."""
    spark = responses.sparkSession
    ranges = spark.range(1).select(F.lit(start).alias("range_start"),
                                   F.lit(end).alias("range_end"))
    chunks = date_range_chunks(ranges, days).select("chunk_start", "chunk_end")
    answers = (responses.where(F.col("run_date") == F.lit(run_date))
               .join(F.broadcast(chunks), (F.col("start_date") == F.col("chunk_start"))
                     & (F.col("end_date") == F.col("chunk_end")), "left_semi"))
    flat = flatten_answers(answers.select("request_id", "run_date", "source_currency",
                                          "target_currency", "status", "body", "start_date",
                                          "end_date"))
    flat = flat.join(answers.select("request_id", "start_date", "end_date").distinct(),
                     "request_id")
    inside = flat.where(F.col("date").between(F.col("start_date"), F.col("end_date")))
    return as_history_rows(dedup_keep_last(inside, ["date"], ["request_id"], ["exchange_rate"]))


def merge_into_history(store: VersionedTable, seed: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the published history as it is now, write the result as the next
    version and return that version. Reruns follow every change of the published history."""
    merged = history_upsert(published_history(seed).select(*HISTORY_COLUMNS), batch.select(*HISTORY_COLUMNS))
    version = store.write(history_sort(merged))
    return store.read(version)


def _export(history: DataFrame, path: str) -> None:
    csv_export(history_sort(history), path, single_file=True)


def rates_json_flatten(spark: SparkSession, base: str) -> DataFrame:
    return flatten_answers(read_table(spark, base, "rate_responses"))


def rate_latest_per_date(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_date(rates_json_flatten(spark, base)).select(
        "date", "exchange_rate", "run_date", "request_id")


def rate_batches_union(spark: SparkSession, base: str) -> DataFrame:
    """All runs' flattened batches stacked by column name; failed runs add nothing."""
    return rates_json_flatten(spark, base).select("run_date", "date", "source_currency",
                                                  "target_currency", "exchange_rate")


def rate_date_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Request chunks of at most 91 days for every asked range and every run's look-back."""
    responses = read_table(spark, base, "rate_responses")
    asked = responses.select(F.col("start_date").alias("range_start"),
                             F.col("end_date").alias("range_end"))
    weeks = responses.select(F.date_sub("run_date", 7).alias("range_start"),
                             F.col("run_date").alias("range_end"))
    ranges = asked.unionByName(weeks).distinct()
    return date_range_chunks(ranges, CHUNK_DAYS).select("range_start", "range_end",
                                                        "chunk_start", "chunk_end")


def rate_lookback_window(spark: SparkSession, base: str,
                         run_date: dt.date = DEFAULT_LOOKBACK_DATE,
                         start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    rates = read_table(spark, base, "exchange_rates").select(*HISTORY_COLUMNS)
    return lookback_window(rates, run_date, 7, start, end)


def rate_history_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the latest value per date of all saved answers into the published history."""
    store = VersionedTable(spark, root or job_output(spark, "rate_history_upsert", base))
    batch = as_history_rows(rate_latest_per_date(spark, base))
    return history_sort(merge_into_history(store, read_table(spark, base, "exchange_rates"),
                                           batch))


def rate_history_refresh(spark: SparkSession, base: str,
                         run_date: dt.date = DEFAULT_REFRESH_DATE,
                         root: str | None = None) -> DataFrame:
    """The daily refresh of one run date: merge its look-back answers, version, export."""
    root = root or job_output(spark, "rate_history_refresh", base)
    return refresh_history(VersionedTable(spark, f"{root}/history"), read_table(spark, base, "exchange_rates"),
                           read_table(spark, base, "rate_responses"), run_date, f"{root}/export")


def refresh_history(store: VersionedTable, history: DataFrame, responses: DataFrame, run_date: dt.date, export: str) -> DataFrame:
    """Merge the look-back answers of one run date into ``history``, write the result as the next
    version of ``store`` and as one sorted CSV file in the folder ``export``, and return it sorted."""
    merged = merge_into_history(store, history, refresh_batch(responses, run_date))
    _export(merged, export)
    return history_sort(merged)


def rate_history_backfill(spark: SparkSession, base: str, start: dt.date = BACKFILL_START,
                          end: dt.date = BACKFILL_END, run_date: dt.date = BACKFILL_RUN_DATE,
                          root: str | None = None) -> DataFrame:
    """Rebuild [start, end] from the backfill run's 91-day chunk answers."""
    root = root or job_output(spark, "rate_history_backfill", base)
    store = VersionedTable(spark, f"{root}/history")
    batch = backfill_batch(read_table(spark, base, "rate_responses"), run_date, start, end)
    merged = merge_into_history(store, read_table(spark, base, "exchange_rates"), batch)
    _export(merged, f"{root}/export")
    return history_sort(merged)


def rate_history_csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the published history as one sorted CSV file; return its lines with line_no."""
    path = path or job_output(spark, "rate_history_csv_export", base)
    _export(published_history(read_table(spark, base, "exchange_rates")), path)
    back = (spark.read.option("header", "true")
            .schema("date date, source_currency string, target_currency string, "
                    "exchange_rate double").csv(path))
    # File order: a single small file reads in order; the id increases along it.
    ordered = back.withColumn("_pos", F.monotonically_increasing_id())
    return ordered.select(F.row_number().over(Window.orderBy("_pos")).cast("bigint")
                          .alias("line_no"), *HISTORY_COLUMNS)


def rate_revision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Dates with two or more distinct non-NULL rates across saved answers and history."""
    flat = rates_json_flatten(spark, base)
    history = published_history(read_table(spark, base, "exchange_rates"))
    values = (flat.select("date", "exchange_rate")
              .unionByName(history.select("date", "exchange_rate"))
              .where(F.col("exchange_rate").isNotNull()))
    changed = (values.groupBy("date").agg(
        F.count_distinct("exchange_rate").alias("distinct_values"),
        F.min("exchange_rate").alias("min_rate"), F.max("exchange_rate").alias("max_rate"))
        .where(F.col("distinct_values") >= 2))
    hist = history.groupBy("date").agg(F.max("exchange_rate").alias("history_rate"))
    latest = latest_per_date(flat).select("date", F.col("exchange_rate").alias("latest_rate"))
    return (changed.join(hist, "date", "left").join(latest, "date", "left")
            .select("date", F.col("distinct_values").cast("bigint"), "min_rate", "max_rate",
                    "history_rate", "latest_rate"))


def _span(rates: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last date of a (small) rate history."""
    return tuple(rates.agg(F.min("date"), F.max("date")).first())


def daily_rate_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar day of the history's span with the latest non-NULL rate on or before it."""
    rates = published_history(read_table(spark, base, "exchange_rates"))
    first, last = _span(rates)
    points = (rates.where(F.col("exchange_rate").isNotNull())
              .groupBy("date").agg(F.max("exchange_rate").alias("exchange_rate")))
    cal = daily_series(points, "date", ["exchange_rate"], first, last).frame
    return cal.select("day", "exchange_rate", F.col("date").alias("rate_date"),
                      (~F.col("date").eqNullSafe(F.col("day"))).alias("carried"))


def rate_history_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Weekdays in the history's span without a non-NULL rate, with the nearest published
    dates before and after. The ordered windows run over one row per day of the span."""
    rates = published_history(read_table(spark, base, "exchange_rates"))
    first, last = _span(rates)
    if first is None:
        return spark.createDataFrame([], "date date, previous_date date, next_date date")
    published = (rates.where(F.col("exchange_rate").isNotNull()).select("date").distinct()
                 .withColumn("has_rate", F.lit(True)))
    days = (days_between_literals(spark, first, last)
            .join(published, F.col("day") == F.col("date"), "left"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    marked = days.select("day", "has_rate",
                         F.max("date").over(before).alias("previous_date"),
                         F.min("date").over(after).alias("next_date"))
    weekday = F.dayofweek("day").between(2, 6)
    return (marked.where(weekday & F.col("has_rate").isNull())
            .select(F.col("day").alias("date"), "previous_date", "next_date"))


# Reference SQL (DuckDB) over the raw tables registered as views.
_FLAT_CTE = (
    "flat AS (SELECT r.request_id, r.run_date, r.start_date, r.end_date, "
    "TRY_CAST(k AS DATE) AS date, r.source_currency, r.target_currency, "
    "TRY_CAST(json_extract_string(r.body, '$.rates.\"' || k || '\".\"' || r.target_currency "
    "|| '\"') AS DOUBLE) AS exchange_rate "
    "FROM (SELECT * FROM rate_responses WHERE status = 200 AND json_valid(body) "
    "AND json_type(body, '$.rates') = 'OBJECT') r, "
    "unnest(json_keys(r.body, '$.rates')) AS t(k) WHERE TRY_CAST(k AS DATE) IS NOT NULL)")
_HIST_CTE = ("hist AS (SELECT DISTINCT date, source_currency, target_currency, exchange_rate "
             "FROM exchange_rates)")
_LATEST_CTE = ("latest AS (SELECT date, exchange_rate, run_date, request_id FROM (SELECT *, "
               "row_number() OVER (PARTITION BY date ORDER BY run_date DESC, request_id DESC) "
               "AS rn FROM flat) WHERE rn = 1)")


def _merged(batch_cte: str) -> str:
    return (f"WITH {_FLAT_CTE}, {_HIST_CTE}, {batch_cte} "
            "SELECT date, 'BRL' AS source_currency, 'USD' AS target_currency, exchange_rate "
            "FROM batch UNION ALL SELECT * FROM hist WHERE date NOT IN (SELECT date FROM batch)")


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


RATES_JSON_FLATTEN_SQL = (f"WITH {_FLAT_CTE} SELECT request_id, run_date, date, source_currency, "
                          "target_currency, exchange_rate FROM flat")
RATE_LATEST_PER_DATE_SQL = f"WITH {_FLAT_CTE}, {_LATEST_CTE} SELECT * FROM latest"
RATE_BATCHES_UNION_SQL = (f"WITH {_FLAT_CTE} SELECT run_date, date, source_currency, "
                          "target_currency, exchange_rate FROM flat")
RATE_DATE_CHUNKS_SQL = (
    "WITH ranges AS (SELECT start_date AS range_start, end_date AS range_end FROM rate_responses "
    "UNION SELECT CAST(run_date - 7 AS DATE), run_date FROM rate_responses) "
    "SELECT range_start, range_end, CAST(s AS DATE) AS chunk_start, "
    "least(CAST(CAST(s AS DATE) + 90 AS DATE), range_end) AS chunk_end FROM ranges, "
    "generate_series(range_start, range_end, INTERVAL 91 DAY) AS t(s) "
    "WHERE range_start <= range_end")
RATE_LOOKBACK_WINDOW_SQL = (
    "SELECT date, source_currency, target_currency, exchange_rate FROM exchange_rates "
    f"WHERE date BETWEEN {_d(DEFAULT_LOOKBACK_DATE - dt.timedelta(days=7))} "
    f"AND {_d(DEFAULT_LOOKBACK_DATE)}")
RATE_HISTORY_UPSERT_SQL = _merged(
    f"{_LATEST_CTE}, batch AS (SELECT date, exchange_rate FROM latest)")
RATE_HISTORY_REFRESH_SQL = _merged(
    "batch AS (SELECT date, exchange_rate FROM (SELECT *, row_number() OVER (PARTITION BY date "
    f"ORDER BY request_id DESC) AS rn FROM flat WHERE run_date = {_d(DEFAULT_REFRESH_DATE)} "
    f"AND date BETWEEN {_d(DEFAULT_REFRESH_DATE - dt.timedelta(days=7))} "
    f"AND {_d(DEFAULT_REFRESH_DATE)}) WHERE rn = 1)")
RATE_HISTORY_BACKFILL_SQL = _merged(
    f"chunks AS (SELECT CAST(s AS DATE) AS cs, least(CAST(CAST(s AS DATE) + 90 AS DATE), "
    f"{_d(BACKFILL_END)}) AS ce FROM generate_series({_d(BACKFILL_START)}, {_d(BACKFILL_END)}, "
    "INTERVAL 91 DAY) AS t(s)), "
    "batch AS (SELECT date, exchange_rate FROM (SELECT f.*, row_number() OVER (PARTITION BY "
    "f.date ORDER BY f.request_id DESC) AS rn FROM flat f JOIN chunks c ON f.start_date = c.cs "
    f"AND f.end_date = c.ce WHERE f.run_date = {_d(BACKFILL_RUN_DATE)} "
    "AND f.date BETWEEN f.start_date AND f.end_date) WHERE rn = 1)")
RATE_HISTORY_CSV_EXPORT_SQL = (
    f"WITH {_HIST_CTE} SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS line_no, "
    "date, source_currency, target_currency, exchange_rate FROM hist")
RATE_REVISION_AUDIT_SQL = (
    f"WITH {_FLAT_CTE}, {_HIST_CTE}, {_LATEST_CTE}, "
    "vals AS (SELECT date, exchange_rate FROM flat UNION ALL SELECT date, exchange_rate FROM hist), "
    "changed AS (SELECT date, CAST(count(DISTINCT exchange_rate) AS BIGINT) AS distinct_values, "
    "min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate FROM vals "
    "WHERE exchange_rate IS NOT NULL GROUP BY date HAVING count(DISTINCT exchange_rate) >= 2) "
    "SELECT c.*, (SELECT max(h.exchange_rate) FROM hist h WHERE h.date = c.date) AS history_rate, "
    "l.exchange_rate AS latest_rate FROM changed c LEFT JOIN latest l ON l.date = c.date")
_DAYS_CTE = ("days AS (SELECT CAST(d AS DATE) AS day FROM generate_series("
             "(SELECT min(date) FROM hist), (SELECT max(date) FROM hist), INTERVAL 1 DAY) AS t(d))")
DAILY_RATE_CALENDAR_SQL = (
    f"WITH {_HIST_CTE}, {_DAYS_CTE}, pts AS (SELECT date, max(exchange_rate) AS exchange_rate "
    "FROM hist WHERE exchange_rate IS NOT NULL GROUP BY date) "
    "SELECT d.day, p.exchange_rate, p.date AS rate_date, p.date IS DISTINCT FROM d.day AS carried "
    "FROM days d ASOF LEFT JOIN pts p ON d.day >= p.date")
RATE_HISTORY_GAPS_SQL = (
    f"WITH {_HIST_CTE}, {_DAYS_CTE}, pub AS (SELECT DISTINCT date FROM hist "
    "WHERE exchange_rate IS NOT NULL) "
    "SELECT d.day AS date, (SELECT max(date) FROM pub WHERE pub.date < d.day) AS previous_date, "
    "(SELECT min(date) FROM pub WHERE pub.date > d.day) AS next_date FROM days d "
    "WHERE isodow(d.day) BETWEEN 1 AND 5 AND d.day NOT IN (SELECT date FROM pub)")

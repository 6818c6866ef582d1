"""Saved answers of the exchange-rate service, flattened to rate rows.

A good answer body is ``{"amount": 1.0, "base": "BRL", "start_date": .., "end_date": ..,
"rates": {"YYYY-MM-DD": {"USD": r}}}``. Only answers with HTTP status 200 whose body parses
and holds a ``rates`` object give rows; error statuses, truncated bodies and bodies without
rates give none, and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands after the body while it is parsed, so that text behind the body's end is noticed.
END = "end of body"


def rates_json_flatten(responses: DataFrame) -> DataFrame:
    """One row per usable answer and rate date: request_id, run_date, date, source_currency,
    target_currency, exchange_rate (NULL when the date's entry has no number for the target
    currency). An odd entry affects its own date only.
    """
    body = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f', "{END}"]')))
    rates = F.when(F.try_variant_get(body, "$[1]", "string") == END,
                   F.try_variant_get(body, "$[0].rates", "map<string,variant>"))
    days = (responses.where(F.col("status") == 200)
            .select("request_id", "run_date", "source_currency", "target_currency",
                    F.explode(rates).alias("_day", "_entry")))
    rate = F.try_element_at(F.try_variant_get("_entry", "$", "map<string,variant>"), F.col("target_currency"))
    is_number = F.schema_of_variant(rate).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return days.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("run_date").cast("date").alias("run_date"),
        F.try_to_date("_day", "yyyy-MM-dd").alias("date"),
        "source_currency", "target_currency",
        F.when(is_number, F.try_variant_get(rate, "$", "double")).alias("exchange_rate"),
    ).where(F.col("date").isNotNull())

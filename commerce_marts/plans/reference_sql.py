"""Fragments for writing the reference SQL (DuckDB) that states what a query returns.

Each report module keeps its reference SQL next to its code; these helpers spell the shared
pieces -- UTC calendar parts of timestamps, money in cents, de-duplicated fact tables -- the
same way everywhere.
"""

from __future__ import annotations


def utc_day(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def utc_month(c: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"


def utc_ts(c: str) -> str:
    return f"timezone('UTC', {c})"


def days(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0)"


def hours(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)"


def cents(c: str) -> str:
    return f"ROUND(CAST({c} AS DECIMAL(38,9)), 2)"


def money_sum(expr: str) -> str:
    return f"CAST(sum({expr}) AS DECIMAL(38,2))"


def item_value(price: str = "price", freight: str = "freight_value") -> str:
    return f"(coalesce({cents(price)}, 0) + coalesce({cents(freight)}, 0))"


ITEM_TOTALS = (
    "item_totals AS (SELECT order_id, CAST(sum(" + item_value() + ") AS DECIMAL(38,2)) AS items_brl, "
    "count(*) AS item_rows FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value "
    "FROM order_items) GROUP BY order_id)")

"""Orders that were still open at the end of each day, by the stage they waited at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions.text import lower_trimmed
from commerce_marts.functions.time import utc_date
from commerce_marts.plans import facts
from commerce_marts.plans import reference_sql as sql
from commerce_marts.plans.staging import TRIM_SQL

STAGES = ("open_orders", "to_approve", "to_dispatch", "in_transit", "overdue")


def daily_order_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open orders per calendar day, to see where fulfilment falls behind.

    An order waits at each stage for a span of days. Only the first and last day of every span are
    counted, per day, and summed up along the calendar, so neither orders nor days are multiplied.
    Cancelled and unavailable orders are left out, and delivered ones without a delivery time."""
    day = lambda c: utc_date(F.col(f"order_{c}"))
    status = lower_trimmed(F.col("order_status"))
    orders = (facts.orders(spark, base, "order_status", "order_purchase_timestamp", "order_approved_at",
                           "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
              .where(~status.isin("canceled", "unavailable")
                     & ((status != "delivered") | F.col("order_delivered_customer_date").isNotNull()))
              .select(day("purchase_timestamp").alias("bought"), day("approved_at").alias("approved"),
                      day("delivered_carrier_date").alias("sent"), day("delivered_customer_date").alias("arrived"),
                      day("estimated_delivery_date").alias("due")))
    # NULL times never come: `least` passes over them, and spans that start with one are dropped.
    spans = {"open_orders": ("bought", F.col("arrived")), "to_approve": ("bought", F.least("approved", "sent", "arrived")),
             "to_dispatch": ("approved", F.least("sent", "arrived")), "in_transit": ("sent", F.col("arrived")),
             "overdue": ("due", F.col("arrived"))}
    waits = orders.select("bought", F.inline(F.array(*(
        F.struct(F.lit(stage).alias("stage"), F.when(F.col(start).isNotNull(), F.greatest(start, "bought")).alias("start"), end.alias("end"))
        for stage, (start, end) in spans.items()))))
    changes = (waits.where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
               .select("stage", F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                                                 F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))))
               .groupBy("day").agg(*(F.sum(F.when(F.col("stage") == s, F.col("change"))).alias(s) for s in STAGES)))
    calendar = (orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.orderBy("day")  # one row for each calendar day
    return calendar.join(changes, "day", "left").select(
        "day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STAGES))


DAILY_ORDER_BACKLOG_SQL = (
    "WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp AS b, order_approved_at AS a, order_delivered_carrier_date AS s, "
    f"order_delivered_customer_date AS d, order_estimated_delivery_date AS e, lower({TRIM_SQL.format('order_status')}) AS st "
    "FROM order_headers), "
    "k AS (SELECT * FROM o WHERE st NOT IN ('canceled', 'unavailable') AND NOT (st = 'delivered' AND d IS NULL)), "
    f"n AS (SELECT CAST(unnest(generate_series(min({sql.utc_day('b')}), max({sql.utc_day('b')}), INTERVAL 1 DAY)) AS DATE) AS day FROM k), "
    "t AS (SELECT day, timezone('UTC', CAST(day + 1 AS TIMESTAMP)) AS t FROM n), "
    "x AS (SELECT day, coalesce(s < t, false) AS sent, coalesce(a < t, false) AS approved, coalesce(e < t, false) AS late, k.b "
    "FROM t LEFT JOIN k ON k.b < t AND NOT coalesce(k.d < t, false)) "
    "SELECT day, count(b) AS open_orders, count(b) FILTER (NOT sent AND NOT approved) AS to_approve, "
    "count(b) FILTER (NOT sent AND approved) AS to_dispatch, count(b) FILTER (sent) AS in_transit, count(b) FILTER (late) AS overdue "
    "FROM x GROUP BY day")

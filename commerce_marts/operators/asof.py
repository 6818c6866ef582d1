"""As-of lookups over daily series, as equi-joins on a carried-forward calendar.

Spark has no as-of join. A daily series (one value per published day, gaps on weekends and
holidays) is turned into a calendar with one row per day of its span, each carrying the
latest published value on or before that day. Facts then find their value with an
equi-join on the day, so the large side is never sorted against the series and no range
condition is evaluated; days after the span use its last day, days before it find nothing.

The calendar grows with the span in days (about 366 rows a year), not with the data. That
bound lets it be broadcast in every join, and be built with one ordered window in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def day_span(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per day from ``start`` to ``end`` of a one-row bounds frame."""
    return bounds.where(F.col(start) <= F.col(end)).select(
        F.explode(F.sequence(F.col(start), F.col(end))).alias("day"))


def days_between_literals(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last``, generated without reading any table."""
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def carry_forward(calendar: DataFrame, points: DataFrame, point_date: str,
                  values: Sequence[str]) -> DataFrame:
    """For each calendar day, the latest point on or before it: day, ``point_date``, values.

    ``points`` must hold at most one row per date. Days before the first point get NULLs.
    """
    p = points.select(F.col(point_date).alias("_pd"),
                      F.struct(F.col(point_date).alias(point_date),
                               *[F.col(v) for v in values]).alias("_point"))
    joined = calendar.join(p, calendar["day"] == p["_pd"], "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = joined.select("day", F.last("_point", ignorenulls=True).over(w).alias("_c"))
    return carried.select("day", F.col(f"_c.{point_date}").alias(point_date),
                          *[F.col(f"_c.{v}").alias(v) for v in values])


@dataclass(frozen=True)
class DailySeries:
    """A carried-forward calendar of a daily series and its span."""

    frame: DataFrame          # day, <point date>, <values>
    first_day: dt.date | None
    last_day: dt.date | None

    @property
    def days(self) -> int:
        if self.first_day is None or self.last_day is None:
            return 0
        return (self.last_day - self.first_day).days + 1

    def lookup(self, facts: DataFrame, fact_day: Column | str, how: str = "left") -> DataFrame:
        """Attach to each fact the calendar row of its day (clamped to the span's last day)."""
        key = F.col(fact_day) if isinstance(fact_day, str) else fact_day
        cal = F.broadcast(self.frame.withColumnRenamed("day", "_asof_day"))
        last = F.lit(self.last_day) if self.last_day is not None else F.lit(None).cast("date")
        return facts.join(cal, F.least(key, last) == F.col("_asof_day"), how).drop("_asof_day")


def daily_series(points: DataFrame, point_date: str, values: Sequence[str],
                 first_day: dt.date | None = None, last_day: dt.date | None = None) -> DailySeries:
    """Build the calendar of a daily series; the span defaults to its first and last date.

    ``points`` must hold at most one row per date; finding the span is one small aggregation
    over the series, and its result (two dates) is all that reaches the driver.
    """
    if first_day is None or last_day is None:
        lo, hi = points.agg(F.min(point_date), F.max(point_date)).first()
        first_day = first_day or lo
        last_day = last_day or hi
    spark = points.sparkSession
    if first_day is None or last_day is None:
        empty = days_between_literals(spark, dt.date(1970, 1, 2), dt.date(1970, 1, 1))
        return DailySeries(carry_forward(empty, points, point_date, values), None, None)
    calendar = days_between_literals(spark, first_day, last_day)
    return DailySeries(carry_forward(calendar, points, point_date, values), first_day, last_day)

"""Forecasting weekly items sold per product category from its past weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.functions.time import utc_date
from commerce_marts.plans import facts
from commerce_marts.plans.staging import stage_products
from commerce_marts.sources.tables import read_table

FIRST_WEEK = dt.date(2018, 9, 3)
HORIZON = 8
SPANS = (1, 2, 4, 8, 13)  # past weeks whose means a forecast rests on
FEATURES = [*(f"mean_{n}" for n in SPANS), *(f"ahead_{n}" for n in (1, 4, 13))]


def weekly_items(spark: SparkSession, base: str) -> DataFrame:
    """``category_name, week, items`` for the weeks in which a category sold anything."""
    weeks = facts.orders(spark, base, "order_purchase_timestamp").select(
        "order_id", F.trunc(utc_date(F.col("order_purchase_timestamp")), "week").alias("week"))
    categories = stage_products(read_table(spark, base, "products")).select("product_id", "category_name").distinct()
    return (facts.items(spark, base, "product_id").join(weeks, "order_id").join(categories, "product_id")
            .groupBy("category_name", "week").agg(F.count(F.lit(1)).alias("items")))


def _with_weeks(categories: DataFrame, first: Column, last: Column, sold: DataFrame) -> DataFrame:
    """Every category in every week from ``first`` to ``last``, with 0 items where nothing was sold."""
    weeks = F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week")
    return (categories.select("category_name", weeks).join(sold, ["category_name", "week"], "left")
            .withColumn("items", F.coalesce("items", F.lit(0))))


def forecast_categories(sold: DataFrame, first_week: dt.date = FIRST_WEEK, horizon: int = HORIZON) -> DataFrame:
    """``category_name, week, forecast_items`` for the ``horizon`` weeks from ``first_week`` on.

    ``sold`` is read only before ``first_week``. A regression learns from all past weeks how the
    items sold some weeks later follow from the means of the weeks before; one row per category
    and week, however many items there are. Forecasts are never negative. A category whose first
    sale is recent counts 0 for the weeks before it.
    """
    past = sold.where(F.col("week") < F.lit(first_week))
    start = past.agg(F.min("week")).first()[0]
    if start is None:
        return past.select("category_name", "week", F.lit(0.0).alias("forecast_items"))
    panel = _with_weeks(past.select("category_name").distinct(), F.lit(start), F.lit(first_week - dt.timedelta(7)), past)
    by_week = Window.partitionBy("category_name").orderBy("week")
    means = {f"mean_{n}": F.avg("items").over(by_week.rowsBetween(1 - n, 0)) for n in SPANS}
    later = F.array(*(F.struct(F.lit(h).alias("ahead"), F.lead("items", h).over(by_week).cast("double").alias("label"))
                      for h in range(1, horizon + 1)))
    rows = (panel.select("category_name", "week", *(m.alias(n) for n, m in means.items()), later.alias("later"))
            .select("*", F.inline("later")).drop("later")
            .withColumns({f"ahead_{n}": F.col("ahead") * F.col(f"mean_{n}") for n in (1, 4, 13)}))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = LinearRegression(fitIntercept=False, regParam=0.01, solver="normal").fit(rows.where("label is not null"))
    newest = rows.where(F.col("week") == F.lit(first_week - dt.timedelta(7)))
    return model.transform(newest).select("category_name", F.date_add("week", 7 * F.col("ahead")).alias("week"),
                                          F.greatest("prediction", F.lit(0.0)).alias("forecast_items"))


def category_demand_forecast(spark: SparkSession, base: str, first_week: dt.date = FIRST_WEEK) -> DataFrame:
    """Forecasts of weekly items per category next to what was sold, to plan stock."""
    sold = weekly_items(spark, base)
    return (forecast_categories(sold, first_week).join(sold, ["category_name", "week"], "left")
            .select("category_name", "week", F.coalesce("items", F.lit(0)).alias("items"), "forecast_items"))

"""Marts for analysts and the demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from commerce_marts.plans import analyst_marts, forecast
from commerce_marts.sources.catalog import table_tags


def test_sales_table_is_pruned_by_month(spark, small):
    analyst_marts.sales_fact_mart(spark, small)
    month = spark.table("commerce_core.fact_sales").where(F.col("purchase_month") == F.lit(dt.date(2018, 5, 1)))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan and month.count() > 0
    assert table_tags(spark, "commerce_core.fact_sales") == ["analytics"]


def test_profile_of_a_person_with_several_ids(spark, tmp_path):
    # Persons and orders are made up for the test.
    at = lambda day: dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
    tables = {
        "customer_places": ("customer_id string, customer_unique_id string, customer_state string",
                            [("a1", "a", " sp"), ("a2", "a", "rj"), ("b1", "b", "SP"), ("a1", "a", " sp")]),
        "order_headers": ("order_id string, customer_id string, order_purchase_timestamp timestamp, "
                          "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
                          [("1", "a1", at("2018-01-01"), at("2018-01-09"), at("2018-01-05")), ("2", "a2", at("2018-01-01"), None, at("2018-01-05")),
                           ("1", "a1", at("2018-01-01"), at("2018-01-09"), at("2018-01-05"))]),
        "order_items": ("order_id string, order_item_id long, product_id string, price double, freight_value double",
                        [("1", 1, "p", 1.005, None), ("1", 2, "q", 2.0, 1.0), ("1", 3, "gone", 0.0, 0.0)]),
        "order_payments": ("order_id string, payment_sequential long, payment_value double", [("1", 1, 3.0), ("1", 2, 1.01)]),
        "order_reviews": ("review_id string, order_id string, review_score long", [("r", "1", 5), ("r", "2", 2), ("s", "1", 0)]),
        "products": (" string, ".join(["product_id", "product_category_name"]) + " string, " + " long, ".join(
            ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm",
             "product_height_cm", "product_width_cm"]) + " long", [("p", "toys", *[1] * 7), ("q", "books", *[1] * 7)]),
        "customer_pii": (" string, ".join(["customer_id", "real_name", "email", "phone_number", "home_address", "original_city",
                                           "original_state"]) + " string", [("a2", "A", " X@y.z", "1", "s, 1", "c", "s")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["customer_unique_id"]: r.asDict() for r in analyst_marts.customer_profiles(spark, str(tmp_path)).collect()}
    a = got["a"]
    assert (a["orders"], a["items"], float(a["items_brl"]), float(a["paid_brl"]), a["late_orders"]) == (2, 3, 4.01, 4.01, 1)
    assert (a["avg_review_score"], a["top_category"], a["customer_state"], len(a["email_id"])) == (3.5, "books", "RJ", 64)
    assert set(got) == {"a", "b"} and got["b"]["orders"] == got["b"]["items"] == 0 and got["b"]["customer_state"] is None


def test_forecast_beats_repeating_the_last_week_and_ignores_later_sales(spark, medium):
    result = forecast.category_demand_forecast(spark, medium).cache()
    sold = forecast.weekly_items(spark, medium).cache()
    last = sold.where(F.col("week") == F.lit(dt.date(2018, 8, 27))).select("category_name", F.col("items").alias("last"))
    error = lambda c: F.avg((F.col("items") - c) ** 2)
    learned, repeated = (result.join(last, "category_name", "left")
                         .agg(error(F.col("forecast_items")), error(F.coalesce("last", F.lit(0)))).first())
    assert learned < repeated and result.where("forecast_items < 0 or forecast_items is null").count() == 0
    assert result.count() == 8 * sold.where("week < '2018-09-03'").select("category_name").distinct().count()
    cut = forecast.forecast_categories(sold.where("week < '2018-09-03'")).withColumnRenamed("forecast_items", "again")
    assert result.join(cut, ["category_name", "week"]).where("abs(forecast_items - again) < 1e-9").count() == result.count()
    assert forecast.forecast_categories(sold.where("false")).count() == 0

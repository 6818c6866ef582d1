"""Physical plan properties that keep the jobs fast on large data."""

from __future__ import annotations

import contextlib
import io

import pytest

from commerce_marts.plans import approx, customers, geo, quality, rates, sales, staging


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree(plan: str) -> str:
    return plan.split("\n\n(")[0]


def test_lookback_filter_reaches_the_scan(spark, medium):
    plan = plan_of(rates.rate_lookback_window(spark, medium))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
    assert "LessThanOrEqual(date," in plan


def test_projection_prunes_the_scan(spark, medium):
    plan = plan_of(customers.address_city_level(spark, medium))
    assert "ReadSchema: struct<customer_id:string,home_address:string>" in plan


def test_data_tests_scan_each_table_few_times(spark, medium):
    plan = tree(plan_of(quality.quality_report(spark, medium)))
    assert plan.count("Scan parquet") <= 16


def test_foreign_keys_share_one_join(spark, medium):
    plan = tree(plan_of(quality.foreign_key_report(spark, medium)))
    assert plan.count("Scan parquet") <= 10


def test_top_k_is_limited_before_the_shuffle(spark, medium):
    plan = tree(plan_of(sales.top_products_per_category(spark, medium)))
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    limits = [i for i, line in enumerate(lines) if line.startswith("WindowGroupLimit")]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    assert len(limits) == 2 and limits[1] > exchanges[0]


def test_rate_calendar_does_not_rescan_orders(spark, medium):
    plan = plan_of(sales.order_value_usd(spark, medium))
    assert plan.count("ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp>") == 1


def test_hot_zip_is_combined_map_side(spark, medium):
    plan = tree(plan_of(customers.geolocation_first_per_zip(spark, medium)))
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    first_exchange = max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert lines[first_exchange + 1].startswith("HashAggregate")


@pytest.mark.parametrize("query", [
    staging.stg_geolocation, staging.stg_sellers, customers.int_customer_security,
    quality.quality_report, sales.order_value_usd, sales.category_sales_english,
    geo.seller_customer_distance, approx.monthly_buyers_approx, rates.rates_json_flatten,
    approx.category_delivery_times, geo.freight_share_by_distance_band, sales.seller_review_scores,
    customers.customer_identity_groups,
], ids=lambda q: q.__name__)
def test_no_python_evaluation_on_default_paths(spark, medium, query):
    plan = plan_of(query(spark, medium))
    assert "EvalPython" not in plan and "PythonUDF" not in plan

"""Every job of the package by name: a function (spark, tables folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.plans import (analyst_marts, anonymous_release, approx, backlog, buyers, customers, forecast, geo, learning,
                                  loads, publish, quality, quarantine, rates, retention, reviews, sales, staging, views)
from commerce_marts.streaming import orders as order_streams
from commerce_marts.streaming import rates as rate_streams
from commerce_marts.streaming import reviews as review_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    **{name: getattr(staging, name) for name in staging.MODELS},
    "int_customer_security": customers.int_customer_security,
    "dim_customers_anonymized": customers.dim_customers_anonymized,
    "dim_customers_crm": customers.dim_customers_crm,
    "address_city_level": customers.address_city_level,
    "pii_leak_scan": customers.pii_leak_scan,
    "shared_email_hash_groups": customers.shared_email_hash_groups,
    "customer_identity_groups": customers.customer_identity_groups,
    "geolocation_first_per_zip": customers.geolocation_first_per_zip,
    "customer_geo_enrich": customers.customer_geo_enrich,
    "customer_pii_preparation": customers.customer_pii_preparation,
    "quality_report": quality.quality_report,
    "not_null_failures": quality.not_null_failures,
    "duplicate_key_values": quality.duplicate_key_values,
    "unaccepted_values": quality.unaccepted_values,
    "orphan_child_keys": quality.orphan_child_keys,
    "primary_key_report": quality.primary_key_report,
    "foreign_key_report": quality.foreign_key_report,
    "schema_contract_report": quality.schema_contract_report,
    "load_counts": loads.load_counts,
    "core_marts_publish": publish.core_marts_publish,
    "validated_mart_build": publish.validated_mart_build,
    "quarantined_mart_build": quarantine.quarantined_mart_build,
    "sales_fact_mart": analyst_marts.sales_fact_mart,
    "customer_profile_mart": analyst_marts.customer_profile_mart,
    "persistent_model_views": views.persistent_model_views,
    "expired_pii_purge": retention.expired_pii_purge,
    "daily_order_backlog": backlog.daily_order_backlog,
    "crm_person_contacts": customers.crm_person_contacts,
    "category_demand_forecast": forecast.category_demand_forecast,
    "review_complaint_words": reviews.review_complaint_words,
    "rates_json_flatten": rates.rates_json_flatten,
    "rate_latest_per_date": rates.rate_latest_per_date,
    "rate_batches_union": rates.rate_batches_union,
    "rate_date_chunks": rates.rate_date_chunks,
    "rate_lookback_window": rates.rate_lookback_window,
    "rate_history_upsert": rates.rate_history_upsert,
    "rate_history_refresh": rates.rate_history_refresh,
    "rate_history_backfill": rates.rate_history_backfill,
    "rate_history_csv_export": rates.rate_history_csv_export,
    "rate_revision_audit": rates.rate_revision_audit,
    "daily_rate_calendar": rates.daily_rate_calendar,
    "rate_history_gaps": rates.rate_history_gaps,
    "order_value_usd": sales.order_value_usd,
    "daily_sales_usd": sales.daily_sales_usd,
    "seller_monthly_revenue": sales.seller_monthly_revenue,
    "category_sales_english": sales.category_sales_english,
    "delivery_lateness_by_state": sales.delivery_lateness_by_state,
    "payment_type_mix": sales.payment_type_mix,
    "repeat_buyers": sales.repeat_buyers,
    "monthly_cohort_retention": sales.monthly_cohort_retention,
    "top_sellers_by_revenue": sales.top_sellers_by_revenue,
    "top_products_per_category": sales.top_products_per_category,
    "order_status_funnel": sales.order_status_funnel,
    "review_answer_delay": sales.review_answer_delay,
    "review_score_by_lateness": sales.review_score_by_lateness,
    "order_payment_reconciliation": sales.order_payment_reconciliation,
    "seller_dispatch_delays": sales.seller_dispatch_delays,
    "review_text_engagement": sales.review_text_engagement,
    "seller_review_scores": sales.seller_review_scores,
    "customer_order_gaps": buyers.customer_order_gaps,
    "k_anonymous_customer_release": anonymous_release.k_anonymous_customer_release,
    "category_cross_sell": buyers.category_cross_sell,
    "seller_capacity_peaks": sales.seller_capacity_peaks,
    "geolocation_coordinate_outliers": geo.geolocation_coordinate_outliers,
    "seller_city_geo_mismatch": geo.seller_city_geo_mismatch,
    "seller_customer_distance": geo.seller_customer_distance,
    "state_shipping_flows": geo.state_shipping_flows,
    "freight_share_by_distance_band": geo.freight_share_by_distance_band,
    "monthly_buyers_approx": approx.monthly_buyers_approx,
    "price_quantiles_by_category_approx": approx.price_quantiles_by_category_approx,
    "category_delivery_times": approx.category_delivery_times,
    "low_score_review_classifier": learning.low_score_review_classifier,
    "delivery_time_regressor": learning.delivery_time_regressor,
    "customer_value_segments": learning.customer_value_segments,
    "order_stream_dedup": order_streams.order_stream_dedup,
    "late_delivery_stream": order_streams.late_delivery_stream,
    "hourly_orders_by_state_stream": order_streams.hourly_orders_by_state_stream,
    "review_daily_stream": review_streams.review_daily_stream,
    "incremental_rate_stream": rate_streams.incremental_rate_stream,
}

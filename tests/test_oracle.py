"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from commerce_marts.plans import (analyst_marts, anonymous_release, backlog, buyers, customers, geo, loads, quality, quarantine, rates,
                                  reviews, sales, staging)
from oracle import assert_same_rows, duckdb_over

CASES = [
    *[(name, getattr(staging, name), staging.STAGING_SQL[name]) for name in staging.MODELS],
    ("int_customer_security", customers.int_customer_security, customers.INT_CUSTOMER_SECURITY_SQL),
    ("dim_customers_anonymized", customers.dim_customers_anonymized,
     customers.DIM_CUSTOMERS_ANONYMIZED_SQL),
    ("dim_customers_crm", customers.dim_customers_crm, customers.DIM_CUSTOMERS_CRM_SQL),
    ("address_city_level", customers.address_city_level, customers.ADDRESS_CITY_LEVEL_SQL),
    ("shared_email_hash_groups", customers.shared_email_hash_groups,
     customers.SHARED_EMAIL_HASH_GROUPS_SQL),
    ("customer_identity_groups", customers.customer_identity_groups,
     customers.CUSTOMER_IDENTITY_GROUPS_SQL),
    ("pii_leak_scan", customers.pii_leak_scan, customers.PII_LEAK_SCAN_SQL),
    ("quality_report", quality.quality_report, quality.QUALITY_REPORT_SQL),
    ("quarantined_mart_build", quarantine.quarantined_mart_build, quarantine.QUARANTINED_MART_BUILD_SQL),
    ("k_anonymous_customer_release", anonymous_release.k_anonymous_customer_release,
     anonymous_release.K_ANONYMOUS_CUSTOMER_RELEASE_SQL),
    ("not_null_failures", quality.not_null_failures, quality.NOT_NULL_FAILURES_SQL),
    ("duplicate_key_values", quality.duplicate_key_values, quality.DUPLICATE_KEY_VALUES_SQL),
    ("unaccepted_values", quality.unaccepted_values, quality.UNACCEPTED_VALUES_SQL),
    ("orphan_child_keys", quality.orphan_child_keys, quality.ORPHAN_CHILD_KEYS_SQL),
    ("primary_key_report", quality.primary_key_report, quality.PRIMARY_KEY_REPORT_SQL),
    ("foreign_key_report", quality.foreign_key_report, quality.FOREIGN_KEY_REPORT_SQL),
    ("review_complaint_words", reviews.review_complaint_words, reviews.REVIEW_COMPLAINT_WORDS_SQL),
    ("load_counts", loads.load_counts, loads.LOAD_COUNTS_SQL),
    ("rates_json_flatten", rates.rates_json_flatten, rates.RATES_JSON_FLATTEN_SQL),
    ("rate_latest_per_date", rates.rate_latest_per_date, rates.RATE_LATEST_PER_DATE_SQL),
    ("rate_batches_union", rates.rate_batches_union, rates.RATE_BATCHES_UNION_SQL),
    ("rate_date_chunks", rates.rate_date_chunks, rates.RATE_DATE_CHUNKS_SQL),
    ("rate_lookback_window", rates.rate_lookback_window, rates.RATE_LOOKBACK_WINDOW_SQL),
    ("rate_history_upsert", rates.rate_history_upsert, rates.RATE_HISTORY_UPSERT_SQL),
    ("rate_history_refresh", rates.rate_history_refresh, rates.RATE_HISTORY_REFRESH_SQL),
    ("rate_history_backfill", rates.rate_history_backfill, rates.RATE_HISTORY_BACKFILL_SQL),
    ("rate_history_csv_export", rates.rate_history_csv_export, rates.RATE_HISTORY_CSV_EXPORT_SQL),
    ("rate_revision_audit", rates.rate_revision_audit, rates.RATE_REVISION_AUDIT_SQL),
    ("daily_rate_calendar", rates.daily_rate_calendar, rates.DAILY_RATE_CALENDAR_SQL),
    ("rate_history_gaps", rates.rate_history_gaps, rates.RATE_HISTORY_GAPS_SQL),
    ("order_value_usd", sales.order_value_usd, sales.ORDER_VALUE_USD_SQL),
    ("daily_sales_usd", sales.daily_sales_usd, sales.DAILY_SALES_USD_SQL),
    ("seller_monthly_revenue", sales.seller_monthly_revenue, sales.SELLER_MONTHLY_REVENUE_SQL),
    ("category_sales_english", sales.category_sales_english, sales.CATEGORY_SALES_ENGLISH_SQL),
    ("delivery_lateness_by_state", sales.delivery_lateness_by_state,
     sales.DELIVERY_LATENESS_BY_STATE_SQL),
    ("payment_type_mix", sales.payment_type_mix, sales.PAYMENT_TYPE_MIX_SQL),
    ("repeat_buyers", sales.repeat_buyers, sales.REPEAT_BUYERS_SQL),
    ("monthly_cohort_retention", sales.monthly_cohort_retention,
     sales.MONTHLY_COHORT_RETENTION_SQL),
    ("top_sellers_by_revenue", sales.top_sellers_by_revenue, sales.TOP_SELLERS_BY_REVENUE_SQL),
    ("top_products_per_category", sales.top_products_per_category,
     sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("order_status_funnel", sales.order_status_funnel, sales.ORDER_STATUS_FUNNEL_SQL),
    ("review_answer_delay", sales.review_answer_delay, sales.REVIEW_ANSWER_DELAY_SQL),
    ("review_score_by_lateness", sales.review_score_by_lateness,
     sales.REVIEW_SCORE_BY_LATENESS_SQL),
    ("order_payment_reconciliation", sales.order_payment_reconciliation,
     sales.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("geolocation_coordinate_outliers", geo.geolocation_coordinate_outliers,
     geo.GEOLOCATION_COORDINATE_OUTLIERS_SQL),
    ("seller_city_geo_mismatch", geo.seller_city_geo_mismatch, geo.SELLER_CITY_GEO_MISMATCH_SQL),
    ("seller_dispatch_delays", sales.seller_dispatch_delays, sales.SELLER_DISPATCH_DELAYS_SQL),
    ("state_shipping_flows", geo.state_shipping_flows, geo.STATE_SHIPPING_FLOWS_SQL),
    ("review_text_engagement", sales.review_text_engagement, sales.REVIEW_TEXT_ENGAGEMENT_SQL),
    ("seller_review_scores", sales.seller_review_scores, sales.SELLER_REVIEW_SCORES_SQL),
    ("customer_order_gaps", buyers.customer_order_gaps, buyers.CUSTOMER_ORDER_GAPS_SQL),
    ("category_cross_sell", buyers.category_cross_sell, buyers.CATEGORY_CROSS_SELL_SQL),
    ("daily_order_backlog", backlog.daily_order_backlog, backlog.DAILY_ORDER_BACKLOG_SQL),
    ("crm_person_contacts", customers.crm_person_contacts, customers.CRM_PERSON_CONTACTS_SQL),
    ("sales_fact_mart", analyst_marts.sales_fact_mart, analyst_marts.SALES_FACT_MART_SQL),
    ("customer_profile_mart", analyst_marts.customer_profile_mart, analyst_marts.CUSTOMER_PROFILE_MART_SQL),
    ("seller_capacity_peaks", sales.seller_capacity_peaks, sales.SELLER_CAPACITY_PEAKS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, duckdb_over(base)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, query, sql):
    base, con = tables
    assert_same_rows(query(spark, base), con, sql)


def test_peak_weeks_dont_depend_on_the_session_time_zone(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = sorted(map(tuple, sales.seller_capacity_peaks(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert sorted(map(tuple, sales.seller_capacity_peaks(spark, small).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

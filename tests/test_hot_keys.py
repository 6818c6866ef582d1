"""Reports stay exact when one key holds a third of all rows.

The test writes a copy of the small tables in which a third of the items belong to one
seller and a third of the geolocation rows to one zip, then compares with the reference SQL
(and, for the first row per zip, with pandas over the file order).
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from commerce_marts.plans import customers, geo, quality, sales
from commerce_marts.sources.tables import RAW_TABLES
from oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def hot_tables(spark, small, scratch):
    folder = tempfile.mkdtemp(dir=scratch, prefix="hot-")
    for name in RAW_TABLES:
        src = os.path.join(small, f"{name}.parquet")
        if name == "order_items":
            items = spark.read.parquet(src)
            hot = items.select("seller_id").first()[0]
            items = items.withColumn("seller_id", F.when(F.xxhash64("order_id", "order_item_id") % 3 == 0,
                                                         F.lit(hot)).otherwise(F.col("seller_id")))
            items.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        elif name == "geolocation":
            geo_rows = spark.read.parquet(src)
            hot_zip = geo_rows.select("geolocation_zip_code_prefix").first()[0]
            geo_rows = geo_rows.withColumn(
                "geolocation_zip_code_prefix",
                F.when(F.xxhash64("geolocation_lat", "geolocation_lng") % 3 == 0, F.lit(hot_zip))
                .otherwise(F.col("geolocation_zip_code_prefix")))
            geo_rows.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        else:
            shutil.copy(src, os.path.join(folder, f"{name}.parquet"))
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("query,sql", [
    (sales.seller_monthly_revenue, sales.SELLER_MONTHLY_REVENUE_SQL),
    (sales.top_sellers_by_revenue, sales.TOP_SELLERS_BY_REVENUE_SQL),
    (sales.seller_dispatch_delays, sales.SELLER_DISPATCH_DELAYS_SQL),
    (sales.seller_review_scores, sales.SELLER_REVIEW_SCORES_SQL),
    (geo.geolocation_coordinate_outliers, geo.GEOLOCATION_COORDINATE_OUTLIERS_SQL),
    (geo.seller_city_geo_mismatch, geo.SELLER_CITY_GEO_MISMATCH_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.foreign_key_report, quality.FOREIGN_KEY_REPORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_reports_with_hot_keys(spark, hot_tables, query, sql):
    folder, con = hot_tables
    assert_same_rows(query(spark, folder), con, sql)


def test_first_row_of_hot_zip(spark, hot_tables):
    folder, _ = hot_tables
    got = {r[0]: (r[1], r[2]) for r in customers.geolocation_first_per_zip(spark, folder).collect()}
    pdf = spark.read.parquet(os.path.join(folder, "geolocation.parquet")).toPandas()
    firsts = pdf.groupby("geolocation_zip_code_prefix", sort=False).first()
    assert {z: (r.geolocation_lat, r.geolocation_lng) for z, r in firsts.iterrows()} == got

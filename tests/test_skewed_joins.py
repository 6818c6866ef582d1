"""Joins on a key that half of the rows share are split among several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators import components
from commerce_marts.plans import customers

# Small enough that the few rows of these tests count as a skewed partition.
SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in SPLIT_SETTINGS}
    for key, value in SPLIT_SETTINGS.items():
        spark.conf.set(key, value)
    components.checkpoint_root(spark)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def ids(spark):
    return spark.range(0, 40_000, numPartitions=8).withColumn("name", F.md5(F.col("id").cast("string")))


def test_hash_of_half_of_all_customers_is_split(spark, small_splits):
    hot = F.when(F.col("id") % 2 == 0, F.lit("shared")).otherwise(F.col("name"))
    links = customers.hash_links(ids(spark).select(F.col("name").alias("customer_id"), hot.alias("h")))
    assert "skew=true" in final_plan(links)
    assert links.count() == 19_999


@pytest.mark.parametrize("star,centre", [(components._large_star, "!"), (components._small_star, "~")])
def test_centre_of_half_of_all_edges_is_split(spark, small_splits, star, centre):
    other = F.when(F.col("id") % 2 == 0, F.lit(centre)).otherwise(F.concat("name", F.lit("x")))
    edges = ids(spark).select(F.least("name", other).alias("lo"), F.greatest("name", other).alias("hi"))
    assert "skew=true" in final_plan(star(edges))

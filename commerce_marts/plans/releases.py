"""Comparing a candidate build of the core marts with the published ones before a release."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.plans.publish import CORE_MARTS, mart_table, publish_marts
from commerce_marts.plans.quality import BuildFrames
from commerce_marts.sources.catalog import DEFAULT_PREFIX


def row_differences(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """One row: the rows of both tables, and those of either that the other doesn't have.

    Whole rows are compared over all columns by name, NULL being equal to NULL; a column that one
    side lacks is NULL there. Repeated rows count: three on one side and one on the other leave two.
    Equal rows are counted before they are shuffled."""
    sides = [df.withColumns({"__published": F.lit(p), "__candidate": F.lit(1 - p)}) for df, p in ((published, 1), (candidate, 0))]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True)
    p, c = F.col("p"), F.col("c")
    total = lambda n, name: F.coalesce(F.sum(n), F.lit(0)).alias(name)
    return (rows.groupBy(*(F.col(f"`{n}`") for n in rows.columns if n not in ("__published", "__candidate")))
            .agg(F.sum("__published").alias("p"), F.sum("__candidate").alias("c"))
            .agg(total(p, "published_rows"), total(c, "candidate_rows"), total(F.greatest(p - c, F.lit(0)), "only_published"),
                 total(F.greatest(c - p, F.lit(0)), "only_candidate")))


def candidate_differences(frames: BuildFrames, published_prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Build the core marts from ``frames`` in a database of their own and count, for each mart, how
    its rows differ from the published ones. The published marts are only read."""
    spark = frames.spark
    candidate = publish_marts(frames, CORE_MARTS, f"candidate_{uuid.uuid4().hex[:8]}")
    return reduce(DataFrame.unionByName, [
        row_differences(spark.table(mart_table(m, published_prefix)), spark.table(candidate[m.name]))
        .select(F.lit(m.name).alias("mart_name"), "*") for m in CORE_MARTS])

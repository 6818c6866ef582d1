"""What customers write about in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.text import fold_accents
from commerce_marts.plans.staging import stage_order_reviews, staging_ctes
from commerce_marts.sources.tables import read_table


def review_complaint_words(spark: SparkSession, base: str) -> DataFrame:
    """Per word, the reviews and low-score reviews (1 or 2) whose message has it, next to the
    low-score reviews expected if words didn't matter. Case and accents are ignored."""
    reviews = stage_order_reviews(read_table(spark, base, "order_reviews").distinct()).where(
        F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull())
    low = F.count_if(F.col("review_score") <= 2)
    n, n_low = reviews.agg(F.count(F.lit(1)), low).first()
    words = F.regexp_extract_all(fold_accents(F.col("review_comment_message")), F.lit(r"(\p{L}+)"))
    return (reviews.select("review_score", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), low.alias("low_reviews"))
            .withColumn("expected_low_reviews", F.col("reviews") * n_low / F.lit(float(n))))


# Reference SQL (DuckDB) over the raw tables registered as views.
REVIEW_COMPLAINT_WORDS_SQL = (
    staging_ctes("stg_order_reviews").replace("FROM order_reviews", "FROM (SELECT DISTINCT * FROM order_reviews)")
    + ", r AS (SELECT review_score <= 2 AS low, list_distinct(regexp_extract_all("
      "lower(strip_accents(review_comment_message)), '\\p{L}+')) AS words FROM stg_order_reviews "
      "WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL), "
      "w AS (SELECT low, unnest(words) AS word FROM r) "
      "SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, "
      "count(*) * (SELECT count(*) FILTER (low) FROM r) / (SELECT CAST(count(*) AS DOUBLE) FROM r) "
      "AS expected_low_reviews FROM w GROUP BY word")

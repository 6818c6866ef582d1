"""Streaming daily review statistics that keep counting late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commerce_marts.functions.time import utc_date
from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.session import job_output, stream_checkpoint
from commerce_marts.sources.streams import read_table_stream
from commerce_marts.sources.tables import table_path
from commerce_marts.streaming.orders import drop_exact_repeats
from commerce_marts.streaming.runner import KeyedUpdates, run_available


def daily_review_writer(reviews: DataFrame, root: str,
                        checkpoint: str) -> tuple[DataStreamWriter, KeyedUpdates]:
    """Per UTC creation day: distinct reviews, mean valid score (1 to 5) and low scores.

    No watermark: a review may arrive weeks late and must still count, so the per-day
    aggregates stay in the state store (one row per day) and each micro-batch's updated days
    replace their rows in a versioned table. Returns the stream writer and its sink.
    """
    valid = F.col("review_score").between(1, 5)
    daily = (drop_exact_repeats(reviews)
             .groupBy(utc_date(F.col("review_creation_date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("reviews"),
                  F.avg(F.when(valid, F.col("review_score").cast("double"))).alias("avg_score"),
                  F.count(F.when(F.col("review_score").isin(1, 2), 1)).alias("low_scores")))
    sink = KeyedUpdates(VersionedTable(reviews.sparkSession, root), ["day"])
    writer = (daily.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return writer, sink


def daily_review_stream(reviews: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the daily review statistics over everything available; return the final table."""
    writer, sink = daily_review_writer(reviews, root, checkpoint)
    run_available(writer)
    return sink.result(reviews.sparkSession.createDataFrame(
        [], "day date, reviews bigint, avg_score double, low_scores bigint"))


def review_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "order_reviews")
    result = daily_review_stream(read_table_stream(spark, base, "order_reviews"),
                                 job_output(spark, "review_daily_stream", source),
                                 stream_checkpoint(spark, "review_daily_stream", source))
    return result.select("day", F.col("reviews").cast("bigint"), "avg_score",
                         F.col("low_scores").cast("bigint"))

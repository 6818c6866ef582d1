"""Streaming rate refresh: saved answers folded into the rate history as they arrive.

Each micro-batch flattens its usable answers and merges them into the history kept as a
versioned table: per date, the value from the answer with the greatest (run_date,
request_id) wins, and values kept from the published history rank below every answer. The
merge is a maximum, so it is order-independent and idempotent: answers arriving out of run
order, a replayed answer, or a retried batch all give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commerce_marts.operators.dedup import dedup_keep_last
from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans.rates import SOURCE_CURRENCY, TARGET_CURRENCY, published_history
from commerce_marts.session import job_output, stream_checkpoint
from commerce_marts.sources.rates_json import rates_json_flatten
from commerce_marts.sources.streams import read_table_stream
from commerce_marts.sources.tables import read_table, table_path
from commerce_marts.streaming.runner import run_available

_STATE_COLUMNS = ("date", "exchange_rate", "run_date", "request_id")
_NEVER = "0001-01-01"


def _rank(df: DataFrame) -> DataFrame:
    return df.withColumn("_rank", F.struct(
        F.coalesce(F.col("run_date"), F.lit(_NEVER).cast("date")).alias("r"),
        F.coalesce(F.col("request_id"), F.lit(-1).cast("bigint")).alias("q")))


def fold_answers(history: DataFrame, answers: DataFrame) -> DataFrame:
    """Merge flattened answers into a history of (date, exchange_rate, run_date, request_id)."""
    candidates = _rank(history.select(*_STATE_COLUMNS)).unionByName(
        _rank(answers.select(*_STATE_COLUMNS)))
    return dedup_keep_last(candidates, ["date"], ["_rank"], ["exchange_rate", "run_date",
                                                             "request_id"])


class RateFolder:
    """``foreachBatch`` sink: fold one batch of saved answers into the versioned history."""

    def __init__(self, table: VersionedTable, seed: DataFrame):
        self.table = table
        self.seed = seed

    def _start(self) -> DataFrame:
        return (published_history(self.seed)
                .select("date", "exchange_rate",
                        F.lit(None).cast("date").alias("run_date"),
                        F.lit(None).cast("bigint").alias("request_id")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.table.latest_version(before=batch_id)
        history = self.table.read(before) if before is not None else self._start()
        folded = fold_answers(history, rates_json_flatten(batch))
        self.table.write(folded.orderBy("date"), version=batch_id)
        # A retried batch starts from the version before it; older ones are needed no more.
        self.table.remove_superseded(keep=2)

    def result(self) -> DataFrame:
        current = self.table.read()
        history = current if current is not None else self._start()
        return history.select("date", F.lit(SOURCE_CURRENCY).alias("source_currency"),
                              F.lit(TARGET_CURRENCY).alias("target_currency"),
                              "exchange_rate", "run_date")


def incremental_rates_writer(answers: DataFrame, seed: DataFrame, root: str,
                             checkpoint: str) -> tuple[DataStreamWriter, RateFolder]:
    """The stream writer that folds saved answers into the versioned history, and its sink."""
    folder = RateFolder(VersionedTable(answers.sparkSession, root), seed)
    return answers.writeStream.foreachBatch(folder).option("checkpointLocation", checkpoint), folder


def incremental_rates(answers: DataFrame, seed: DataFrame, root: str,
                      checkpoint: str) -> DataFrame:
    """Run the streaming refresh over everything available and return the history."""
    writer, folder = incremental_rates_writer(answers, seed, root, checkpoint)
    run_available(writer)
    return folder.result()


def incremental_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "rate_responses")
    return incremental_rates(read_table_stream(spark, base, "rate_responses"),
                             read_table(spark, base, "exchange_rates"),
                             job_output(spark, "incremental_rate_stream", source),
                             stream_checkpoint(spark, "incremental_rate_stream", source))

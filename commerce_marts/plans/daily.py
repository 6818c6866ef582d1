"""The daily run: refresh the rate history, load all raw files, then test and publish the marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators.versioned import VersionedTable
from commerce_marts.plans.loads import load_files
from commerce_marts.plans.publish import ALL_MARTS, validated_publish
from commerce_marts.plans.quality import BuildFrames
from commerce_marts.plans.rates import DEFAULT_REFRESH_DATE, refresh_history
from commerce_marts.session import job_output
from commerce_marts.sources.catalog import DEFAULT_PREFIX


def daily_run(spark: SparkSession, files: Sequence[str], history: DataFrame, responses: DataFrame,
              run_date: dt.date = DEFAULT_REFRESH_DATE, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One whole day. Returns what became of every table: ``stage, name, status, rows_written``.

    The saved rate answers of ``run_date`` are merged into ``history``, and the result is loaded as
    the raw file 'exchange_rates' along with ``files``. Each load stands alone: a refused file keeps
    its old raw table. Only when every file is loaded are the marts tested and published, to the
    databases that readers use; otherwise all are skipped. Blocked and skipped marts stay as they are.
    """
    root = job_output(spark, "daily_run", prefix)
    rates_file = f"{root}/exchange_rates.csv"
    store = VersionedTable(spark, f"{root}/rate_history")
    refresh_history(store, history, responses, run_date, rates_file)
    store.remove_superseded()
    loads = load_files(spark, [*files, rates_file], prefix=prefix)
    rows = [("load", o.name, "refused" if o.error else "loaded", spark.table(o.table).count() if o.table else 0) for o in loads]
    if any(o.error for o in loads):
        rows += [("mart", mart.name, "skipped", 0) for mart in ALL_MARTS]
    else:
        raw = {o.name: spark.table(o.table) for o in loads}
        rows += [("mart", r["mart_name"], r["status"], r["rows"] if r["status"] == "published" else 0)
                 for r in validated_publish(BuildFrames(spark, raw=raw), prefix).collect()]
    return spark.createDataFrame(rows, "stage string, name string, status string, rows_written long")

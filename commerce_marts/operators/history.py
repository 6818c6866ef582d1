"""Time-series history operators: batch unions, upserts, look-back windows and date chunks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.operators.dedup import dedup_keep_last


def union_batches(*batches: DataFrame | None) -> DataFrame | None:
    """Bag union by column name; missing batches are skipped and missing columns become NULL.
    Returns None when no batch is given."""
    present = [b for b in batches if b is not None]
    if not present:
        return None
    out = present[0]
    for b in present[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def history_upsert(history: DataFrame | None, batch: DataFrame | None,
                   keys: Sequence[str] = ("date",), order: Sequence[str] = ()) -> DataFrame:
    """Merge a batch into a history: on equal keys the batch wins, other rows stay.

    Rows are tagged 0 (history) and 1 (batch) and the last row per key is kept, ordered by
    the tag and then by ``order`` (e.g. a batch sequence column), in one aggregation.
    An empty batch leaves the history as it was; with no history the batch becomes it.
    Applying the same batch twice gives the same result.
    """
    if history is None and batch is None:
        raise ValueError("history_upsert needs a history or a batch")
    tagged = union_batches(
        history.withColumn("_tag", F.lit(0)) if history is not None else None,
        batch.withColumn("_tag", F.lit(1)) if batch is not None else None)
    values = [c for c in tagged.columns if c not in keys and c != "_tag"]
    return dedup_keep_last(tagged, list(keys), ["_tag", *order], values)


def history_sort(df: DataFrame, by: str = "date") -> DataFrame:
    """Ascending, NULLs last."""
    return df.orderBy(F.col(by).asc_nulls_last())


def _as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def lookback_window(df: DataFrame, run_date: dt.date | str, days: int = 7,
                    start: dt.date | str | None = None, end: dt.date | str | None = None,
                    date_col: str = "date") -> DataFrame:
    """Rows whose date lies in [run_date - days, run_date], or in [start, end] when both are
    given. A plain filter, pushed down to the Parquet scan."""
    if start is not None and end is not None:
        lo, hi = _as_date(start), _as_date(end)
    else:
        hi = _as_date(run_date)
        lo = F.date_sub(hi, days)
    return df.where(F.col(date_col).between(lo, hi))


def date_range_chunks(ranges: DataFrame, days: int = 90, start: str = "range_start",
                      end: str = "range_end") -> DataFrame:
    """Split each [start, end] into chunks [s, min(s + days, end)], s stepping days + 1 from
    the start. A reversed range gives no chunks; start = end gives one."""
    valid = ranges.where(F.col(start) <= F.col(end))
    chunk_starts = F.sequence(F.col(start), F.col(end), F.expr(f"INTERVAL {days + 1} DAYS"))
    return (valid.select(start, end, F.explode(chunk_starts).alias("chunk_start"))
                 .withColumn("chunk_end", F.least(F.date_add("chunk_start", days), F.col(end))))

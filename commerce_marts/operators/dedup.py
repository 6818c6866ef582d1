"""Ordered de-duplication and load statistics.

``dropDuplicates`` keeps an arbitrary row; these operators keep the first or last row per key
under an explicit order, as one hash aggregation (``min_by``/``max_by`` over a struct). The
aggregation combines map-side, so a key holding a large share of all rows is reduced inside
each map task before the shuffle and never gathered into one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
          values: Sequence[str] | None, last: bool) -> DataFrame:
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    picker = F.max_by if last else F.min_by
    chosen = picker(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_pick")
    return (df.groupBy(*keys).agg(chosen)
              .select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values]))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes first under ``order``."""
    return _pick(df, keys, order, values, last=False)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes last under ``order``, so later
    corrections win."""
    return _pick(df, keys, order, values, last=True)


def load_counts(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows and distinct keys of one table. A composite key counts only when all of its parts
    are non-NULL (``count_distinct`` skips rows with any NULL part)."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))

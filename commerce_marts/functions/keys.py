"""Surrogate keys and row digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key, so that NULL parts still change the key.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as the marker."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 of a row's values, used as a compact identity for exact-repeat detection.

    The JSON form keeps column names and distinguishes NULL from '' and from the text 'null'.
    Timestamps count in microseconds, so the session's time zone doesn't matter.
    """
    kinds = dict(df.dtypes)
    values = [F.unix_micros(n).alias(n) if kinds[n] == "timestamp" else F.col(n) for n in columns or df.columns]
    return F.sha2(F.to_json(F.struct(*values)), 256)

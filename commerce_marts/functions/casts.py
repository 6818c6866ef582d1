"""Typing expressions used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def cast_zip(c: Column, pad: bool = False) -> Column:
    """Zip prefix as decimal text. Not padded by default (1037 stays '1037');
    ``pad=True`` restores the five-digit form ('01037')."""
    text = c.cast("string")
    return F.lpad(text, 5, "0") if pad else text


def cast_int(c: Column) -> Column:
    """To a 64-bit integer. Fractional values are rounded half up first (2.5 -> 3, -2.5 -> -3)
    instead of being truncated."""
    return F.round(c).cast("bigint")


def cast_double(c: Column) -> Column:
    return c.cast("double")


def cast_money(c: Column) -> Column:
    """To exact decimal(38,9); a double is rounded half up to nine decimals."""
    return c.cast(MONEY)


def cents(c: Column) -> Column:
    """Money rounded half up to cents, as decimal(38,2). NULL stays NULL."""
    return F.round(c.cast(MONEY), 2).cast("decimal(38,2)")


def cast_timestamp(c: Column) -> Column:
    """To timestamp; NULL stays NULL and, under ANSI mode, unparseable text fails."""
    return c.cast("timestamp")


def cast_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in YYYY-MM-DD (or a date) to DateType."""
    return F.to_date(c, fmt)

"""CSV sources and sinks.

Raw files arrive as CSV with a header, fields holding commas, quotes or line breaks quoted and
inner quotes doubled. All loaders read quoted multi-line fields as one record. Note that a
multi-line CSV file is not splittable: each file is read by one task, so large inputs should
arrive as many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


class RequiredValueMissing(ValueError):
    """A required column holds NULL; the load is refused and nothing is written."""


def _reader(spark: SparkSession):
    return spark.read.options(**_READ_OPTIONS)


def widen_integers(df: DataFrame) -> DataFrame:
    """Inferred 32-bit integers become 64-bit, so contracts see bigint, never int."""
    return df.select(*[F.col(f.name).cast("bigint").alias(f.name)
                       if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                       else F.col(f.name) for f in df.schema.fields])


def require_not_null(df: DataFrame, required: Sequence[str], source: str = "") -> DataFrame:
    """Refuse the input when a required column holds NULL anywhere.

    The check runs as one distributed scan before anything is written, so a failed load never
    half-replaces a table.
    """
    if not required:
        return df
    bad = df.where(F.greatest(*[F.col(c).isNull() for c in required])
                   if len(required) > 1 else F.col(required[0]).isNull()).limit(1).count()
    if bad:
        raise RequiredValueMissing(
            f"{source or 'input'}: NULL in required column(s) {', '.join(required)}")
    return df


def csv_load_declared(spark: SparkSession, path: str, schema: T.StructType,
                      required: Sequence[str] = ()) -> DataFrame:
    """Load CSV by position under a declared schema; the header row is skipped (its names are
    ignored). Raises ``RequiredValueMissing`` when a required column holds NULL."""
    df = (_reader(spark).option("enforceSchema", "true").schema(schema).csv(path))
    return require_not_null(df, list(required), path)


def csv_load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV with names from the header and types inferred from the values (whole numbers
    as bigint, decimals as double, 'YYYY-MM-DD HH:MM:SS' as UTC timestamps)."""
    df = _reader(spark).option("inferSchema", "true").csv(path)
    return widen_integers(df)


def csv_load_multiline(spark: SparkSession, path: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """Load CSV whose quoted fields hold LF, CRLF or CR and doubled quotes, one row per record.
    Uses the given schema by position, else names from the header and inferred types."""
    if schema is not None:
        return _reader(spark).option("enforceSchema", "true").schema(schema).csv(path)
    return csv_load_inferred(spark, path)


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write UTF-8 CSV with a header, no index, values untrimmed, quotes doubled.

    ``single_file`` funnels the rows through one task and is meant for small, bounded tables
    (a rate history has one row per day); the default writes one part file per partition.
    Dates are written as YYYY-MM-DD and timestamps in UTC.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", "true").option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC")
        .csv(path))
    return path

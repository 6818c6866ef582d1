"""Sinks into the session catalog: views for staging layers, Parquet tables for marts.

Marts are written as Parquet tables at explicit locations, so a rebuild replaces the files
of the table whatever catalog process created them, and table properties carry the tags
that access tooling keys on. Spark has no GRANT: the restricted database is kept apart in
its own storage root so that the deployment can protect that location.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.session import made_here, remove_made_here, same_path, storage_path

DEFAULT_PREFIX = "commerce"
CORE_LAYER = "core"
RESTRICTED_LAYER = "restricted"


def database_name(layer: str | None, prefix: str = DEFAULT_PREFIX) -> str:
    """'<prefix>_<layer>' for a layer, or the session's default database without one."""
    if layer is None or not layer.strip():
        return "default"
    return f"{prefix}_{layer.strip()}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    if database != "default":
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    return database


def database_location(spark: SparkSession, database: str) -> str:
    if database == "default":
        return storage_path(spark)
    rows = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    info = {r[0]: r[1] for r in rows}
    return str(info.get("Location", storage_path(spark, f"{database}.db"))).rstrip("/")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging or intermediate model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def point_table(spark: SparkSession, database: str, name: str, path: str,
                partition_by: Sequence[str] = ()) -> str:
    """Make ``database.name`` the table over the Parquet files at ``path``. An existing table
    switches to them in one step, unless its columns differ or it is partitioned."""
    qualified = f"`{database}`.`{name}`"
    written = spark.read.parquet(path).schema
    if partition_by:
        # Partitions have locations of their own, so a new table takes the old one's place.
        next_one = f"`{database}`.`{name}__next`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written)
        spark.sql(f"DROP TABLE IF EXISTS {next_one}")
        spark.sql(f"CREATE TABLE {next_one} ({columns}) USING parquet PARTITIONED BY "
                  f"({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {next_one} RECOVER PARTITIONS")
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"ALTER TABLE {next_one} RENAME TO {qualified}")
    elif table_exists(spark, qualified) and spark.table(qualified).schema == written:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path, "parquet", written)
    return qualified


def publish_table(df: DataFrame, name: str, layer: str | None = CORE_LAYER,
                  tags: tuple[str, ...] = ("analytics",), prefix: str = DEFAULT_PREFIX,
                  location_root: str | None = None, partition_by: Sequence[str] = ()) -> str:
    """Rebuild a mart as a Parquet table in '<prefix>_<layer>' and tag it.

    Every rebuild writes a folder of its own, and the table switches to it only when the write
    has succeeded. A failed write leaves the old contents in place, and readers that began
    before a rebuild finish on the files they started with. Returns the qualified table name.
    """
    spark = df.sparkSession
    database = database_name(layer, prefix)
    ensure_database(spark, database, location_root)
    path = made_here(f"{database_location(spark, database)}/{name}/{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).parquet(path)
    qualified = point_table(spark, database, name, path, partition_by)
    if tags:
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('tags' = '{','.join(tags)}')")
    return f"{database}.{name}"


def table_overwrite(df: DataFrame, name: str, layer: str = "raw",
                    prefix: str = DEFAULT_PREFIX) -> str:
    """Truncate and reload a raw table, so reruns add no duplicates."""
    return publish_table(df, name, layer=layer, tags=(layer,), prefix=prefix)


def publish_restricted(df: DataFrame, name: str, prefix: str = DEFAULT_PREFIX,
                       location_root: str | None = None) -> str:
    """Publish a clear-PII mart into the restricted database, stored under its own root and
    tagged 'pii' and 'sensitive'."""
    spark = df.sparkSession
    root = location_root or storage_path(spark, "restricted", f"{prefix}_{RESTRICTED_LAYER}.db")
    return publish_table(df, name, layer=RESTRICTED_LAYER, tags=("pii", "sensitive"),
                         prefix=prefix, location_root=root)


def table_tags(spark: SparkSession, qualified: str) -> list[str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()
    props = {r[0]: r[1] for r in rows}
    return [t for t in props.get("tags", "").split(",") if t]


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def table_location(spark: SparkSession, qualified: str) -> str:
    """Folder that a table reads now."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def table_copies(spark: SparkSession, qualified: str) -> list[str]:
    """Folders of all complete copies of a published mart, newest first: the one that the table
    reads now and those that rebuilds left behind."""
    jvm, current = spark.sparkContext._jvm, table_location(spark, qualified)
    root = jvm.org.apache.hadoop.fs.Path(current).getParent()
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(s.getModificationTime(), s.getPath()) for s in files.listStatus(root) if s.isDirectory()]
    complete = [(time, str(path)) for time, path in found if files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))]
    return [path for _, path in sorted(complete, reverse=True)]


def remove_superseded(spark: SparkSession, qualified: str, keep: int = 1) -> tuple[int, list[str]]:
    """Delete the files of a mart's superseded copies, but for the newest ``keep`` copies.

    Only copies that this process wrote are deleted; the table's current one always stays. Returns
    the number of deleted copies and the folders that are left, those of earlier processes among
    them, which the storage's owner may remove."""
    current = same_path(table_location(spark, qualified))
    copies = table_copies(spark, qualified)
    left = [c for k, c in enumerate(copies) if k < keep or same_path(c) == current or not remove_made_here(spark, c)]
    return len(copies) - len(left), left

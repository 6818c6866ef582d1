"""Versioned Parquet tables: write a new version, then switch readers to it.

Parquet has no MERGE, and overwriting a path that the same plan reads destroys the input. A
``VersionedTable`` therefore writes every attempt at a version to a folder of its own and
publishes it by a one-row manifest entry *after* the data write has committed. Readers take the
last entry of the highest version, so they never see a half-written version. Writing a version
number again (a retried batch) adds a newer entry; if that attempt fails, the old one stays.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.session import made_here, remove_made_here

_MANIFEST_SCHEMA = "version bigint, written bigint, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_versions"

    def _entries(self) -> DataFrame | None:
        """The manifest, or None when nothing was published yet."""
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{self._manifest}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version_path(self, version: int) -> str | None:
        """Folder of the last successful attempt at a version."""
        entries = self._entries()
        row = entries and entries.where(F.col("version") == version).agg(F.max_by("path", "written")).first()
        return row and row[0]

    def latest_version(self, before: int | None = None) -> int | None:
        """Highest published version, or the highest below ``before`` when given."""
        entries = self._entries()
        if entries is None:
            return None
        if before is not None:
            entries = entries.where(F.col("version") < before)
        return entries.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, else the latest one; None when it was never published."""
        v = self.latest_version() if version is None else version
        path = None if v is None else self.version_path(v)
        return path and self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a version (default: one past the latest) and publish it."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        attempt = f"{version:012d}-{uuid.uuid4().hex}"
        path = made_here(f"{self.root}/v={attempt}")
        df.write.parquet(path)
        entry = self.spark.createDataFrame([(version, time.time_ns(), path)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.json(made_here(f"{self._manifest}/{attempt}"))
        return version

    def remove_superseded(self, keep: int = 2) -> tuple[int, int]:
        """Delete all but the newest ``keep`` versions with their manifest entries, and attempts
        that a later one of the same version replaced. Only what this process wrote is deleted.
        Returns how many copies were deleted and how many are left."""
        entries = self._entries()
        rows = sorted(entries.collect(), key=lambda r: (r["version"], r["written"]), reverse=True) if entries else []
        newest: dict[int, str] = {}
        for r in rows:
            newest.setdefault(r["version"], r["path"])
        kept, deleted = set(list(newest.values())[:keep]), 0
        for r in rows:
            # The entry goes first, so that no reader is sent to a folder that is being deleted.
            attempt = r["path"].rpartition("/v=")[2]
            if r["path"] not in kept and remove_made_here(self.spark, f"{self._manifest}/{attempt}"):
                deleted += remove_made_here(self.spark, r["path"])
        return deleted, len(rows) - deleted

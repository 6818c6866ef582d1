"""Where jobs keep their outputs and checkpoints.

Jobs never invent machine-local folders. Tables and exports live under the session's
warehouse directory (``spark.sql.warehouse.dir``), which on a cluster points at shared
storage. Lineage is cut with reliable checkpoints in ``spark.checkpoint.dir``; when a session
has none (a bare local session), a folder under the warehouse is used instead.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Root of managed tables; published marts and exports are written below it."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the warehouse root, e.g. ``storage_path(spark, 'exports', 'rates')``."""
    return "/".join([warehouse_root(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset is a folder
    below the warehouse root used, and then it is also registered so that
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    path = configured or storage_path(spark, "_checkpoints")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Like a checkpoint this cuts the lineage and survives lost executors. Unlike one it forgets
    how the rows were partitioned, so adaptive execution can split a hot key in a later join.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_made_here: set[str] = set()


def same_path(path: str) -> str:
    """One spelling for a path: local ones may come with or without 'file:' and extra slashes."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def made_here(path: str) -> str:
    """Remember a folder that this process is about to write, so that it may remove it later."""
    _made_here.add(same_path(path))
    return path


def remove_made_here(spark: SparkSession, path: str) -> bool:
    """Delete a folder with its files if this process wrote it. All others stay, whoever names
    them; tells whether the folder was deleted."""
    if same_path(path) not in _made_here:
        return False
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made_here.remove(same_path(path))
    return True


def stream_checkpoint(spark: SparkSession, job: str, *inputs: str) -> str:
    """Checkpoint location of one streaming job over the given inputs.

    The inputs are part of the name so that the same job over other inputs never picks
    up foreign offsets, while a rerun over the same inputs resumes where it stopped.
    """
    tag = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}-{tag}"


def job_output(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output folder of a job over the given inputs, below the warehouse root."""
    tag = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
    return storage_path(spark, "outputs", f"{job}-{tag}")


# Settings these jobs are planned for on a cluster: adaptive execution re-plans joins from
# runtime sizes (broadcasting small sides, splitting skewed partitions) and coalesces small
# shuffle partitions; the RocksDB state store keeps streaming de-duplication state off-heap.
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_cluster_settings(builder: SparkSession.Builder,
                          overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` (and any overrides) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder

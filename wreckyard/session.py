"""Session settings and the shared work folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on.

    Event times are UTC wall-clock values, so the session time zone is pinned to UTC.
    Adaptive execution re-plans joins from runtime sizes and splits skewed partitions:
    one system holds a tenth of all kills and unnamed attackers share one key.
    A key repeated within a JSON object takes its last value instead of voiding the page.
    The checkpoint folder is made known to the context, since jobs cut lineage
    with ``DataFrame.checkpoint``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session with neither set gets a fresh local folder, registered so
    that ``DataFrame.checkpoint`` works; on a cluster a machine-local folder would
    be lost with its executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wreckyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work root and return it read back.

    Steps that share rows then don't compute them again. Unlike a checkpoint, the copy is
    compressed, is read by column, and has a size that Spark knows when it plans a join.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all instants in the lake are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_files_together(spark: SparkSession) -> None:
    """Let a task of Spark's file listing look up many paths instead of one.

    Otherwise a stream over many small files starts a task for each of them, several times,
    which takes longer than reading them and sends a result each to the driver.
    """
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a private folder, as in tests; on a
    cluster a machine-local folder would be lost with its executor, so an unset
    directory is an error there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="lakeflows-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeflows/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and Spark shuffles both sides.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df

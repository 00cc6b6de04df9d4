"""Session helpers: where jobs keep their working files, and cluster settings.

Jobs that must cut lineage or stage data before publishing it write below the
shared folder the cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a cluster deployment should carry; the jobs never rely on them for
# correctness, only for speed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Keeps streaming state (ids seen so far) on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working folder, from ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgerflow/{purpose}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply :data:`RECOMMENDED_CONF` to a session (used by the command line jobs)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)

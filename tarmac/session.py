"""Session settings and shared storage locations.

``recommended_conf`` lists the settings the jobs are planned for: UTC
session time zone (all timestamps are UTC instants), ANSI mode, adaptive
query execution with skew-join splitting and runtime broadcast of small join
sides. ``storage_root`` is where jobs store tables and cut lineage: the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the results depend on. Timestamps are UTC instants and dates are
# taken in UTC. A union of inputs that were each shuffled on the same key may
# otherwise be treated as already partitioned by that key, which adaptive
# execution can break by coalescing the inputs' partitions differently; the
# jobs union such inputs, so a union is always re-partitioned.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.unionOutputPartitioning": "false",
}

# How much one task reads. Booking rows are small and compress well: at Spark's own
# sizes (128 MB of a file, 64 MB of a shuffle) a task sorts or aggregates millions of
# them at once and needs gigabytes of memory. A shuffle starts with many partitions,
# which Spark merges up to that size; it cannot split those of a shuffle with few, so
# these would grow with the tables.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}

RECOMMENDED_CONF = {
    **REQUIRED_CONF,
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_required_conf(spark: SparkSession) -> SparkSession:
    """Set the settings the results depend on (see ``REQUIRED_CONF``), and the size
    of tasks where the session leaves it open (see ``TASK_SIZE_CONF``)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs expect on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a "
            "shared folder visible to every executor")
    return configured.rstrip("/")


def storage_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the checkpoint directory for one job's tables."""
    leaf = name or f"tarmac-{uuid.uuid4().hex}"
    return f"{checkpoint_dir(spark)}/{leaf}"

"""Session settings every job relies on.

All event times in the sources are UTC, and day, hour and week boundaries are UTC
boundaries, so the session time zone is pinned to UTC.  Adaptive execution lets Spark
coalesce small shuffles, split skewed join partitions and turn a join into a broadcast
join only after it has measured the smaller side at runtime.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An object that repeats a key is valid JSON; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's results depend on and return the session."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs never
    invent a machine-local folder: on a cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other executors: its own temporary folder is
        # shared storage.  Clusters must configure spark.checkpoint.dir.
        import tempfile

        root = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that checkpoint or stage intermediate tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

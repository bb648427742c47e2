"""Session settings and the shared work folder.

Jobs that stage data or keep stream checkpoints write under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so every executor sees
the same files and a lost executor loses nothing. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution
# with skew handling, and vectorised Parquet reads.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.enableVectorizedReader": "true",
}


def build_session(master: str = "local[*]", app_name: str = "eventlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; set to a private folder only for a local session
    that has none, never on a cluster, where a machine-local folder would be
    invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/eventlake-work/{name}-{uuid.uuid4().hex[:12]}"

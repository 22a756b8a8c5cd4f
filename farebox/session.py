"""Session settings and the shared work folder that jobs write into.

Jobs that write (exports, reporting tables, streaming state) place their files under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach.  Only
a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings a farebox session should run with.  The session zone is pinned so that any
# zone-aware conversion a caller adds sees the stored wall time unchanged.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "farebox") -> SparkSession:
    """A session with farebox's recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder; a fresh local folder only in local mode."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
    return sc.getCheckpointDir()


def site_dir(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder of one site's tables and exports: later sessions find it again.

    It lies directly under ``spark.checkpoint.dir``, since a session's own checkpoint
    folder below that changes with every session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    site = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/sites/{site}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"

"""Spark session defaults and shared-folder helpers.

Jobs run on whatever session the caller passes in. ``build_session`` is a
convenience for command-line runs and tests: adaptive execution (partition
coalescing, skew-join splitting, runtime broadcast of small sides) is on, the
web UI is off, and time is UTC.

Intermediate results that must survive a lost executor are written under the
cluster's ``spark.checkpoint.dir``. The folder is read from the session; a
session without one gets a fresh local folder only when it runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one key per distinct line for deduplication) lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app: str = "textledger", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="textledger-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run's outputs."""
    base = ensure_checkpoint_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, to be stated where Spark must not merge partitions.

    Spark merges those it finds small, but lines of text grow many times over once they are cut into words and counted,
    so a task that reads merged partitions needs far more memory than Spark expects.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def require_exchange_reuse(spark: SparkSession) -> None:
    """Refuse to number rows in a session that would shuffle the same rows anew for each use.

    Row numbers combine two reads of one shuffle. Computed twice, its partitions could differ between the reads.
    """
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        raise RuntimeError("row positions need spark.sql.exchange.reuse, which this session turns off")

"""Spark session defaults and the shared scratch folder for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic stays on, timestamps are UTC,
# and AQE re-plans joins, coalesces small shuffles and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "boxframe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the package defaults.

    On a cluster, leave ``master`` to spark-submit and size
    ``shuffle_partitions`` to the data (about 128 MB per partition)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _checkpoint_base(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def _base(spark: SparkSession) -> str:
    base = _checkpoint_base(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxframe-"))
        base = spark.sparkContext.getCheckpointDir()
    return base[len("file:"):] if base.startswith("file:") else base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set up from ``spark.checkpoint.dir`` (or a
    private temporary one in a local session)."""
    return _base(spark)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder ``name`` under the shared checkpoint folder, for state
    that later runs of the same session reuse (caches, stream checkpoints)."""
    path = os.path.join(_base(spark), "boxframe", name)
    if "://" not in path:  # elsewhere, folders come with their first file
        os.makedirs(path, exist_ok=True)
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``).

    Only a local session with no checkpoint folder gets a private temporary
    one, since a machine-local folder is invisible to other executors."""
    path = os.path.join(_base(spark), "boxframe", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:  # elsewhere, folders come with their first file
        os.makedirs(path, exist_ok=True)
    return path

"""Spark session settings and shared folders for job outputs.

Jobs write their outputs and streaming checkpoints under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting (tests, a laptop) falls back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOT: str | None = None


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "marketlake") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a fresh temporary folder is created once per process so later
    calls agree; on a cluster an unset value is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
    global _LOCAL_ROOT
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="marketlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOT, "rdd-checkpoints"))
    return _LOCAL_ROOT


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), purpose, uuid.uuid4().hex)


def find_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from the driver's folder, where they share it (local mode, shared disks)."""
    environment, folder = spark.sparkContext.environment, str(Path(__file__).parents[1])
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, folder]))

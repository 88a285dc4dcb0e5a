"""Where jobs keep their outputs and checkpoints.

On a cluster both must be shared storage. Checkpoints go under the folder the session names
in ``spark.checkpoint.dir``; report targets go under ``campuslens.warehouse`` or, when that is
unset, under ``spark.sql.warehouse.dir``. Spark's default for the latter is a folder on the driver's own
disk, so a cluster that names no warehouse keeps the targets under ``spark.checkpoint.dir``. A checkpoint
folder is only chosen here when the session names none.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "campuslens.warehouse"
# Raised when streams store their state in another form. They then take in their source anew.
STREAM_FORMAT = 2


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the report targets and sinks."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    unset = warehouse.removeprefix("file:").rstrip("/") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and spark.sparkContext.master.partition("[")[0] != "local":
        checkpoints = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoints:
            return _join(checkpoints, "campuslens")
        raise ValueError(f"executors do not share {warehouse}; set {WAREHOUSE_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir")
    return _join(warehouse, "campuslens")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to one under the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _join(warehouse_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return _join(checkpoint_root(spark), "campuslens-runs", f"{job}-{uuid.uuid4().hex}")


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that ``job`` keeps for ``source``, the same in every run, so that it can resume.

    It holds the checkpoint, the state and the output together. A source that is one file cannot
    grow; when it has been written anew it counts as another source.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    identity = str(fs.makeQualified(path))
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        identity += f" {status.getLen()} {status.getModificationTime()}"
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or warehouse_root(spark)
    return _join(root, f"campuslens-streams-{STREAM_FORMAT}", f"{job}-{hashlib.sha256(identity.encode()).hexdigest()[:16]}")

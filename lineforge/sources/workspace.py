"""Where jobs keep checkpoints, staged files and the tables they write.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and it outlives a lost
executor. Only a local session without that setting gets a fresh folder of its
own, and the setting is then recorded in the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder; a cluster session
    without it is an error, because a machine-local folder is not shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder shared by the whole cluster")
    path = tempfile.mkdtemp(prefix="lineforge-")
    spark.conf.set(CHECKPOINT_DIR, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of job ``name``, unique within the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

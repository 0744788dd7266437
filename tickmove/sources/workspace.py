"""Where jobs write the tables they keep: under the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder of its own; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tickmove-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/tickmove/{name}-{uuid.uuid4().hex}"

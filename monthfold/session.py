"""Session helpers: where jobs keep their state.

Jobs that write tables (stores, journals, stream checkpoints) keep them under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system.  A local session without that setting gets a fresh
temporary folder, so tests and notebooks work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their state"
            )
        root = tempfile.mkdtemp(prefix="monthfold-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the state root."""
    return f"{state_root(spark)}/monthfold/{name}-{uuid.uuid4().hex}"

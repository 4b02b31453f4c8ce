"""Where jobs keep their own files: tables they write, checkpoints and quarantines.

Every job writes under the shared folder named by ``spark.checkpoint.dir``, so that any executor can
read what another wrote and a lost executor's work can be recomputed. A local session without that
setting gets a fresh folder of its own; a cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="vitalwatch-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")

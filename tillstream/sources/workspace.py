"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstream.session import is_local_mode
from tillstream.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, setting it up for `DataFrame.checkpoint` if needed.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or active_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstream-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace(spark: SparkSession, label: str) -> Folder:
    """Return a unique location in the shared directory for one run's tables and checkpoints."""
    return Folder(
        spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"
    )

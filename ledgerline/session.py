"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOT: str | None = None


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared folder, ``spark.checkpoint.dir``.

    The folder is read from the session.  Only a local-mode session without the setting
    (a laptop or a test) gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to other executors.
    """
    global _LOCAL_ROOT
    root = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="ledgerline-")
        root = _LOCAL_ROOT
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def fresh_shared_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's intermediate output."""
    return shared_path(spark, *parts, uuid.uuid4().hex)

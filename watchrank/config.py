"""Session-level settings the jobs read: where to checkpoint and publish.

The checkpoint folder comes from ``spark.checkpoint.dir`` (the shared folder
a cluster names for lineage cuts); nothing here falls back to a machine-local
folder. Published outputs go to ``watchrank.output.dir`` when it is set, or
to a ``watchrank-output`` folder beside the checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "watchrank.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/watchrank-output"


def fresh_dir(base: str, name: str) -> str:
    """A new, never-used folder name under ``base`` for one run of one job."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for intermediate tables of one run."""
    return fresh_dir(checkpoint_root(spark) + "/watchrank-work", name)

"""Session-level helpers: shared work folders and sensible defaults.

Library code never creates or stops a session.  Jobs that must cut lineage or
stage intermediate files use the shared folder named by ``spark.checkpoint.dir``
so that the data survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for the cluster.

    Raises if the session names none: a machine-local fallback would not
    survive the loss of the node that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Reliable checkpoint of ``df`` in the shared folder (never a local one)."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs keep their intermediate and output folders.

Every job that writes (models, exports, crawl state, stream checkpoints) writes under the
shared folder named by the session's checkpoint directory, never under a machine-local
temporary folder: on a cluster the checkpoint directory is shared storage that every
executor and a restarted driver can see. Each run takes a fresh sub-folder so that no run
ever has to delete what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: start the session with spark.checkpoint.dir set to shared "
            "storage, or call spark.sparkContext.setCheckpointDir(...) first."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sentiscope-runs/{job}-{uuid.uuid4().hex[:16]}"

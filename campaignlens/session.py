"""Where jobs write their results.

Every job that changes a table writes the next state to a fresh folder under one shared root, never over the
input it read. The root is the session's ``campaignlens.output.dir`` if set, else the shared
``spark.checkpoint.dir`` that the cluster names. A local folder is never chosen on the library's own.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "campaignlens.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder that holds every job's output."""
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_CONF} or {CHECKPOINT_CONF} on the session"
        )
    return root.rstrip("/") + "/campaignlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` use the shared folder; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set on the session")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()

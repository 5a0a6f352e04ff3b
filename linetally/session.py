"""Shared storage for checkpoints, stream progress and job outputs.

Jobs that cut lineage, keep streaming progress or write result tables need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; this module only reads it. On a single-machine
session (``local`` master) without that setting, a fresh folder under the
system temporary directory is used, since there driver and executors share
one disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "checkpoints and stream progress must survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="linetally-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A path that does not exist yet, under the shared folder."""
    return os.path.join(shared_dir(spark), "linetally", kind, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where two branches of a plan must see exactly the same rows in the
    same partitions, and to cut lineage before overwriting a table that the
    plan reads.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

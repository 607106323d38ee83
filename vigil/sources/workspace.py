"""Where jobs keep the tables they write.

On a cluster every executor must see the same folder, so the workspace is the
shared folder named by ``spark.checkpoint.dir``. Only when the session names none
(a local run or a test) does the library pick a fresh local folder and register it
as the checkpoint folder, so ``DataFrame.checkpoint`` works everywhere.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="vigil-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), "vigil", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for small intermediate tables (aggregates) that several branches of a plan
    read, so they are neither recomputed per branch nor lost with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, models and stream output under it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return root.rstrip("/")


# Bumped whenever the layout of saved models or job folders changes, so a job
# never resumes from folders written in an older layout.
LAYOUT_VERSION = "v1"


def work_dir(spark: SparkSession, kind: str, tables_dir: str | None = None) -> str:
    """A job's folder under the checkpoint folder, one per input folder."""
    base = f"{checkpoint_root(spark)}/sentiloom/{LAYOUT_VERSION}/{kind}"
    if tables_dir is None:
        return base
    return f"{base}/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def fresh_run_dir(spark: SparkSession, kind: str, tables_dir: str | None = None) -> str:
    """A new folder for one run of a job that was given no folder of its own."""
    return f"{work_dir(spark, kind, tables_dir)}/run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably under the checkpoint folder and return it."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)

"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the JSON rules need: a repeated key in a body
    keeps its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stores and job outputs.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it.  Only when
    that is unset on a local session (as in tests) a fresh local folder is
    made and registered as the checkpoint folder; a cluster session without
    the setting is an error, since executors share no local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="sharetally-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of ``name``."""
    root = work_root(spark)
    path = root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

"""Where jobs keep durable state: the cluster's shared checkpoint folder.

Stored tables, quarantine tables and checkpoints of long lineages are written
below ``spark.checkpoint.dir``, a folder every executor can reach, so that a
lost executor never takes job state with it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    machine-local folder, which other executors cannot read.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    folder = configured or current
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/shopwright/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of ``job`` over the tables in ``source``: every run finds the last one's state."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/shopwright/{job}/{name}"

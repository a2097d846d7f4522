"""Session helpers: where jobs keep their own intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes (snapshots, stream checkpoints, lineage cuts).

    The cluster names it in ``spark.checkpoint.dir``; that setting is always read from the session.
    Only when it is unset (as in a bare local session) the warehouse folder is used instead and
    registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cinesift"
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/cinesift/{name}-{uuid.uuid4().hex[:12]}"

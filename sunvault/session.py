"""Session helpers: time zone and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All archive keys are UTC instants; calendar maths must not follow a local zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (tests, a laptop) gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sunvault-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Day boundaries, ISO-8601 text and window alignment are all defined in UTC.
    Time-zone-aware expressions bind the zone when a DataFrame is analysed, so
    calling this before building a query is enough.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Streaming checkpoints, result tables of replays and lineage cuts all live
    here so that they survive the loss of an executor.  The folder is taken
    from the session (``spark.checkpoint.dir`` or the SparkContext checkpoint
    directory); the library never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared, reliable folder."
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root

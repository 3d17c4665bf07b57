"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for a large cluster reading tens of terabytes: many shuffle partitions that adaptive
# execution coalesces to about 256 MB each, splitting of skewed join partitions, 256 MB file splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "geocover",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder that the session names, or None on a cluster that names none.

    A local session without one gets a temporary folder, since all its tasks run on this machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        directory = context.getConf().get("spark.checkpoint.dir", None)
        if not directory and re.match(r"local(\[|$)", context.master):
            directory = tempfile.mkdtemp(prefix="geocover-checkpoints-")
        if not directory:
            return None
        context.setCheckpointDir(directory)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call.

    Jobs that must stage tables (incremental output, snapshots) write there so
    every executor sees the same files.  Fails when no checkpoint folder is set.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for staged tables")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder when one is configured.

    Iterative plans call this so that each step starts from stored data
    instead of replaying every earlier join.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def stored(df):
    """``df`` written to the checkpoint folder, for steps that must read the very same rows twice.

    Fails when the session names no folder: a plan that runs twice may deal its rows out differently.
    """
    if not checkpoint_root(df.sparkSession):
        raise RuntimeError("spark.checkpoint.dir is not set; this step needs a shared folder to store its rows in")
    return df.checkpoint(eager=True)

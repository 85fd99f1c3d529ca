"""Session construction and the shared work folder.

Jobs that must cut lineage or stage output write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local session may fall back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "rentgrid", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    For large inputs pass a high ``shuffle_partitions`` (for example a few
    times the executor cores, or input size / 128 MiB): adaptive execution
    coalesces small partitions after each shuffle and splits skewed ones, so
    the start value only needs to be large enough for the biggest stage.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. A local session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if found:
            sc.setCheckpointDir(found)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        found = tempfile.mkdtemp(prefix="rentgrid-work-")
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the work folder, unique to this run."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

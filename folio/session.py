"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "folio.output.dir"


def build_session(master: str = "local[*]", app_name: str = "folio",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution (partition coalescing and skew-join splitting) stays
    on, the session time zone is UTC and Arrow carries data to Python
    workers. On a cluster, pass ``master=None`` and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and logs the jobs write.

    Taken from ``folio.output.dir`` when set, else a ``folio`` folder under
    the session's warehouse directory (shared storage on a cluster).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/folio"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def state_path(spark: SparkSession, name: str, source: str) -> str:
    """A folder for an incremental job's output and progress, one per input
    source: rerunning on the same source resumes, another source starts
    its own state."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, f"{name}/{digest}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder the cluster names, set only if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{output_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for staged tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/folio-{purpose}-{uuid.uuid4().hex[:12]}"

"""Session settings and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "leadlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The context's checkpoint directory is set from that setting when it has not
    been set yet.  Fails when neither is configured, since lineage cutting and
    scratch output need a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a folder every executor can reach "
                "(for example --conf spark.checkpoint.dir=hdfs:///checkpoints)"
            )
        # A single-machine session has no executors elsewhere: a private folder will do.
        configured = tempfile.mkdtemp(prefix="leadlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for this run's output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/leadlens-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

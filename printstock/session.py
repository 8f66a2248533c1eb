"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "printstock",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions.  Shuffle partitions are
    coalesced towards 256 MB each, so a generous ``shuffle_partitions`` costs
    little on small inputs.  Timestamps are handled in UTC.  On a cluster leave
    ``master`` unset and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so that every
    executor (and a restarted driver) can reach them.  The setting is read, never
    invented here: a missing setting is an error, because a machine-local folder
    would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def fresh_output_path(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/printstock/{job}/run-{uuid.uuid4().hex}"


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read again, for results that are used more than once."""
    path = fresh_output_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

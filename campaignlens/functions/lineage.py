"""Reliable checkpoints in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  When none is set, ``spark.checkpoint.dir`` from the
    configuration is applied.  Without either, only a local session may go on, with a folder under
    its SQL warehouse; on a cluster executors could not see each other's files there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/campaignlens-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and continue from the stored copy, so it is
    computed once and survives the loss of the executors that computed it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

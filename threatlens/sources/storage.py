"""Where jobs keep the tables and checkpoints they create.

Jobs that write (sinks, backfills, compaction) put their output under the
session's shared checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at storage every executor and the driver can reach.  Each run gets a
new folder, so a run never writes into the directory of an earlier stream sink.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/threatlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df, spark: SparkSession, job: str):
    """Writes a frame once as Parquet under a new run folder and returns it read back.

    Used to cut lineage where a result feeds several consumers, so the plan
    behind it runs once; the folder is shared with executors, unlike a local
    checkpoint.
    """
    path = f"{new_run_folder(spark, job)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

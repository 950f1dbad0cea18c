"""The shared folder where jobs cut lineage and write their tables.

On a cluster the folder is the one the cluster names in
``spark.checkpoint.dir``: every executor can read it, and it survives the
loss of any executor. A local session (tests, a laptop) that names none gets
a fresh temporary folder; a cluster session that names none is an error,
since a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Half of most rows is hexadecimal ids, which zstd packs into half their size and Spark's default codec does not.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="coinledger-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once, into a fresh folder of the shared one, and read back from there.

    For large frames that several steps read: smaller than a checkpoint, and a reader gets only the columns it asks for.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

"""Where jobs keep intermediate tables, checkpoints and stream state.

Everything a job writes for itself goes under the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at storage every executor
can reach; a job never falls back to a machine-local folder there. Only a local-mode
session with no setting gets a fresh temporary folder, so tests and notebooks work as-is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared working folder, as configured by ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tablewright-")
    spark.conf.set(_CONF_KEY, root)
    return root


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the working folder, unique to this call."""
    return f"{work_root(spark)}/tablewright/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "round") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared working folder and read it back.

    Used by iterative jobs so that each round's plan starts from stored data instead of
    replaying every earlier round after an executor loss. Reading a written table (rather
    than ``checkpoint``) also resets the optimizer's size estimates to the real file
    sizes; estimates carried through many rounds of joins would otherwise compound and
    mislead join selection.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame, size: str = "8m") -> DataFrame:
    """``df``, after limiting the batches in which its session hands rows to Python to ``size``.

    Spark's own limit lets batches of whole texts grow to 64 MB, and each running task holds a batch
    several times over, in Spark and in Python. The limit counts when a query runs, so it stays set for the
    session; one that the session has already is left as it is.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, size)
    return df

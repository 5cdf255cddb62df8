"""Where jobs that write keep their output.

Landed tables, serving tables and stream checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local-mode session without the setting gets a folder of its
own in the machine's temporary directory; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="questlog-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/questlog/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for databases made by one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialise(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a run folder and read back, which cuts its lineage."""
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

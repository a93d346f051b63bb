"""Shared scratch space for jobs that write (snapshots, models, checkpoints).

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a local session without that setting
gets a fresh folder of its own.  Each run takes a new, uniquely named
sub-folder, so a job never touches files it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="spendlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path (not yet created) for one run of one job."""
    return f"{checkpoint_root(spark)}/spendlens/{purpose}/{uuid.uuid4().hex}"


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain file operations reach it; None for a store that only Hadoop's clients reach."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri = folder.getFileSystem(conf).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def materialize(df):
    """Compute ``df`` once, into a new folder of the shared scratch space, and read it from there.

    Parquet keeps the rows once and compressed, and later steps read only the columns they use."""
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df):
    """Keep ``df`` (memory, spilling to disk) for a job that reads it in several
    branches; it is computed on first use and reused after."""
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)

"""The work folder that the whole cluster shares, and checkpoints in it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go here so that every executor can
    read them and they survive the loss of any one machine. A session in
    local mode without the setting gets a fresh folder of its own, since one
    machine is the whole cluster there; any other session must name one.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or _context_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="lullwatch-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    base = shared_dir(spark)
    if _context_checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and cut its lineage.

    Later actions read the stored rows instead of recomputing them, so
    values that depend on evaluation (row numbers, sampled range bounds)
    stay the same across actions and across lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lullwatch/{purpose}-{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()

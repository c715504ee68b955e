"""Shared work folder and small file-system checks.

Jobs that write (landing, exports, backfills, streams) put their output and
their checkpoints under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rosterline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: object) -> str:
    """A folder for one job and one set of inputs; the same inputs give the same folder."""
    digest = hashlib.sha1("|".join(map(str, keys)).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/rosterline/{job}/{digest}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for a frame that several later plans read (the roster of a report):
    each reader then scans the checkpointed rows instead of recomputing the
    joins behind them, and a lost executor re-reads them instead of redoing the
    lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SPARK_OUTPUT = re.compile(r"^(part-.*|_SUCCESS|_temporary|_started_.*|_committed_.*|_spark_metadata|"
                           r"\..*\.crc|[A-Za-z_][A-Za-z0-9_]*=.*)$")


class NotSparkOutput(RuntimeError):
    """A folder about to be replaced holds files that no Spark write made."""


def assert_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite ``path`` unless it is absent or holds only Spark write output.

    Overwriting replaces a folder's contents; this keeps a job from deleting
    files it did not write when it is pointed at the wrong folder.
    """
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return
    if not fs.getFileStatus(p).isDirectory():
        raise NotSparkOutput(f"{path} is a file, not an output folder")
    foreign = [s.getPath().getName() for s in fs.listStatus(p) if not _SPARK_OUTPUT.match(s.getPath().getName())]
    if foreign:
        raise NotSparkOutput(f"{path} holds files no Spark write made: {sorted(foreign)[:5]}")

"""Session-level helpers: where jobs may write intermediate and output folders.

On a cluster every scratch folder must live on shared, durable storage, so jobs take it
from ``spark.checkpoint.dir`` (or a checkpoint directory already set on the context).
When neither is set, a job on one machine (a ``local`` master) gets a fresh local folder,
and a job on a cluster fails.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tallyflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder, for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyflow/{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint on the shared folder.

    Used where a result must be computed exactly once and then read several times
    consistently (for example numbering rows after a distributed sort).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffled_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let jobs that run inside the ``with`` block shuffle into ``partitions`` or the session's own number, if larger."""
    name = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(max(int(previous), partitions)))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors (grouped-state folds, per-partition scans, user
    functions, row callbacks) pickle references to this package. Once per application the
    package is zipped on the driver and added with ``addPyFile``, which Spark distributes
    to every executor, so the code does not have to be installed there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tallyflow-pyfiles-"), "tallyflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

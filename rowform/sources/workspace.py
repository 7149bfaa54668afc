"""Where jobs keep their tables and stream checkpoints.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, so that every executor sees the same files and a
lost executor never takes written data with it. Each run takes a fresh
sub-folder. Only in local mode, when no folder is configured, a private
temporary folder is set up for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="rowform-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    return _join(root, "rowform-runs", job, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    return root.rstrip("/") + "/" + "/".join(parts)


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    fs, jpath = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()) if fs.exists(jpath) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless it is there."""
    fs, jpath = _file_system(spark, path)
    fs.createNewFile(jpath)


def join(root: str, *parts: str) -> str:
    return _join(root, *parts) if root else os.path.join(*parts)

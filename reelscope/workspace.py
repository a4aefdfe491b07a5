"""Where jobs write their tables: a fresh folder under the shared checkpoint folder.

On a cluster, `spark.checkpoint.dir` names a folder every executor can
reach (HDFS, S3, a shared mount). Jobs that write tables, cut lineage or
keep streaming progress put everything in a new run folder below it, so
two runs never collide and nothing outside is touched. Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their tables and streaming progress there"
        )
    local = tempfile.mkdtemp(prefix="reelscope-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of `job`, below the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/reelscope/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, found = _hadoop_path(spark, path)
    return filesystem.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    filesystem, found = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in filesystem.listStatus(found)] if filesystem.exists(found) else []

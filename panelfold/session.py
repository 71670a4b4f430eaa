"""Session helpers: where jobs keep intermediate and output tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
FINISHED, VERSION = "_FINISHED", "version-"
_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set, because only a shared file system
    survives the loss of an executor.  In local mode, when it is unset, a new
    folder is made and registered for this session.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    root = tempfile.mkdtemp(prefix="panelfold-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a directory and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as objects of the JVM."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def mark_finished(spark: SparkSession, folder: str) -> None:
    found, files = hadoop_path(spark, os.path.join(folder, FINISHED))
    files.create(found, True).close()


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that holds everything ``job`` has written for the tables in ``data_dir``."""
    place = data_dir if ":" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "panelfold-out", f"{job}-{tag}")


def store_version(spark: SparkSession, job: str, data_dir: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder, then make that folder the latest version of the job's output.

    Earlier versions stay as they are, so results that still read them remain
    valid, and a run that fails leaves the latest version unchanged.
    """
    folder = os.path.join(job_dir(spark, job, data_dir), f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    result = write(folder)
    mark_finished(spark, folder)
    return result


def latest_version(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of the last finished version that ``store_version`` made."""
    found, files = hadoop_path(spark, job_dir(spark, job, data_dir))
    names = [s.getPath().toString() for s in files.listStatus(found)] if files.exists(found) else []
    for name in sorted((n for n in names if os.path.basename(n).startswith(VERSION)), reverse=True):
        if exists(spark, os.path.join(name, FINISHED)):
            return name
    raise FileNotFoundError(f"{job} has no finished output for {data_dir}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used between the stages of iterative jobs so that a lost executor only
    recomputes from the last checkpoint, and plans stay short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

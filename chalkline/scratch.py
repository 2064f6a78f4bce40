"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set this application's directory for ``DataFrame.checkpoint`` if needed, and return it.

    The directory is created under ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="chalkline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def working_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a shared directory for a job's intermediate tables and delete it on exit.

    A step's shuffle files are no longer needed once its table is written, so eager shuffle cleanup is
    enabled inside the block instead of waiting for garbage collection. Peak disk usage is then that of the
    largest step rather than the sum of all steps. Results needed after the block must be checkpointed or
    written elsewhere. To move files from here into a table, pass a ``parent`` on that table's file system.
    """
    scratch_dir = (
        f"{parent}/{purpose}-{uuid4().hex}"
        if parent
        else new_scratch_path(spark, purpose)
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    # With concurrent jobs, only the one that enabled shuffle cleanup disables it again.
    with _SETTINGS_LOCK:
        was_enabled = spark.conf.get(SHUFFLE_CLEANUP) == "true"
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield scratch_dir
    finally:
        with _SETTINGS_LOCK:
            if not was_enabled:
                spark.conf.set(SHUFFLE_CLEANUP, "false")
        fs.delete(hadoop_path, True)

"""Session helpers: the shared work folder used to cut lineage and keep state.

Jobs that materialise intermediate tables, keep streaming checkpoints or
stage merges write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage; the library
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Work folders made by this process.
_made: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that keep state or cut lineage"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` agree with the session setting."""
    path = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one run of a job."""
    path = f"{work_dir(spark)}/tagloom/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _checkpoints(spark: SparkSession) -> set[str]:
    """The checkpoints of this application; Spark gives each its own folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        return set()
    fs, path = _file_system(spark, folder)
    return {status.getPath().toString() for status in fs.listStatus(path)} if fs.exists(path) else set()


@contextmanager
def released_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work tables and checkpoints made inside the block at its end.

    Write results inside the block: DataFrames made there cannot be read after
    it.  Nothing that was there before is touched.
    """
    first, before = len(_made), _checkpoints(spark)
    try:
        yield
    finally:
        for folder in [*_made[first:], *(_checkpoints(spark) - before)]:
            fs, path = _file_system(spark, folder)
            fs.delete(path, True)
        del _made[first:]


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))

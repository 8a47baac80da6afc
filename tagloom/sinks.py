"""Writing results: plain tables, day-partitioned folders, idempotent file
loads and keyed tables.

A keyed table is kept as changes.  Every batch is appended as a part of its
own, which a small log then commits, so a write costs as much as its batch
whatever the size of the table.  Readers reduce the committed parts by key.  A
batch id already in the log is skipped, and a part without a log entry (a write
that was interrupted) is never read.  :func:`compact` folds the parts into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned folder with its partition column typed by ``schema``
    (partition discovery would otherwise turn 'yyyy-MM-dd' keys into dates)."""
    return spark.read.schema(schema).parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _manifest_path(path: str) -> str:
    return f"{path.rstrip('/')}/_loads"


def append_new_files(spark: SparkSession, df: DataFrame, path: str, file_col: str = "file_name") -> int:
    """Append the rows of files not yet loaded into the table at ``path``.

    Uploaded files are immutable, so a file already loaded is skipped whole
    and re-running a load adds no rows.  The check reads only a small
    manifest of (load_id, file name), never the table itself.  New rows are
    written under a fresh ``load_id`` partition first and committed by the
    manifest entry afterwards; :func:`read_loaded` shows committed loads
    only, so a load interrupted between the two writes leaves nothing
    visible and is simply loaded again.  Returns the number of new files.
    """
    manifest = try_read(spark, _manifest_path(path))
    new = df
    if manifest is not None:
        new = df.join(manifest.select(file_col).distinct(), file_col, "left_anti")
    load_id = uuid.uuid4().hex
    new.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(path)
    written = try_read(spark, f"{path.rstrip('/')}/load_id={load_id}")
    if written is None:
        return 0
    files = written.select(file_col).distinct().withColumn("load_id", F.lit(load_id)).persist()
    n_files = files.count()
    if n_files:
        files.write.mode("append").parquet(_manifest_path(path))
    files.unpersist()
    return n_files


def read_loaded(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of committed loads of a table written by :func:`append_new_files`."""
    manifest = try_read(spark, _manifest_path(path))
    if manifest is None:
        return None
    table = spark.read.parquet(path)
    committed = manifest.select("load_id").distinct()
    return table.join(committed, "load_id", "left_semi").drop("load_id")


LOG_SCHEMA = "part STRING, batch_id STRING, replaced BOOLEAN"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_log"


def _write_part(rows: DataFrame, path: str) -> str:
    part = f"p{uuid.uuid4().hex}"
    rows.write.parquet(f"{path.rstrip('/')}/part={part}")
    return part


def _append_log(entries: DataFrame, path: str) -> None:
    """Add entries as one file, so that they become visible together."""
    entries.coalesce(1).write.mode("append").parquet(_log_path(path))


def _live_parts(log: DataFrame) -> DataFrame:
    return log.groupBy("part").agg(F.bool_or("replaced").alias("replaced")).where("NOT replaced").select("part")


def add_changes(spark: SparkSession, changes: DataFrame, path: str, batch_id: str | None = None) -> bool:
    """Append a batch to the keyed table at ``path``; False if already applied.

    Without a ``batch_id`` the batch is always added; that suits changes that
    reduce to the same table when they are there twice.
    """
    if batch_id is not None:
        log = try_read(spark, _log_path(path))
        if log is not None and not log.where(F.col("batch_id") == str(batch_id)).isEmpty():
            return False
    part = _write_part(changes, path)
    _append_log(spark.createDataFrame([(part, None if batch_id is None else str(batch_id), False)], LOG_SCHEMA), path)
    return True


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all committed parts, to be reduced by key."""
    log = spark.read.parquet(_log_path(path))
    return spark.read.parquet(path).join(_live_parts(log), "part", "left_semi").drop("part")


def compact(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the parts of a keyed table by one that holds ``reduce`` of them.

    Batches may be added meanwhile, but only one compaction may run at a time.
    Replaced parts are no longer read; their files stay for running readers
    and are left to the storage's own expiry.
    """
    live = _live_parts(spark.read.parquet(_log_path(path)))
    part = _write_part(reduce(spark.read.parquet(path).join(live, "part", "left_semi").drop("part")), path)
    replaced = live.select("part", F.lit(None).cast("string").alias("batch_id"), F.lit(True).alias("replaced"))
    _append_log(replaced.unionAll(spark.createDataFrame([(part, None, False)], LOG_SCHEMA)), path)


def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write several tables as a new version and make it the current one.

    Readers see either all tables of the version before or all new ones: the
    entry that names the version is written last.  Earlier versions stay for
    running readers and are left to the storage's own expiry.
    """
    version = f"v{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{path.rstrip('/')}/{version}/{name}")
    versions = try_read(spark, _versions_path(path))
    last = versions.agg(F.max("number")).first()[0] if versions is not None else None
    entry = spark.createDataFrame([((last or 0) + 1, version)], "number BIGINT, version STRING")
    entry.coalesce(1).write.mode("append").parquet(_versions_path(path))
    return version


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version at ``path``; None before the first."""
    versions = try_read(spark, _versions_path(path))
    if versions is None:
        return None
    return f"{path.rstrip('/')}/{versions.orderBy(F.desc('number'), 'version').first()['version']}"

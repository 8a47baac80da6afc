"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``.

A written table cuts lineage, survives lost executors and has a measured size,
by which Spark chooses between broadcast and shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.session import new_work_path


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table once and return it as read back."""
    spark = table.sparkSession
    path = new_work_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)

"""Reading the input tables of a folder by name, with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema.

    A fixed schema skips inference and lets the scan prune columns and push
    filters down to the Parquet reader.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))

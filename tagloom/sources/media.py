"""Media documents stored as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import defaults
from tagloom.functions.media import count_from_variant, strict_json


def read_media_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines media documents into (tag_name, fetched_at, post_count).

    Each line is an object with ``tag_name`` and ``fetched_at`` next to the
    fields of the document.  It is parsed by the same rules as documents kept in
    tables.  A broken line has no tag name and a count of 0, as a failed fetch.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select(strict_json(F.col("value")).alias("doc"))
    return lines.select(
        F.try_variant_get("doc", "$.tag_name", "string").alias("tag_name"),
        F.try_variant_get("doc", "$.fetched_at", "string").try_cast("timestamp_ntz").alias("fetched_at"),
        count_from_variant(F.try_variant_get("doc", defaults.POST_COUNT_PATH, "variant")).alias("post_count"),
    )

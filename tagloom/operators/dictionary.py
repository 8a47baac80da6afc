"""The tag dictionary: one name per tag id, the later line winning.

Every lookup by id or by name goes through :func:`tag_dictionary`; a name
held by several ids resolves to the smallest id (:func:`ids_by_name`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.sources.csv_lines import PARSED_TAG_LINES_SQL

TAG_DICTIONARY_SQL = """
SELECT tag_id,
       arg_max(tag_name, line_no) AS tag_name,
       count(*) AS n_lines
FROM hashtags
GROUP BY tag_id
"""


def tag_dictionary(hashtags: DataFrame) -> DataFrame:
    """(tag_id, tag_name, n_lines): the name on each id's largest line_no."""
    return hashtags.groupBy("tag_id").agg(
        F.max_by("tag_name", "line_no").alias("tag_name"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def ids_by_name(dictionary: DataFrame) -> DataFrame:
    """(tag_name, tag_id): the smallest id holding each exact name."""
    return dictionary.groupBy("tag_name").agg(F.min("tag_id").alias("tag_id"))


SHARED_TAG_NAMES_SQL = """
WITH dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
)
SELECT tag_name,
       list_sort(list(tag_id)) AS tag_ids,
       count(*) AS n_ids,
       min(tag_id) AS resolved_tag_id
FROM dictionary
GROUP BY tag_name
HAVING count(*) >= 2
"""


def shared_tag_names(dictionary: DataFrame) -> DataFrame:
    """Names held by two or more ids, with the id a lookup resolves to."""
    return (
        dictionary.groupBy("tag_name")
        .agg(
            F.sort_array(F.collect_list("tag_id")).alias("tag_ids"),
            F.count(F.lit(1)).alias("n_ids"),
            F.min("tag_id").alias("resolved_tag_id"),
        )
        .where(F.col("n_ids") >= 2)
    )


RENAMED_TAG_IDS_SQL = """
WITH per_name AS (
  SELECT tag_id, tag_name, max(line_no) AS last_line, count(*) AS n
  FROM hashtags GROUP BY tag_id, tag_name
)
SELECT tag_id,
       list(tag_name ORDER BY last_line) AS names,
       arg_max(tag_name, last_line) AS current_name,
       sum(n)::BIGINT AS n_lines
FROM per_name
GROUP BY tag_id
HAVING count(*) >= 2
"""


def renamed_tag_ids(hashtags: DataFrame) -> DataFrame:
    """Ids whose lines give two or more names: the names in order of their
    last line, the winning name and the number of lines."""
    per_name = hashtags.groupBy("tag_id", "tag_name").agg(
        F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_name.groupBy("tag_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("last_line", "tag_name"))).alias("_names"),
            F.max_by("tag_name", "last_line").alias("current_name"),
            F.sum("n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).alias("_n_names"),
        )
        .where(F.col("_n_names") >= 2)
        .select(
            "tag_id",
            F.col("_names.tag_name").alias("names"),
            "current_name",
            "n_lines",
        )
    )


UPSERT_TAG_DICTIONARY_SQL = """
WITH parsed AS (
  {PARSED_TAG_LINES_SQL}
), ordered AS (
  SELECT tag_id, tag_name, 0 AS is_new, '' AS file_name, line_no, 'dictionary' AS source
  FROM hashtags
  UNION ALL
  SELECT tag_id, tag_name, 1, file_name, line_no, 'upload'
  FROM parsed WHERE reason IS NULL
)
SELECT tag_id, tag_name, source FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tag_id ORDER BY is_new DESC, file_name DESC, line_no DESC) AS rn
  FROM ordered
) WHERE rn = 1
""".replace("{PARSED_TAG_LINES_SQL}", PARSED_TAG_LINES_SQL)


def upsert_tag_dictionary(hashtags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Merge accepted uploaded tag lines into the dictionary.

    ``new_tags`` has (file_name, line_no, tag_id, tag_name).  Existing lines
    apply in line_no order, then new lines in (file_name, line_no) order; the
    last line of each id wins and ``source`` says where it came from.
    """
    existing = hashtags.select(
        "tag_id",
        "tag_name",
        F.struct(
            F.lit(0).alias("is_new"),
            F.lit("").alias("file_name"),
            F.col("line_no"),
        ).alias("_order"),
        F.lit("dictionary").alias("source"),
    )
    new = new_tags.select(
        "tag_id",
        "tag_name",
        F.struct(
            F.lit(1).alias("is_new"),
            F.col("file_name"),
            F.col("line_no"),
        ).alias("_order"),
        F.lit("upload").alias("source"),
    )
    return (
        existing.unionByName(new)
        .groupBy("tag_id")
        .agg(F.max_by(F.struct("tag_name", "source"), "_order").alias("_w"))
        .select("tag_id", "_w.tag_name", "_w.source")
    )


def dictionary_rows(hashtags: DataFrame) -> DataFrame:
    """Existing dictionary lines as mergeable rows with their order key."""
    return hashtags.select(
        "tag_id", "tag_name", F.lit("dictionary").alias("source"),
        F.struct(F.lit(0).alias("is_new"), F.lit("").alias("file_name"), F.col("line_no")).alias("_order"),
    )


def uploaded_rows(new_tags: DataFrame) -> DataFrame:
    """Accepted uploaded tag lines as mergeable rows; they sort after every
    existing line, by file name and then line number."""
    return new_tags.select(
        "tag_id", "tag_name", F.lit("upload").alias("source"),
        F.struct(F.lit(1).alias("is_new"), F.col("file_name"), F.col("line_no")).alias("_order"),
    )


def reduce_dictionary(rows: DataFrame) -> DataFrame:
    """One row per id from mergeable rows: the one with the largest order key.
    Associative, so batches can be reduced in any order."""
    return rows.groupBy("tag_id").agg(
        F.max_by(F.struct("tag_name", "source"), "_order").alias("_w"), F.max("_order").alias("_order")
    ).select("tag_id", "_w.tag_name", "_w.source", "_order")

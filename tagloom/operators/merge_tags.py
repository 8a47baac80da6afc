"""Merging tags that differ only in how their names are written."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.ratings import is_valid_rating


def folded_name(name: str) -> str:
    """The name in Unicode form NFKC and lower case, without white space at
    both ends and then without leading '#'."""
    return unicodedata.normalize("NFKC", name).lower().strip().lstrip("#")


def merged_tag_ids(dictionary: DataFrame) -> DataFrame:
    """(tag_id, kept_id): every dictionary tag and the smallest tag with the
    same folded name.  A tag whose folded name is empty keeps its own id."""

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    folded = dictionary.select("tag_id", fold("tag_name").alias("name")).checkpoint()
    kept = folded.where("name <> ''").groupBy("name").agg(F.min("tag_id").alias("kept_id"))
    return folded.join(kept, "name", "left").select("tag_id", F.coalesce("kept_id", "tag_id").alias("kept_id"))


def with_kept_ids(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """All rating rows with the kept tag ids; ids outside the dictionary stay."""
    return ratings.join(merged, "tag_id", "left").withColumn("tag_id", F.coalesce("kept_id", "tag_id")).select(ratings.columns)


def merged_tags(dictionary: DataFrame, merged: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per kept tag: (tag_id, tag_name, merged_ids, n_ratings, n_users).

    ``ratings`` are those of :func:`with_kept_ids`; valid rows count, repeats
    included.
    """
    groups = merged.groupBy(F.col("kept_id").alias("tag_id")).agg(F.sort_array(F.collect_list("tag_id")).alias("merged_ids"))
    users = ratings.where(is_valid_rating(F.col("rating"))).groupBy("tag_id", "user_id").agg(F.count("*").alias("n"))
    rated = users.groupBy("tag_id").agg(F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"))
    zero = F.lit(0).cast("bigint")
    return groups.join(dictionary.select("tag_id", "tag_name"), "tag_id").join(rated, "tag_id", "left").select(
        "tag_id", "tag_name", "merged_ids", F.coalesce("n_ratings", zero).alias("n_ratings"), F.coalesce("n_users", zero).alias("n_users")
    )

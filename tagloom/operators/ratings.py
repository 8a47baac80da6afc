"""Rating tables: validity, copies, per-pair state and descriptive stats.

A valid rating is present and finite.  Repeated rows and repeated
(user, tag) pairs each count unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.ratings import day_key, is_valid_rating, micros_between

RATING_COLUMNS = ["user_id", "tag_id", "rating", "rated_at", "ingested_at"]

VALID_RATINGS_SQL = "SELECT * FROM tag_ratings WHERE rating IS NOT NULL AND isfinite(rating)"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating(F.col("rating")))


DEDUPE_RATING_ROWS_SQL = """
SELECT user_id, tag_id, rating, rated_at, ingested_at, count(*) AS n_copies
FROM tag_ratings
GROUP BY ALL
"""


def dedupe_rating_rows(ratings: DataFrame) -> DataFrame:
    """One row per distinct rating row, with how often it was delivered.

    Grouping treats nulls as equal and NaN as equal to NaN.  The partial
    aggregation before the shuffle collapses re-deliveries map-side.
    """
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


RATING_STATS_PER_TAG_SQL = """
WITH dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
), stats AS (
  SELECT tag_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
         avg(rating) AS mean_rating
  FROM tag_ratings WHERE rating IS NOT NULL AND isfinite(rating)
  GROUP BY tag_id
)
SELECT s.tag_id, d.tag_name, s.n_ratings, s.n_users, s.mean_rating
FROM stats s LEFT JOIN dictionary d USING (tag_id)
"""


def rating_stats_per_tag(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per rated tag: valid ratings, distinct raters, mean rating and name."""
    stats = valid_ratings(ratings).groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    names = dictionary.select("tag_id", "tag_name")
    return stats.join(names, "tag_id", "left").select(
        "tag_id", "tag_name", "n_ratings", "n_users", "mean_rating"
    )


RATER_ACTIVITY_SQL = """
SELECT user_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND isfinite(rating)) AS n_valid,
       count(DISTINCT tag_id) FILTER (WHERE rating IS NOT NULL AND isfinite(rating)) AS n_tags,
       min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM tag_ratings
GROUP BY user_id
"""


def rater_activity(ratings: DataFrame) -> DataFrame:
    """Per account: all rows, valid rows, distinct valid tags, first and last time."""
    valid = is_valid_rating(F.col("rating"))
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.countDistinct(F.when(valid, F.col("tag_id"))).alias("n_tags"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


LATE_RATINGS_BY_DAY_SQL = """
SELECT strftime(rated_at, '%Y-%m-%d') AS day,
       count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', rated_at, ingested_at) > 86400000000) AS n_late,
       floor(max(date_diff('microsecond', rated_at, ingested_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM tag_ratings
WHERE rated_at IS NOT NULL
GROUP BY 1
"""


def late_ratings_by_day(ratings: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per rating day: rows, rows ingested more than a day late, largest delay."""
    delay = micros_between(F.col("rated_at"), F.col("ingested_at"))
    return (
        ratings.where(F.col("rated_at").isNotNull())
        .select(day_key(F.col("rated_at")).alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_delay") > late_after_seconds * 1_000_000, F.lit(1))).alias("n_late"),
            F.max("_delay").alias("_max_delay"),
        )
        .select(
            "day",
            "n_rows",
            "n_late",
            F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, tag_id, rating, rated_at, n_rows FROM (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, tag_id
                       ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn,
    count(*) OVER (PARTITION BY user_id, tag_id) AS n_rows
  FROM tag_ratings WHERE rating IS NOT NULL AND isfinite(rating)
) WHERE rn = 1
"""


def latest_rating_state(ratings: DataFrame) -> DataFrame:
    """Per (user, tag): the newest valid row as a struct, and the row count.

    The newest row is the largest (rated_at, ingested_at, rating), a null
    rated_at being older than any time.  Both parts merge associatively, so
    batches can be folded in any order.
    """
    return valid_ratings(ratings).groupBy("user_id", "tag_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("latest"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def reduce_latest_states(states: DataFrame) -> DataFrame:
    """One state per pair from the states of several batches (see :func:`latest_rating_state`)."""
    return states.groupBy("user_id", "tag_id").agg(
        F.max("latest").alias("latest"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, tag) with the number of rows seen."""
    return present_latest(latest_rating_state(ratings))


def present_latest(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", "tag_id", F.col("latest.rating").alias("rating"),
        F.col("latest.rated_at").alias("rated_at"), "n_rows",
    )


WRITE_RATINGS_BY_DAY_SQL = """
SELECT *, strftime(rated_at, '%Y-%m-%d') AS day FROM tag_ratings
"""


def with_day(ratings: DataFrame) -> DataFrame:
    """All rating rows with ``day`` = rated_at as 'yyyy-MM-dd' (null stays null)."""
    return ratings.withColumn("day", day_key(F.col("rated_at")))

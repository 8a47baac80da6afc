"""Tags on the rise: weekly gains in users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.ratings import day_key
from tagloom.operators.ratings import valid_ratings

TRENDING_TAGS_SQL = """
WITH dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
), users AS (
  SELECT date_trunc('week', rated_at)::DATE AS week, tag_id, count(DISTINCT user_id) AS n_users
  FROM tag_ratings JOIN dictionary USING (tag_id) WHERE isfinite(rating) AND rated_at IS NOT NULL GROUP BY ALL
), gains AS (
  SELECT u.*, coalesce(b.n_users, 0) AS n_users_before, u.n_users - coalesce(b.n_users, 0) AS gain
  FROM users u LEFT JOIN users b ON b.tag_id = u.tag_id AND b.week = u.week - 7 WHERE u.week > (SELECT min(week) FROM users)
)
SELECT strftime(week, '%Y-%m-%d') AS week,
       row_number() OVER (PARTITION BY week ORDER BY gain DESC, tag_id)::INTEGER AS rank, tag_id, tag_name, n_users, n_users_before, gain
FROM gains JOIN dictionary USING (tag_id) WHERE gain >= 1 QUALIFY rank <= 20
"""


def trending_tags(ratings: DataFrame, dictionary: DataFrame, k: int = 20) -> DataFrame:
    """The k tags of each week that gained the most users over the week before.

    Weeks start on Monday and are named by that day.  The earliest week has none
    before it and is left out.  Returns (week, rank, tag_id, tag_name, n_users,
    n_users_before, gain); ties go to the smaller id.
    """
    monday = F.date_trunc("week", "rated_at").cast("date")
    rated = valid_ratings(ratings).where(F.col("rated_at").isNotNull()).select(monday.alias("monday"), "tag_id", "user_id").distinct()
    users = rated.groupBy("monday", "tag_id").agg(F.count("*").alias("n_users")).join(dictionary.select("tag_id", "tag_name"), "tag_id")
    by_week = Window.partitionBy("tag_id").orderBy("monday")
    last = F.lag(F.struct("monday", "n_users")).over(by_week)
    before = F.when(last["monday"] == F.date_sub("monday", 7), last["n_users"]).otherwise(0)
    gains = users.withColumn("n_users_before", before).withColumn("gain", F.col("n_users") - F.col("n_users_before"))
    first = users.agg(F.min("monday").alias("first"))
    best = Window.partitionBy("monday").orderBy(F.desc("gain"), "tag_id")
    return (
        gains.join(F.broadcast(first), F.col("monday") > F.col("first")).where("gain >= 1")  # one row
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(day_key(F.col("monday")).alias("week"), "rank", "tag_id", "tag_name", "n_users", "n_users_before", "gain")
    )

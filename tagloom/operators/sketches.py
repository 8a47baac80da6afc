"""Cheap estimates over large tables: distinct reach, percentiles and heavy
hitters.  All aggregate partially on every partition before the shuffle, so
a hot tag never lands whole on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ratings import valid_ratings


def approx_tag_reach(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per tag.

    Uses Spark's DataSketches HLL sketch: small tags keep an exact list of
    hashed users, large tags a fixed-size sketch (2^14 slots, relative
    standard error about 0.8%), and sketches of partitions are merged, so a
    hot tag never gathers its users in one place.
    """
    return valid_ratings(ratings).groupBy("tag_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users")
    )


def approx_post_count_percentiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n_names and approximate p50, p90 and p99 of the post count per name.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most n / ``accuracy``.
    """
    return counts.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.percentile_approx("post_count", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select(
        "n_names",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p90"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


HEAVY_HITTER_TAGS_SQL = """
WITH v AS (SELECT tag_id FROM tag_ratings WHERE rating IS NOT NULL AND isfinite(rating)),
c AS (SELECT tag_id, count(*) AS approx_count FROM v GROUP BY tag_id)
SELECT tag_id, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT count(*) FROM v)
"""


def heavy_hitter_tags(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of all valid ratings, with their counts.

    The counts are exact; the total is the sum of the per-tag counts, taken
    as a scalar subquery over the same aggregated exchange, so the ratings
    are scanned and shuffled once.
    """
    counts = valid_ratings(ratings).groupBy("tag_id").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total)

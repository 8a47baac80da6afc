"""Recommendations from saved factors without retraining.

Fold-in: a seed user whose only rating is ``r`` on tag ``s`` gets, in the
regularised least-squares step of ALS, the vector x = r y_s / (|y_s|^2 + lambda),
so the predicted score of tag t is r (y_s . y_t) / (|y_s|^2 + lambda).  The
ranking is therefore by inner product with the seed's factors, and one model
answers every seed.  Distinct seeds are scored once and the answers joined
back to the requests, so a hashtag asked for by a third of all requests costs
no more than any other.

Users with several ratings are folded in by solving their normal equations,
(Y'Y + lambda n_u I) x = Y'r, summed per user on the JVM side and solved
in vectorised batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions.vectors import dot, squared_norm
from tagloom.operators.resolve import RESOLVED_REQUESTS_SQL
from tagloom.operators.topk import top_k_inner_product
from tagloom.session import default_parallelism

# Ratings whose normal equations are summed by one task.
RATINGS_PER_TASK = 500_000


def candidate_tags(dictionary: DataFrame, tag_factors: DataFrame) -> DataFrame:
    """Dictionary tags that have factors: (item_id, ivec)."""
    f = tag_factors.select(F.col("id").alias("tag_id"), F.col("features").alias("ivec"))
    return dictionary.select("tag_id").join(f, "tag_id").select(F.col("tag_id").alias("item_id"), "ivec")


def related_for_seed_tags(
    spark: SparkSession,
    seed_tags: DataFrame,
    dictionary: DataFrame,
    tag_factors: DataFrame,
    k: int = 20,
    seed_rating: float = 3.0,
    reg_param: float = 0.01,
    rank: int = 8,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Top-k related dictionary tags per distinct seed tag.

    ``candidates`` may pass :func:`candidate_tags` already materialised (it
    is then not written again).

    Returns (seed_tag_id, rank, tag_id, tag_name, score); seeds without
    factors give no rows and the seed itself is never returned.
    """
    f = tag_factors.select(F.col("id").alias("qid"), F.col("features").alias("qvec"))
    queries = (
        seed_tags.select(F.col("tag_id").alias("qid")).distinct()
        .join(f, "qid")
        .withColumn("den", squared_norm(F.col("qvec"), rank) + F.lit(reg_param))
        .withColumn("self_id", F.col("qid"))
    )
    top = top_k_inner_product(
        spark, queries, candidates if candidates is not None else candidate_tags(dictionary, tag_factors),
        k, rank, numerator=float(seed_rating), items_materialized=candidates is not None,
    )
    names = dictionary.select(F.col("tag_id").alias("item_id"), "tag_name")
    return top.join(names, "item_id").select(
        F.col("qid").alias("seed_tag_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item_id").alias("tag_id"),
        "tag_name",
        "score",
    )


def related_for_one_tag(
    dictionary: DataFrame, tag_factors: DataFrame, seed_tag_id: int, k: int = 20, seed_rating: float = 3.0,
    reg_param: float = 0.01, rank: int = 8,
) -> DataFrame:
    """(rank, tag_id, tag_name, score) of one seed tag, without writing or
    blocking anything: the tag's vector is a literal in a single scan.

    A seed without factors gives no rows."""
    seed = tag_factors.where(F.col("id") == seed_tag_id).select("features").first()
    vector = [0.0] * rank if seed is None else [float(v) for v in seed["features"]]
    literal = F.array(*map(F.lit, vector))
    candidates = candidate_tags(dictionary, tag_factors).where(F.lit(seed is not None) & (F.col("item_id") != seed_tag_id))
    score = F.lit(float(seed_rating)) * dot(F.col("ivec"), literal, rank) / (squared_norm(literal, rank) + F.lit(reg_param))
    top = candidates.select("item_id", score.alias("score")).orderBy(F.desc("score"), F.asc("item_id")).limit(k)
    # ``top`` holds at most k rows, so the unpartitioned window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("item_id"))))
    names = dictionary.select(F.col("tag_id").alias("item_id"), "tag_name")
    return ranked.join(names, "item_id").select("rank", F.col("item_id").alias("tag_id"), "tag_name", "score")


def related_tags_for_requests(
    spark: SparkSession,
    resolved: DataFrame,
    dictionary: DataFrame,
    tag_factors: DataFrame,
    k: int = 20,
    seed_rating: float = 3.0,
    reg_param: float = 0.01,
    rank: int = 8,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """(request_id, rank, tag_id, tag_name, score) for every resolved request."""
    seeds = resolved.where(F.col("tag_id").isNotNull()).select("request_id", "tag_id")
    related = related_for_seed_tags(
        spark, seeds, dictionary, tag_factors, k, seed_rating, reg_param, rank, candidates
    )
    return seeds.withColumnRenamed("tag_id", "seed_tag_id").join(related, "seed_tag_id").select(
        "request_id", "rank", "tag_id", "tag_name", "score"
    )


def as_tag_lists(related: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per ``key`` with its tag names in rank order, the shape of a
    recommendation service response.  Each list holds at most k names."""
    return related.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("rank", "tag_name"))).alias("_ranked")
    ).select(key, F.col("_ranked.tag_name").alias("tags"))


def recommend_for_users(
    spark: SparkSession,
    user_factors: DataFrame,
    dictionary: DataFrame,
    tag_factors: DataFrame,
    rated_pairs: DataFrame,
    k: int = 20,
    rank: int = 8,
) -> DataFrame:
    """(user_id, rank, tag_id, tag_name, prediction): the k best unrated tags.

    ``rated_pairs`` (user_id, tag_id) are excluded however many there are.
    """
    queries = user_factors.select(F.col("id").alias("qid"), F.col("features").alias("qvec"))
    exclusions = rated_pairs.select(F.col("user_id").alias("qid"), F.col("tag_id").alias("item_id"))
    top = top_k_inner_product(
        spark, queries, candidate_tags(dictionary, tag_factors), k, rank, exclusions=exclusions
    )
    names = dictionary.select(F.col("tag_id").alias("item_id"), "tag_name")
    return top.join(names, "item_id").select(
        F.col("qid").alias("user_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item_id").alias("tag_id"),
        "tag_name",
        F.col("dot").alias("prediction"),
    )


def recommend_for_new_users(
    spark: SparkSession,
    ratings: DataFrame,
    user_factors: DataFrame,
    dictionary: DataFrame,
    tag_factors: DataFrame,
    k: int = 20,
    reg_param: float = 0.01,
    rank: int = 8,
) -> DataFrame:
    """The k best unrated tags of users the saved model does not know.

    Users with valid ratings but no ``user_factors`` row are folded in from
    their ratings and the saved tag factors (:func:`fold_in_user_vectors`),
    then scored like saved users; every tag they rated is excluded.
    Returns (user_id, rank, tag_id, tag_name, prediction).
    """
    known = user_factors.select(F.col("id").alias("user_id"))
    new_ratings = ratings.join(known, "user_id", "left_anti")
    valid = new_ratings.where(
        F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") != F.lit(float("inf")))
    )
    vectors = fold_in_user_vectors(valid, tag_factors, reg_param, rank).select(
        F.col("user_id").alias("id"), "features"
    )
    return recommend_for_users(
        spark, vectors, dictionary, tag_factors, new_ratings.select("user_id", "tag_id"), k, rank
    )


def _pair_index(rank: int):
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def normal_equations(ratings: DataFrame, factors: DataFrame, key: str, other: str,
                     rank: int) -> DataFrame:
    """Per ``key``: n, the upper triangle of Y'Y and Y'r over its ratings.

    ``ratings`` has (key, other, rating); ``factors`` has (id, features) for
    the ``other`` side.  Rows whose ``other`` id has no factors are skipped.
    The sums of an id take several times the room of a rating, and most ids have
    few ratings.  So the ratings are brought together first and summed after it,
    in enough tasks that each holds the sums of few ids.
    """
    tasks = max(default_parallelism(ratings.sparkSession), -(-ratings.count() // RATINGS_PER_TASK))
    y = factors.select(F.col("id").alias(other), F.col("features").alias("_y"))
    joined = ratings.select(key, other, "rating").join(y, other).select(key, "rating", "_y").repartition(tasks, key)
    yi = [F.col("_y").getItem(i).cast("double") for i in range(rank)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(yi[i] * yi[j]).alias(f"a_{i}_{j}") for i, j in _pair_index(rank)]
    aggs += [F.sum(yi[i] * F.col("rating")).alias(f"b_{i}") for i in range(rank)]
    return joined.groupBy(key).agg(*aggs)


def solve_normal_equations(equations: DataFrame, key: str, reg_param: float, rank: int,
                           out_type: str = "double") -> DataFrame:
    """Solve (A + reg * n * I) x = b per row in vectorised batches.

    Returns (key, features ARRAY<out_type>, n_ratings).
    """
    pairs = _pair_index(rank)
    elem = T.DoubleType() if out_type == "double" else T.FloatType()
    schema = T.StructType([
        T.StructField(key, T.LongType()),
        T.StructField("features", T.ArrayType(elem)),
        T.StructField("n_ratings", T.LongType()),
    ])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = pdf["n"].to_numpy(np.float64)
            a = np.zeros((len(pdf), rank, rank))
            for i, j in pairs:
                v = pdf[f"a_{i}_{j}"].to_numpy(np.float64)
                a[:, i, j] = v
                a[:, j, i] = v
            a += (reg_param * n)[:, None, None] * np.eye(rank)[None, :, :]
            b = np.stack([pdf[f"b_{i}"].to_numpy(np.float64) for i in range(rank)], axis=1)
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            if out_type != "double":
                x = x.astype(np.float32)
            yield pd.DataFrame({
                key: pdf[key].to_numpy(np.int64),
                "features": list(x),
                "n_ratings": pdf["n"].to_numpy(np.int64),
            })

    return equations.mapInPandas(solve, schema)


def fold_in_user_vectors(ratings: DataFrame, tag_factors: DataFrame, reg_param: float = 0.01,
                         rank: int = 8) -> DataFrame:
    """(user_id, features ARRAY<DOUBLE>, n_ratings) from ratings and tag factors."""
    eq = normal_equations(ratings, tag_factors, "user_id", "tag_id", rank)
    return solve_normal_equations(eq, "user_id", reg_param, rank)


# Brute-force DuckDB forms of the fold-in queries: every (seed, candidate)
# pair is scored and ranked.  Only usable at small scale; used as checks.
_FOLD_IN_BASE_SQL = """
dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
), cand AS (
  SELECT d.tag_id, d.tag_name, f.features::DOUBLE[] AS y
  FROM dictionary d JOIN tag_factors f ON d.tag_id = f.id
)"""

RELATED_TAGS_FIXED_MODEL_SQL = f"""
WITH resolved AS ({RESOLVED_REQUESTS_SQL}), {_FOLD_IN_BASE_SQL},
seeds AS (
  SELECT r.request_id, r.tag_id AS seed, f.features::DOUBLE[] AS ys
  FROM resolved r JOIN tag_factors f ON r.tag_id = f.id
), scored AS (
  SELECT s.request_id, c.tag_id, c.tag_name,
         3.0 * list_dot_product(s.ys, c.y) / (list_dot_product(s.ys, s.ys) + 0.01) AS score
  FROM seeds s JOIN cand c ON c.tag_id <> s.seed
)
SELECT request_id, rank::INTEGER AS rank, tag_id, tag_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, tag_id) AS rank FROM scored
) WHERE rank <= 20
"""

RECOMMEND_ALL_TAGS_FIXED_MODEL_SQL = f"""
WITH {_FOLD_IN_BASE_SQL},
scored AS (
  SELECT s.tag_id AS seed_tag_id, c.tag_id, c.tag_name,
         3.0 * list_dot_product(s.y, c.y) / (list_dot_product(s.y, s.y) + 0.01) AS score
  FROM cand s JOIN cand c ON c.tag_id <> s.tag_id
)
SELECT seed_tag_id, rank::INTEGER AS rank, tag_id, tag_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_tag_id ORDER BY score DESC, tag_id) AS rank FROM scored
) WHERE rank <= 20
"""

RECOMMEND_FOR_USERS_FIXED_MODEL_SQL = f"""
WITH {_FOLD_IN_BASE_SQL},
rated AS (SELECT DISTINCT user_id, tag_id FROM tag_ratings),
scored AS (
  SELECT u.id AS user_id, c.tag_id, c.tag_name,
         list_dot_product(u.features::DOUBLE[], c.y) AS prediction
  FROM user_factors u CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.id AND r.tag_id = c.tag_id)
)
SELECT user_id, rank::INTEGER AS rank, tag_id, tag_name, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, tag_id) AS rank FROM scored
) WHERE rank <= 20
"""

RELATED_TAG_LISTS_SQL = f"""
SELECT request_id, list(tag_name ORDER BY rank) AS tags
FROM ({RELATED_TAGS_FIXED_MODEL_SQL})
GROUP BY request_id
"""

"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``tag_ratings.parquet``, ``hashtags.parquet``, ...) and returns the result
as a DataFrame.  They are thin: they read the tables and chain operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import codes as codes_ops
from tagloom.operators import dictionary as dict_ops
from tagloom.operators import foldin, liked_together, popularity, profiles, ranking_quality, ratings as rating_ops, resolve, scoring, sketches
from tagloom.operators import answers, merge_tags, spelling, trends
from tagloom.operators.foldin import RELATED_TAGS_FIXED_MODEL_SQL
from tagloom.operators.popularity import EXPLODE_RECOMMENDATIONS_SQL, POST_COUNT_SQL
from tagloom.operators import split as split_ops
from tagloom.plans import model as model_plans
from tagloom.plans import recommend as rec_plans
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources import csv_lines
from tagloom.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _dictionary(spark, tables_dir):
    return dict_ops.tag_dictionary(_t(spark, tables_dir, "hashtags"))


def _resolved(spark, tables_dir):
    return resolve.resolve_requests(_t(spark, tables_dir, "tag_requests"), _dictionary(spark, tables_dir))


def _test_rows(spark, tables_dir):
    return split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings")).where(~F.col("is_train")).select(
        "user_id", "tag_id", "rating"
    )


EXPORT_RECOMMENDATION_LINES_SQL = (
    "SELECT request_id, rank, '(' || tag_id || ',' || tag_name || ')' AS line FROM ("
    + RELATED_TAGS_FIXED_MODEL_SQL + ")"
)

POPULAR_RELATED_TAGS_SQL = f"""
WITH related AS ({RELATED_TAGS_FIXED_MODEL_SQL}),
counts AS (SELECT tag_name, max({POST_COUNT_SQL}) AS post_count FROM tag_media GROUP BY tag_name),
kept AS (
  SELECT r.request_id, r.tag_id, r.tag_name, coalesce(c.post_count, 0) AS post_count
  FROM related r LEFT JOIN counts c ON r.tag_name = c.tag_name
  WHERE coalesce(c.post_count, 0) >= 50
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY post_count DESC, tag_name, tag_id)::INTEGER
         AS popularity_rank,
       tag_id, tag_name, post_count
FROM kept
"""

POPULAR_TAGS_FOR_HASHTAG_SQL = f"""
WITH tag_requests AS (SELECT 1::BIGINT AS request_id, 'daily' AS hashtag)
SELECT popularity_rank, tag_id, tag_name, post_count FROM ({POPULAR_RELATED_TAGS_SQL})
"""

POPULAR_RELATED_TAGS_BY_CLIENT_SQL = f"""
WITH shown AS ({POPULAR_RELATED_TAGS_SQL}),
labelled AS ({codes_ops.DECODE_LABELS_SQL}),
requests AS (SELECT client_label, count(*) AS n FROM labelled GROUP BY client_label)
SELECT l.client_label, s.tag_id, any_value(s.tag_name) AS tag_name, any_value(s.post_count) AS post_count,
       count(*) AS n_requests, count(*) / any_value(r.n) AS share
FROM shown s JOIN labelled l USING (request_id) JOIN requests r ON r.client_label IS NOT DISTINCT FROM l.client_label
GROUP BY l.client_label, s.tag_id
"""

TAGS_TO_FETCH_SQL = f"""
WITH lists AS (
  SELECT DISTINCT 'response' AS kind, response_id AS id, tag_name FROM ({EXPLODE_RECOMMENDATIONS_SQL})
  UNION ALL SELECT DISTINCT 'request', request_id, tag_name FROM ({RELATED_TAGS_FIXED_MODEL_SQL})
), fetched AS (
  SELECT tag_name, bool_or({popularity.COUNT_KNOWN_SQL}) AS known, count(*) AS n, max(fetched_at) AS last_fetched_at
  FROM tag_media GROUP BY tag_name
)
SELECT l.tag_name, count(*) AS n_lists, coalesce(any_value(f.n), 0) AS n_documents,
       any_value(f.last_fetched_at) AS last_fetched_at
FROM lists l LEFT JOIN fetched f ON f.tag_name = l.tag_name
WHERE l.tag_name <> '' AND NOT coalesce(f.known, false)
GROUP BY l.tag_name
"""

SERVICE_MODEL_AGREEMENT_SQL = f"""
WITH items AS ({EXPLODE_RECOMMENDATIONS_SQL}),
related AS ({RELATED_TAGS_FIXED_MODEL_SQL}),
responses AS (
  SELECT response_id, request_id FROM service_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
),
svc AS (SELECT DISTINCT response_id, request_id, tag_name FROM items),
mdl AS (SELECT DISTINCT request_id, tag_name FROM related)
SELECT r.response_id, r.request_id,
  (SELECT count(*) FROM svc s WHERE s.response_id = r.response_id) AS n_service,
  (SELECT count(*) FROM related m WHERE m.request_id = r.request_id) AS n_model,
  (SELECT count(*) FROM svc s JOIN mdl m ON s.request_id = m.request_id AND s.tag_name = m.tag_name
   WHERE s.response_id = r.response_id) AS n_common
FROM responses r
"""

RESPONSE_STATUS_SUMMARY_SQL = """
WITH labels AS (
  SELECT value, arg_max(label, ord) AS label FROM code_lists WHERE list_name = 'http' GROUP BY value
)
SELECT s.http_status, l.label AS status_label, count(*) AS n_responses,
       count(*) FILTER (WHERE CASE WHEN json_valid(s.body) THEN json_type(s.body) END = 'ARRAY') AS n_usable
FROM service_responses s LEFT JOIN labels l ON s.http_status = l.value
GROUP BY s.http_status, l.label
"""


# ---- ratings -------------------------------------------------------------

def rating_stats_per_tag(spark, tables_dir):
    return rating_ops.rating_stats_per_tag(_t(spark, tables_dir, "tag_ratings"), _dictionary(spark, tables_dir))


def rater_activity(spark, tables_dir):
    return rating_ops.rater_activity(_t(spark, tables_dir, "tag_ratings"))


def dedupe_rating_rows(spark, tables_dir):
    return rating_ops.dedupe_rating_rows(_t(spark, tables_dir, "tag_ratings"))


def late_ratings_by_day(spark, tables_dir):
    return rating_ops.late_ratings_by_day(_t(spark, tables_dir, "tag_ratings"))


def latest_rating_per_pair(spark, tables_dir):
    return rating_ops.latest_rating_per_pair(_t(spark, tables_dir, "tag_ratings"))


def write_ratings_by_day(spark, tables_dir):
    return rating_ops.with_day(_t(spark, tables_dir, "tag_ratings"))


def approx_tag_reach(spark, tables_dir):
    return sketches.approx_tag_reach(_t(spark, tables_dir, "tag_ratings"))


def heavy_hitter_tags(spark, tables_dir):
    return sketches.heavy_hitter_tags(_t(spark, tables_dir, "tag_ratings"))


def split_ratings(spark, tables_dir):
    return split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings"))


def tags_liked_together(spark, tables_dir):
    """For each tag the 20 tags most often liked by the same users."""
    dictionary = _dictionary(spark, tables_dir)
    liked = liked_together.liked_tags(_t(spark, tables_dir, "tag_ratings"), dictionary)
    return liked_together.tags_liked_together(liked, dictionary)


def trending_tags(spark, tables_dir):
    """The 20 tags of each week that gained the most users."""
    return trends.trending_tags(_t(spark, tables_dir, "tag_ratings"), _dictionary(spark, tables_dir))


def backtest_by_month(spark, tables_dir):
    """The model's error on each month, learnt from what came before it."""
    from tagloom.plans import backtest

    return backtest.backtest_by_month(spark, _t(spark, tables_dir, "tag_ratings"))


def unseen_test_ids(spark, tables_dir):
    return split_ops.unseen_test_ids(split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings")))


# ---- uploads -------------------------------------------------------------

def ingest_rating_files(spark, tables_dir):
    return csv_lines.accepted_ratings(csv_lines.parse_rating_lines(_t(spark, tables_dir, "upload_lines")))


def rating_line_rejects(spark, tables_dir):
    return csv_lines.rejected(csv_lines.parse_rating_lines(_t(spark, tables_dir, "upload_lines")))


def ingest_tag_files(spark, tables_dir):
    return csv_lines.accepted_tags(csv_lines.parse_tag_lines(_t(spark, tables_dir, "upload_lines")))


def tag_line_rejects(spark, tables_dir):
    return csv_lines.rejected(csv_lines.parse_tag_lines(_t(spark, tables_dir, "upload_lines")))


# ---- dictionary and requests -------------------------------------------

def tag_dictionary(spark, tables_dir):
    return _dictionary(spark, tables_dir)


def upsert_tag_dictionary(spark, tables_dir):
    new = csv_lines.accepted_tags(csv_lines.parse_tag_lines(_t(spark, tables_dir, "upload_lines")))
    return dict_ops.upsert_tag_dictionary(_t(spark, tables_dir, "hashtags"), new)


def shared_tag_names(spark, tables_dir):
    return dict_ops.shared_tag_names(_dictionary(spark, tables_dir))


def renamed_tag_ids(spark, tables_dir):
    return dict_ops.renamed_tag_ids(_t(spark, tables_dir, "hashtags"))


def resolve_hashtags(spark, tables_dir):
    return resolve.resolve_hashtags(_t(spark, tables_dir, "tag_requests"), _dictionary(spark, tables_dir))


def seed_ratings(spark, tables_dir):
    return resolve.seed_ratings(_resolved(spark, tables_dir))


def unresolved_hashtags(spark, tables_dir):
    return resolve.unresolved_hashtags(_resolved(spark, tables_dir))


def suggest_tags_for_unresolved(spark, tables_dir):
    """The tag spelled most like each typed hashtag that matches none."""
    dictionary = _dictionary(spark, tables_dir)
    unresolved = resolve.unresolved_hashtags(resolve.resolve_requests(_t(spark, tables_dir, "tag_requests"), dictionary))
    return spelling.suggest_tags(unresolved, dictionary)


def answer_search_requests(spark, tables_dir):
    """Popular related tags of every request, misspelt and new tags included."""
    ensure_checkpoint_dir(spark)
    dictionary, factors = _dictionary(spark, tables_dir), _t(spark, tables_dir, "tag_factors")
    seeds = answers.request_seeds(_resolved(spark, tables_dir), suggest_tags_for_unresolved(spark, tables_dir)).checkpoint()
    # Related tags are only looked for where a request asks for them.
    asked = seeds.select("seed_tag_id").distinct()
    by_model = foldin.related_for_seed_tags(spark, asked.select(F.col("seed_tag_id").alias("tag_id")), dictionary, factors)
    new = asked.join(factors.select(F.col("id").alias("seed_tag_id")), "seed_tag_id", "left_anti")
    liked = liked_together.liked_tags(_t(spark, tables_dir, "tag_ratings"), dictionary)
    by_users = liked_together.tags_liked_together(liked, dictionary, seeds=new)
    counts = popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media"))
    return answers.answer_requests(seeds, by_model, by_users, factors, counts)


def merge_duplicate_tags(spark, tables_dir):
    """Tags that differ only in case, width, '#' or outer spaces, as one."""
    dictionary, ratings = _dictionary(spark, tables_dir), _t(spark, tables_dir, "tag_ratings")
    merged = merge_tags.merged_tag_ids(dictionary)
    return merge_tags.merged_tags(dictionary, merged, merge_tags.with_kept_ids(ratings, merged))


def decode_labels(spark, tables_dir):
    return codes_ops.decode_client_labels(_t(spark, tables_dir, "tag_requests"), _t(spark, tables_dir, "code_lists"))


def request_volume_by_client_day(spark, tables_dir):
    return resolve.request_volume_by_client_day(_resolved(spark, tables_dir), _t(spark, tables_dir, "code_lists"))


def response_status_summary(spark, tables_dir):
    resp = _t(spark, tables_dir, "service_responses")
    per_status = resp.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(popularity.is_json_array(F.col("body")), F.lit(1))).alias("n_usable"),
    )
    labelled = codes_ops.decode(per_status, "http_status", codes_ops.code_labels(_t(spark, tables_dir, "code_lists"), "http"), "status_label")
    return labelled.select("http_status", "status_label", "n_responses", "n_usable")


# ---- fixed model -----------------------------------------------------------

def predict_holdout_fixed_model(spark, tables_dir):
    return scoring.predict_pairs(
        _test_rows(spark, tables_dir), _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "tag_factors")
    ).select("user_id", "tag_id", "rating", "prediction")


def holdout_mse_fixed_model(spark, tables_dir):
    flagged = scoring.flag_scored(
        _test_rows(spark, tables_dir), _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "tag_factors")
    )
    return scoring.holdout_mse(flagged)


def holdout_mse_pair_join(spark, tables_dir):
    return scoring.holdout_mse_pair_join(
        _test_rows(spark, tables_dir), _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "tag_factors")
    )


def evaluate_recommendations(spark, tables_dir):
    return ranking_quality.evaluate_recommendations(
        spark, split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings")), _dictionary(spark, tables_dir),
        _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "tag_factors"),
    )


def related_tags_fixed_model(spark, tables_dir):
    return foldin.related_tags_for_requests(
        spark, _resolved(spark, tables_dir), _dictionary(spark, tables_dir), _t(spark, tables_dir, "tag_factors")
    )


def related_tag_lists(spark, tables_dir):
    return foldin.as_tag_lists(related_tags_fixed_model(spark, tables_dir))


def recommend_all_tags_fixed_model(spark, tables_dir):
    dictionary = _dictionary(spark, tables_dir)
    return foldin.related_for_seed_tags(
        spark, dictionary.select("tag_id"), dictionary, _t(spark, tables_dir, "tag_factors")
    )


def recommend_for_users_fixed_model(spark, tables_dir):
    ratings = _t(spark, tables_dir, "tag_ratings")
    return foldin.recommend_for_users(
        spark,
        _t(spark, tables_dir, "user_factors"),
        _dictionary(spark, tables_dir),
        _t(spark, tables_dir, "tag_factors"),
        ratings.select("user_id", "tag_id"),
    )


def recommend_for_new_users(spark, tables_dir):
    return foldin.recommend_for_new_users(
        spark,
        _t(spark, tables_dir, "tag_ratings"),
        _t(spark, tables_dir, "user_factors"),
        _dictionary(spark, tables_dir),
        _t(spark, tables_dir, "tag_factors"),
    )


def fold_in_user_vectors(spark, tables_dir):
    valid = rating_ops.valid_ratings(_t(spark, tables_dir, "tag_ratings"))
    return foldin.fold_in_user_vectors(valid, _t(spark, tables_dir, "tag_factors"))


def export_recommendation_lines(spark, tables_dir):
    related = related_tags_fixed_model(spark, tables_dir)
    return related.select(
        "request_id",
        "rank",
        F.concat(F.lit("("), F.col("tag_id").cast("string"), F.lit(","), F.col("tag_name"), F.lit(")")).alias("line"),
    )


def popular_related_tags(spark, tables_dir):
    related = related_tags_fixed_model(spark, tables_dir)
    counts = popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media"))
    ranked = popularity.rank_by_popularity(popularity.attach_post_counts(related, counts), "request_id")
    return ranked.select("request_id", "popularity_rank", "tag_id", "tag_name", "post_count")


def popular_tags_for_hashtag(spark, tables_dir, hashtag: str = "daily"):
    """Popular related tags of one typed hashtag, from the saved model."""
    dictionary = _dictionary(spark, tables_dir)
    request = spark.createDataFrame([(1, hashtag)], "request_id BIGINT, hashtag STRING")
    seed = resolve.resolve_hashtags(request, dictionary, unknown_tag_id=-1).first()["tag_id"]
    related = foldin.related_for_one_tag(dictionary, _t(spark, tables_dir, "tag_factors"), seed).withColumn("seed", F.lit(seed))
    counts = popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media"))
    return popularity.rank_by_popularity(popularity.attach_post_counts(related, counts), "seed").select(
        "popularity_rank", "tag_id", "tag_name", "post_count"
    )


def popular_related_tags_by_client(spark, tables_dir):
    return popularity.popular_tags_by_client(popular_related_tags(spark, tables_dir), decode_labels(spark, tables_dir))


def tags_to_fetch(spark, tables_dir):
    """Recommended tags, of the service or the saved model, to fetch next."""
    service = popularity.explode_recommendations(_t(spark, tables_dir, "service_responses"))
    lists = service.select("response_id", "tag_name").distinct().select("tag_name").unionAll(
        related_tags_fixed_model(spark, tables_dir).select("request_id", "tag_name").distinct().select("tag_name")
    )
    return popularity.tags_to_fetch(lists, _t(spark, tables_dir, "tag_media"))


def recommend_from_files(spark, tables_dir):
    """Popular related tags of every request, from uploaded lines alone."""
    lines = _t(spark, tables_dir, "upload_lines")
    return rec_plans.recommend_from_lines(
        spark, csv_lines.parse_rating_lines(lines), csv_lines.parse_tag_lines(lines),
        _t(spark, tables_dir, "tag_media"), _t(spark, tables_dir, "tag_requests"),
    ).tags


def service_model_agreement(spark, tables_dir):
    items = popularity.explode_recommendations(_t(spark, tables_dir, "service_responses"))
    responses = (
        _t(spark, tables_dir, "service_responses")
        .where((F.col("http_status") == 200) & popularity.is_json_array(F.col("body")))
        .select("response_id", "request_id")
    )
    model = related_tags_fixed_model(spark, tables_dir)
    n_model = model.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_model"))
    service_names = items.select("response_id", "request_id", "tag_name").distinct()
    model_names = model.select("request_id", "tag_name").distinct()
    n_service = service_names.groupBy("response_id").agg(F.count(F.lit(1)).alias("n_service"))
    n_common = (
        service_names.join(model_names, ["request_id", "tag_name"])
        .groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    return (
        responses.join(n_service, "response_id", "left")
        .join(n_model, "request_id", "left")
        .join(n_common, "response_id", "left")
        .select(
            "response_id",
            "request_id",
            F.coalesce("n_service", F.lit(0)).cast("bigint").alias("n_service"),
            F.coalesce("n_model", F.lit(0)).cast("bigint").alias("n_model"),
            F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
        )
    )


# ---- media and popularity -------------------------------------------------

def extract_post_counts(spark, tables_dir):
    return popularity.extract_post_counts(_t(spark, tables_dir, "tag_media"))


def load_post_counts(spark, tables_dir):
    return popularity.load_post_counts(_t(spark, tables_dir, "tag_media"))


def media_payload_quality(spark, tables_dir):
    return popularity.media_payload_quality(_t(spark, tables_dir, "tag_media"))


def post_count_history_by_day(spark, tables_dir):
    return popularity.post_count_history_by_day(_t(spark, tables_dir, "tag_media"))


def upsert_post_counts(spark, tables_dir):
    return popularity.upsert_post_counts(_t(spark, tables_dir, "tag_media"))


def approx_post_count_percentiles(spark, tables_dir):
    return sketches.approx_post_count_percentiles(popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media")))


def explode_recommendations(spark, tables_dir):
    return popularity.explode_recommendations(_t(spark, tables_dir, "service_responses"))


def popular_recommendations(spark, tables_dir):
    items = popularity.explode_recommendations(_t(spark, tables_dir, "service_responses"))
    counts = popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media"))
    return popularity.popular_recommendations(items, counts)


def most_posted_tags(spark, tables_dir):
    counts = popularity.post_counts_by_name(_t(spark, tables_dir, "tag_media"))
    return popularity.most_posted_tags(_dictionary(spark, tables_dir), counts)


# ---- profiles ----------------------------------------------------------------

def validate_profiles(spark, tables_dir):
    return profiles.validate_profiles(_t(spark, tables_dir, "profiles"))


def serve_profiles_json(spark, tables_dir):
    return profiles.profiles_json(profiles.validate_profiles(_t(spark, tables_dir, "profiles")))


# ---- trained model -----------------------------------------------------------

def train_factor_model(spark, tables_dir):
    train = split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings")).where("is_train").select("user_id", "tag_id", "rating")
    return model_plans.factor_table(model_plans.fit_factor_model(spark, train))


def evaluate_holdout(spark, tables_dir):
    return model_plans.evaluate_holdout(spark, _t(spark, tables_dir, "tag_ratings"))


def recommend_for_hashtag(spark, tables_dir, hashtag: str = "daily"):
    return rec_plans.recommend_for_hashtag(
        spark, _t(spark, tables_dir, "tag_ratings"), _t(spark, tables_dir, "hashtags"), hashtag
    )


def related_tags_batch(spark, tables_dir):
    return rec_plans.related_tags_batch(
        spark, _t(spark, tables_dir, "tag_ratings"), _t(spark, tables_dir, "hashtags"),
        _t(spark, tables_dir, "tag_requests"),
    )


def tune_factor_model(spark, tables_dir):
    from tagloom.plans import training

    return training.tune_factor_model(spark, _t(spark, tables_dir, "tag_ratings"))


def train_factor_model_resumable(spark, tables_dir, state_path: str | None = None):
    """Factors of a training that goes on from ``state_path`` after a stop;
    without one it starts anew in a work folder of its own."""
    from tagloom.plans import training
    from tagloom.session import new_work_path

    train = split_ops.split_ratings(_t(spark, tables_dir, "tag_ratings")).where("is_train").select("user_id", "tag_id", "rating")
    model = training.train_resumable(spark, train, state_path or new_work_path(spark, "train_factor_model_resumable"))
    return model_plans.factor_table(model)


def challenge_saved_model(spark, tables_dir, models_path: str | None = None):
    """Compare the saved model with a new one, published only if it is better.

    The saved model is the one last published at ``models_path``, or that of
    the tables if there is none.  Without ``models_path`` the new factors go to
    a work folder of this run.
    """
    from tagloom import defaults
    from tagloom.plans import challenge, jobs
    from tagloom.session import new_work_path

    models_path = models_path or new_work_path(spark, "challenge_saved_model")
    saved = jobs.read_factor_model(spark, models_path) or model_plans.FactorModel(
        _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "tag_factors"), defaults.RANK, defaults.REG_PARAM
    )
    return challenge.challenge_saved_model(spark, _t(spark, tables_dir, "tag_ratings"), saved, models_path)


def nightly_model_refresh(spark, tables_dir):
    from tagloom.plans import nightly
    from tagloom.session import new_work_path

    paths = nightly.refresh(spark, tables_dir, new_work_path(spark, "nightly_model_refresh"))
    return spark.read.parquet(paths["related_tags"])

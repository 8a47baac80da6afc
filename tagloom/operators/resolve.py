"""Resolving typed hashtags to tag ids, and the seed ratings they become.

A request's token is its first run of non-white-space characters.  It
matches a dictionary name exactly (case-sensitive, '#' kept, no
normalisation); a name held by several ids resolves to the smallest id.
Unknown hashtags stay unresolved instead of silently becoming tag 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.ratings import day_key
from tagloom.functions.text import FIRST_TOKEN_PATTERN
from tagloom.functions.text import first_token
from tagloom.operators.codes import code_labels
from tagloom.operators.dictionary import ids_by_name

# DuckDB form of the token and of the dictionary lookup by name.
TOKEN_SQL = f"nullif(regexp_extract(hashtag, '{FIRST_TOKEN_PATTERN}', 0), '')"
RESOLVED_REQUESTS_SQL = f"""
WITH dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
), by_name AS (
  SELECT tag_name, min(tag_id) AS tag_id FROM dictionary GROUP BY tag_name
), tokens AS (
  SELECT *, {TOKEN_SQL} AS token FROM tag_requests
)
SELECT t.*, b.tag_id FROM tokens t LEFT JOIN by_name b ON t.token = b.tag_name
"""


def resolve_requests(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``token`` and the resolved ``tag_id`` (null when unknown) to requests."""
    names = ids_by_name(dictionary).select(
        F.col("tag_name").alias("_name"), F.col("tag_id")
    )
    with_token = requests.withColumn("token", first_token(F.col("hashtag")))
    return with_token.join(names, with_token["token"] == names["_name"], "left").drop("_name")


RESOLVE_HASHTAGS_SQL = "SELECT request_id, token, tag_id FROM (" + RESOLVED_REQUESTS_SQL + ")"


def resolve_hashtags(requests: DataFrame, dictionary: DataFrame, unknown_tag_id=None) -> DataFrame:
    """(request_id, token, tag_id) per request.

    ``unknown_tag_id`` replaces an unresolved id; 0 restores the old fallback
    in which unknown hashtags were treated as tag 0.
    """
    resolved = resolve_requests(requests, dictionary)
    tag_id = F.col("tag_id")
    if unknown_tag_id is not None:
        tag_id = F.coalesce(tag_id, F.lit(unknown_tag_id).cast("bigint"))
    return resolved.select("request_id", "token", tag_id.alias("tag_id"))


SEED_RATINGS_SQL = (
    "SELECT request_id, -request_id AS user_id, tag_id, 3.0::DOUBLE AS rating FROM ("
    + RESOLVED_REQUESTS_SQL + ") WHERE tag_id IS NOT NULL"
)


def seed_ratings(resolved: DataFrame, seed_rating: float = 3.0) -> DataFrame:
    """One synthetic rating per resolved request: user ``-request_id`` rates
    the resolved tag.  Request ids are positive, so seeds never collide with
    real users."""
    return resolved.where(F.col("tag_id").isNotNull()).select(
        "request_id",
        (-F.col("request_id")).alias("user_id"),
        "tag_id",
        F.lit(float(seed_rating)).alias("rating"),
    )


UNRESOLVED_HASHTAGS_SQL = (
    "SELECT token, count(*) AS n_requests, min(requested_at) AS first_requested_at, "
    "max(requested_at) AS last_requested_at FROM ("
    + RESOLVED_REQUESTS_SQL + ") WHERE token IS NOT NULL AND tag_id IS NULL GROUP BY token"
)


def unresolved_hashtags(resolved: DataFrame) -> DataFrame:
    """Tokens that match no tag, with how often and when they were asked for."""
    return (
        resolved.where(F.col("token").isNotNull() & F.col("tag_id").isNull())
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


REQUEST_VOLUME_BY_CLIENT_DAY_SQL = """
WITH labels AS (
  SELECT value, arg_max(label, ord) AS label
  FROM code_lists WHERE list_name = 'client' GROUP BY value
), resolved AS (
""" + RESOLVED_REQUESTS_SQL + """
)
SELECT strftime(r.requested_at, '%Y-%m-%d') AS day, l.label AS client_label,
       count(*) AS n_requests, count(r.tag_id) AS n_resolved
FROM resolved r LEFT JOIN labels l ON r.client_code = l.value
GROUP BY 1, 2
"""


def request_volume_by_client_day(resolved: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Requests and resolved requests per (day, client label)."""
    labels = code_labels(code_lists, "client").select(
        F.col("value").alias("_value"), F.col("label").alias("client_label")
    )
    per_code = (
        resolved.select(
            day_key(F.col("requested_at")).alias("day"),
            "client_code",
            F.col("tag_id").isNotNull().cast("int").alias("_resolved"),
        )
        .groupBy("day", "client_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_resolved").alias("r"))
    )
    # Aggregating per code first keeps the join to the labels tiny; several
    # codes may share a label, so a second aggregation merges them.
    return (
        per_code.join(labels, per_code["client_code"] == labels["_value"], "left")
        .groupBy("day", "client_label")
        .agg(
            F.sum("n").cast("bigint").alias("n_requests"),
            F.sum("r").cast("bigint").alias("n_resolved"),
        )
    )

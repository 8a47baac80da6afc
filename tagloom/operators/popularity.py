"""Post counts of tags and popularity ranking of recommended tags.

A recommendation is useful when its tag is popular: the client keeps tags
with at least 50 posts and lists the most posted first.  Post counts come
from fetched media documents; one tag name may have several documents over
time, so counts are reduced to one value per name before any join, and a
name without a document counts 0 posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.media import count_from_variant, count_variant, kind_from_parsed, strict_json
from tagloom.functions.ratings import day_key

# DuckDB form of the count rules, over a view with a ``payload`` column.
_COUNT_PATH = "'$.data.hashtag.edgeHashtagToMedia.count'"
POST_COUNT_SQL = f"""
coalesce(CASE
  WHEN payload IS NULL OR NOT json_valid(payload) THEN 0
  WHEN json_type(payload, {_COUNT_PATH}) IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(payload, {_COUNT_PATH}) AS BIGINT)
  WHEN json_type(payload, {_COUNT_PATH}) = 'DOUBLE'
    THEN TRY_CAST(trunc(json_extract(payload, {_COUNT_PATH})::DOUBLE) AS BIGINT)
  WHEN json_type(payload, {_COUNT_PATH}) = 'VARCHAR'
       AND regexp_full_match(json_extract_string(payload, {_COUNT_PATH}), '[0-9]+')
    THEN TRY_CAST(json_extract_string(payload, {_COUNT_PATH}) AS BIGINT)
END, 0)
"""

EXTRACT_POST_COUNTS_SQL = f"SELECT tag_name, fetched_at, {POST_COUNT_SQL} AS post_count FROM tag_media"


def extract_post_counts(media: DataFrame) -> DataFrame:
    """(tag_name, fetched_at, post_count) per document, 0 when unreadable.

    Rows that hold a ``post_count`` already, as read from JSON files, keep it.
    """
    if "post_count" in media.columns:
        return media.select("tag_name", "fetched_at", "post_count")
    parsed = media.select("tag_name", "fetched_at", count_variant(F.col("payload")).alias("_count"))
    return parsed.select("tag_name", "fetched_at", count_from_variant(F.col("_count")).alias("post_count"))


LOAD_POST_COUNTS_SQL = f"""
SELECT tag_name, max({POST_COUNT_SQL}) AS post_count, count(*) AS n_documents,
       max(fetched_at) AS last_fetched_at
FROM tag_media GROUP BY tag_name
"""


def load_post_counts(media: DataFrame) -> DataFrame:
    """One row per exact tag name: largest count, documents, last fetch."""
    return extract_post_counts(media).groupBy("tag_name").agg(
        F.max("post_count").alias("post_count"),
        F.count(F.lit(1)).alias("n_documents"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def post_counts_by_name(media: DataFrame) -> DataFrame:
    """(tag_name, post_count): the lookup the popularity filter joins to."""
    return extract_post_counts(media).groupBy("tag_name").agg(F.max("post_count").alias("post_count"))


MEDIA_PAYLOAD_QUALITY_SQL = f"""
WITH k AS (
  SELECT tag_name, CASE
    WHEN payload IS NULL THEN 'null'
    WHEN payload = '' THEN 'empty'
    WHEN NOT json_valid(payload) THEN 'invalid_json'
    WHEN json_type(payload, {_COUNT_PATH}) IS NULL OR json_type(payload, {_COUNT_PATH}) = 'NULL' THEN 'no_count'
    WHEN json_type(payload, {_COUNT_PATH}) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND NOT (json_type(payload, {_COUNT_PATH}) = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(payload, {_COUNT_PATH}), '[0-9]+'))
      THEN 'bad_count'
    WHEN {POST_COUNT_SQL} = 0 THEN 'zero'
    ELSE 'ok' END AS kind
  FROM tag_media
)
SELECT kind, count(*) AS n_documents, count(DISTINCT tag_name) AS n_tag_names
FROM k GROUP BY kind
"""


def media_payload_quality(media: DataFrame) -> DataFrame:
    """Documents and distinct names per kind of payload problem."""
    parsed = media.select("tag_name", "payload", strict_json(F.col("payload")).alias("_v"))
    return (
        parsed.select("tag_name", kind_from_parsed(F.col("payload"), F.col("_v")).alias("kind"))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.countDistinct("tag_name").alias("n_tag_names"))
    )


POST_COUNT_HISTORY_BY_DAY_SQL = f"""
SELECT tag_name, strftime(fetched_at, '%Y-%m-%d') AS day,
       max({POST_COUNT_SQL}) AS post_count, count(*) AS n_documents
FROM tag_media GROUP BY 1, 2
"""


def post_count_history_by_day(media: DataFrame) -> DataFrame:
    """Per (tag name, fetch day): the largest count and the documents."""
    return (
        extract_post_counts(media)
        .withColumn("day", day_key(F.col("fetched_at")))
        .groupBy("tag_name", "day")
        .agg(F.max("post_count").alias("post_count"), F.count(F.lit(1)).alias("n_documents"))
    )


UPSERT_POST_COUNTS_SQL = f"""
SELECT tag_name, post_count, fetched_at FROM (
  SELECT tag_name, fetched_at, {POST_COUNT_SQL} AS post_count,
         row_number() OVER (PARTITION BY tag_name ORDER BY fetched_at DESC, {POST_COUNT_SQL} DESC) AS rn
  FROM tag_media WHERE {POST_COUNT_SQL} >= 1
) WHERE rn = 1
"""


def post_count_state(media: DataFrame) -> DataFrame:
    """Per name, the latest successful fetch as a struct (fetched_at, count).

    Only documents with a count of at least 1 are successful; the maximum of
    (fetched_at, post_count) picks the latest fetch, the larger count on a
    tie, and merges associatively across batches.
    """
    return (
        extract_post_counts(media)
        .where(F.col("post_count") >= 1)
        .groupBy("tag_name")
        .agg(F.max(F.struct("fetched_at", "post_count")).alias("latest"))
    )


def reduce_post_count_states(states: DataFrame) -> DataFrame:
    """One state per name from the states of several batches."""
    return states.groupBy("tag_name").agg(F.max("latest").alias("latest"))


def present_post_counts(state: DataFrame) -> DataFrame:
    return state.select(
        "tag_name", F.col("latest.post_count").alias("post_count"),
        F.col("latest.fetched_at").alias("fetched_at"),
    )


def upsert_post_counts(media: DataFrame) -> DataFrame:
    """Current post count per name from its latest successful fetch."""
    return present_post_counts(post_count_state(media))


# Responses: status 200 with a JSON array body, fanned out to string elements.
EXPLODE_RECOMMENDATIONS_SQL = """
WITH ok AS (
  SELECT response_id, request_id, body FROM service_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
), elems AS (
  SELECT response_id, request_id, unnest(range(json_array_length(body)::BIGINT)) AS position, body
  FROM ok
)
SELECT response_id, request_id, position::INTEGER AS position,
       json_extract_string(body, '$[' || position || ']') AS tag_name
FROM elems
WHERE json_type(body, '$[' || position || ']') = 'VARCHAR'
"""


def explode_recommendations(responses: DataFrame) -> DataFrame:
    """One row per string element of each answered response, with its 0-based
    position among all elements.  Bodies that are not a JSON array (null,
    error objects, truncated text) give no rows."""
    parsed = strict_json(F.col("body"))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    return (
        responses.where(F.col("http_status") == 200)
        .select("response_id", "request_id", F.posexplode(items).alias("position", "_item"))
        .where(F.schema_of_variant(F.col("_item")) == "STRING")
        .select(
            "response_id",
            "request_id",
            F.col("position").cast("int").alias("position"),
            F.try_variant_get(F.col("_item"), "$", "string").alias("tag_name"),
        )
    )


def explode_tag_lists(responses: DataFrame, tags_col: str = "tags") -> DataFrame:
    """One row per element of an already parsed ARRAY<STRING> of tag names,
    with its 0-based ``position``; null elements are skipped."""
    return (
        responses.select("*", F.posexplode(tags_col).alias("position", "tag_name"))
        .drop(tags_col)
        .where(F.col("tag_name").isNotNull())
        .withColumn("position", F.col("position").cast("int"))
    )


def is_json_array(text_col) -> "F.Column":
    parsed = strict_json(text_col)
    return F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False))


def attach_post_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``post_count`` by exact name; a name without a document gets 0."""
    c = counts.select(F.col("tag_name").alias("_name"), F.col("post_count").alias("_count"))
    return (
        rows.join(c, rows["tag_name"] == c["_name"], "left")
        .withColumn("post_count", F.coalesce(F.col("_count"), F.lit(0).cast("bigint")))
        .drop("_name", "_count")
    )


POPULAR_RECOMMENDATIONS_SQL = f"""
WITH items AS ({EXPLODE_RECOMMENDATIONS_SQL}),
counts AS (SELECT tag_name, max({POST_COUNT_SQL}) AS post_count FROM tag_media GROUP BY tag_name),
kept AS (
  SELECT i.response_id, i.request_id, i.position, i.tag_name, coalesce(c.post_count, 0) AS post_count
  FROM items i LEFT JOIN counts c ON i.tag_name = c.tag_name
  WHERE coalesce(c.post_count, 0) >= 50
)
SELECT response_id, request_id,
       row_number() OVER (PARTITION BY response_id ORDER BY post_count DESC, tag_name, position)::INTEGER
         AS popularity_rank,
       tag_name, post_count
FROM kept
"""


def popular_recommendations(items: DataFrame, counts: DataFrame, min_count: int = 50) -> DataFrame:
    """Keep recommended tags with at least ``min_count`` posts and rank each
    response's tags by post count, then name, then list position."""
    w = Window.partitionBy("response_id").orderBy(
        F.desc("post_count"), F.asc("tag_name"), F.asc("position")
    )
    return (
        attach_post_counts(items, counts)
        .where(F.col("post_count") >= min_count)
        .withColumn("popularity_rank", F.row_number().over(w))
        .select("response_id", "request_id", "popularity_rank", "tag_name", "post_count")
    )


MOST_POSTED_TAGS_SQL = f"""
WITH dictionary AS (
  SELECT tag_id, arg_max(tag_name, line_no) AS tag_name FROM hashtags GROUP BY tag_id
), counts AS (SELECT tag_name, max({POST_COUNT_SQL}) AS post_count FROM tag_media GROUP BY tag_name)
SELECT row_number() OVER (ORDER BY coalesce(c.post_count, 0) DESC, d.tag_id)::INTEGER AS rank,
       d.tag_id, d.tag_name, coalesce(c.post_count, 0) AS post_count
FROM dictionary d LEFT JOIN counts c ON d.tag_name = c.tag_name
QUALIFY rank <= 100
"""


def most_posted_tags(dictionary: DataFrame, counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` dictionary tags with the most posts (ties by smaller id).

    The global top-n runs as a per-partition top-n followed by a merge of
    n rows per partition, never a full sort.
    """
    ranked = attach_post_counts(dictionary.select("tag_id", "tag_name"), counts)
    top = ranked.orderBy(F.desc("post_count"), F.asc("tag_id")).limit(n)
    w = Window.orderBy(F.desc("post_count"), F.asc("tag_id"))
    # ``top`` holds at most n rows, so the unpartitioned window is bounded.
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "tag_id", "tag_name", "post_count"
    )


def rank_by_popularity(rows: DataFrame, key: str, min_count: int = 50) -> DataFrame:
    """Keep rows with ``post_count >= min_count`` and number them per ``key``
    by post count, tag name and tag id."""
    w = Window.partitionBy(key).orderBy(F.desc("post_count"), F.asc("tag_name"), F.asc("tag_id"))
    return rows.where(F.col("post_count") >= min_count).withColumn(
        "popularity_rank", F.row_number().over(w)
    )


def popular_tags_by_client(shown: DataFrame, labelled: DataFrame) -> DataFrame:
    """How many requests of each client label show each popular tag.

    ``shown``: (request_id, tag_id, tag_name, post_count), each tag once per
    request.  ``labelled``: (request_id, client_label) of every request; those
    without a label form a group of their own.  ``share`` is the part of the
    label's requests that show the tag.
    """
    requests = labelled.groupBy("client_label").agg(F.count(F.lit(1)).alias("_all"))
    counted = shown.join(labelled.select("request_id", "client_label"), "request_id").groupBy(
        "client_label", "tag_id"
    ).agg(
        F.first("tag_name").alias("tag_name"), F.first("post_count").alias("post_count"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    per_label = requests.withColumnRenamed("client_label", "_label")
    return counted.join(per_label, F.col("client_label").eqNullSafe(F.col("_label"))).select(
        "client_label", "tag_id", "tag_name", "post_count", "n_requests",
        (F.col("n_requests") / F.col("_all")).alias("share"),
    )


# A payload whose count can be read, 0 included.
COUNT_KNOWN_SQL = f"""
CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN false
     WHEN json_type(payload, {_COUNT_PATH}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true
     WHEN json_type(payload, {_COUNT_PATH}) = 'VARCHAR'
       THEN regexp_full_match(json_extract_string(payload, {_COUNT_PATH}), '[0-9]+')
     ELSE false END
"""


def tags_to_fetch(lists: DataFrame, media: DataFrame) -> DataFrame:
    """Recommended names without a readable post count.

    ``lists``: one row per list and name it recommends.  Returns (tag_name,
    n_lists, n_documents, last_fetched_at); an unreadable document counts as
    fetched, not as known.
    """
    parsed = media.select("tag_name", "fetched_at", "payload", strict_json(F.col("payload")).alias("_v"))
    fetched = parsed.select(
        "tag_name", "fetched_at", kind_from_parsed(F.col("payload"), F.col("_v")).isin("ok", "zero").alias("_known")
    ).groupBy("tag_name").agg(
        F.max("_known").alias("_known"), F.count(F.lit(1)).alias("_n"), F.max("fetched_at").alias("last_fetched_at")
    )
    names = lists.where(F.col("tag_name") != "").groupBy("tag_name").agg(F.count(F.lit(1)).alias("n_lists"))
    return names.join(fetched, "tag_name", "left").where(~F.coalesce("_known", F.lit(False))).select(
        "tag_name", "n_lists", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_documents"), "last_fetched_at"
    )

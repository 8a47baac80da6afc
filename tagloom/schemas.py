"""Fixed schemas of the input tables and of the text and JSON sources.

Times are stored without a zone and read as UTC wall-clock values, so day
keys and delays do not depend on the session time zone.
"""

from pyspark.sql import types as T

TAG_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

HASHTAGS = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TAG_MEDIA = T.StructType([
    T.StructField("tag_name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

TAG_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("client_code", T.IntegerType()),
])

SERVICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PROFILES = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("profilePicUrl", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CODE_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("ord", T.LongType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

TABLES = {
    "tag_ratings": TAG_RATINGS,
    "hashtags": HASHTAGS,
    "upload_lines": UPLOAD_LINES,
    "tag_media": TAG_MEDIA,
    "tag_requests": TAG_REQUESTS,
    "service_responses": SERVICE_RESPONSES,
    "profiles": PROFILES,
    "code_lists": CODE_LISTS,
    "user_factors": FACTORS,
    "tag_factors": FACTORS,
}

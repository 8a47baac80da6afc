"""Post counts from media documents and the popularity filter."""

from pyspark.sql import functions as F

from tagloom.functions.media import payload_kind, post_count
from tagloom.operators import popularity


def _doc(count_json):
    return '{"data":{"hashtag":{"edgeHashtagToMedia":{"count":' + count_json + '}}}}'


def test_post_count_rules(spark):
    # Payloads made up for the test: numbers, digit strings, display strings,
    # broken and empty documents.
    cases = {
        _doc("120"): (120, "ok"), _doc("77.9"): (77, "ok"), _doc('"148"'): (148, "ok"), _doc('"12.3k"'): (0, "bad_count"),
        _doc("null"): (0, "no_count"), _doc("0"): (0, "zero"), _doc("true"): (0, "bad_count"), _doc("[1]"): (0, "bad_count"),
        '{"data":{}}': (0, "no_count"), '{"data":{"hashtag":null}}': (0, "no_count"), "{bad": (0, "invalid_json"),
        "": (0, "empty"), '{"status":"fail"}': (0, "no_count"), _doc("6.0") + "": (6, "ok"),
    }
    rows = [(p,) for p in cases] + [(None,)]
    df = spark.createDataFrame(rows, "payload STRING").select(
        "payload", post_count(F.col("payload")).alias("c"), payload_kind(F.col("payload")).alias("k")
    )
    got = {r["payload"]: (r["c"], r["k"]) for r in df.collect()}
    assert got.pop(None) == (0, "null")
    assert got == cases


def test_popular_recommendations(spark):
    media = spark.createDataFrame(
        [("kitten", _doc("120")), ("dog", _doc("120")), ("猫", _doc("50")), ("sushi", _doc("49")),
         ("ramen", '{"data":{}}'), ("broken", "{bad"), ("dog", _doc("3"))],
        "tag_name STRING, payload STRING",
    ).withColumn("fetched_at", F.current_timestamp())
    responses = spark.createDataFrame(
        [(1, 7, 200, '["kitten","dog","猫","sushi","ramen","broken","absent"]'),
         (2, 8, 500, '["dog"]'), (3, 9, 200, '{"error":1}'), (4, 9, 200, '["dog", 5, "dog"')],
        "response_id BIGINT, request_id BIGINT, http_status INT, body STRING",
    )
    items = popularity.explode_recommendations(responses)
    assert items.count() == 7
    counts = popularity.post_counts_by_name(media)
    got = [(r["popularity_rank"], r["tag_name"], r["post_count"])
           for r in popularity.popular_recommendations(items, counts).orderBy("popularity_rank").collect()]
    assert got == [(1, "dog", 120), (2, "kitten", 120), (3, "猫", 50)]


def test_explode_keeps_positions_and_repeats(spark):
    responses = spark.createDataFrame(
        [(1, 1, 200, '["a", 3, "b", "a", null, "\\u00e9"]'), (2, 1, 200, "[]")],
        "response_id BIGINT, request_id BIGINT, http_status INT, body STRING",
    )
    got = sorted((r["position"], r["tag_name"]) for r in popularity.explode_recommendations(responses).collect())
    assert got == [(0, "a"), (2, "b"), (3, "a"), (5, "é")]


def test_read_media_documents_from_json_lines(spark, scratch):
    from tagloom.sources.media import read_media_documents

    # Documents made up for the test, one JSON object per line, one broken.
    docs = [
        '{"tag_name":"cat","fetched_at":"2026-01-02T03:04:05","data":{"hashtag":{"edgeHashtagToMedia":{"count":120,"edges":[{"node":{"caption":"x"}}]}}}}',
        '{"tag_name":"dog","fetched_at":"2026-01-02T03:04:05","data":{"hashtag":{"edgeHashtagToMedia":{"count":"77"}}}}',
        '{"tag_name":"emu","fetched_at":"2026-01-02T03:04:05","data":{}}',
        '{"tag_name":"yak","data":{"hashtag":{"edgeHashtagToMedia":{"count":',
        '{"tag_name":"fox","data":{"hashtag":{"edgeHashtagToMedia":{"count":120}}}} x',
        "{'tag_name':'owl','data':{'hashtag':{'edgeHashtagToMedia':{'count':120}}}}",
    ]
    with open(f"{scratch}/media.json", "w") as f:
        f.write("\n".join(docs) + "\n")
    got = {r["tag_name"]: r["post_count"] for r in read_media_documents(spark, scratch).collect()}
    assert got == {"cat": 120, "dog": 77, "emu": 0, None: 0}


def test_explode_tag_lists(spark):
    df = spark.createDataFrame([(1, ["a", None, "b", "a"]), (2, [])], "request_id BIGINT, tags ARRAY<STRING>")
    got = sorted((r["request_id"], r["position"], r["tag_name"]) for r in popularity.explode_tag_lists(df).collect())
    assert got == [(1, 0, "a"), (1, 2, "b"), (1, 3, "a")]

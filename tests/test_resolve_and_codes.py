"""Hashtag resolution, seeds, code lists, profiles and day keys."""

import datetime as dt

from pyspark.sql import functions as F

from tagloom.functions.ratings import day_key
from tagloom.operators import dictionary, profiles, resolve

TAG_LINES = [(1, "cat", 1), (2, "dog", 2), (3, "kitten", 3), (4, "sushi", 4), (5, "noodle", 5), (5, "ramen", 6),
             (6, "猫", 7), (7, "unrated", 8), (8, "cat", 9), (9, '"a', 10)]


def _dictionary(spark):
    return dictionary.tag_dictionary(spark.createDataFrame(TAG_LINES, "tag_id BIGINT, tag_name STRING, line_no BIGINT"))


def test_dictionary_keeps_last_line(spark):
    d = {r["tag_id"]: (r["tag_name"], r["n_lines"]) for r in _dictionary(spark).collect()}
    assert len(d) == 9
    assert d[5] == ("ramen", 2)
    assert d[9] == ('"a', 1)


def test_resolution(spark):
    requests = spark.createDataFrame(
        [(1, "cat"), (2, "猫"), (3, "dog park"), (4, "Cat"), (5, "#cat"), (6, "noodle"),
         (7, "  　dog\tx"), (8, None), (9, " \t "), (10, "cat x"), (11, "　kitten")],
        "request_id BIGINT, hashtag STRING",
    )
    got = {r["request_id"]: (r["token"], r["tag_id"]) for r in resolve.resolve_hashtags(requests, _dictionary(spark)).collect()}
    assert got[1] == ("cat", 1)
    assert got[2] == ("猫", 6)
    assert got[3] == ("dog", 2)
    assert got[4] == ("Cat", None)
    assert got[5] == ("#cat", None)
    assert got[6] == ("noodle", None)
    assert got[7] == ("dog", 2)
    assert got[8] == (None, None)
    assert got[9] == (None, None)
    # A no-break space does not separate words.
    assert got[10] == ("cat x", None)
    assert got[11] == ("kitten", 3)
    fallback = resolve.resolve_hashtags(requests, _dictionary(spark), unknown_tag_id=0)
    assert {r["request_id"]: r["tag_id"] for r in fallback.collect()}[4] == 0


def test_seed_ratings(spark):
    requests = spark.createDataFrame([(1, "cat"), (4, "Cat"), (6, "ramen")], "request_id BIGINT, hashtag STRING")
    resolved = resolve.resolve_requests(requests, _dictionary(spark))
    seeds = sorted(tuple(r) for r in resolve.seed_ratings(resolved).collect())
    assert seeds == [(1, -1, 1, 3.0), (6, -6, 5, 3.0)]


def test_profiles(spark):
    df = spark.createDataFrame(
        [("a", "a@example.com", None), (" ", "x", "p.png"), ("", "", None), ("b", "", None), ("b", None, None),
         (None, "c@example.com", None), ('q"\\/é', "e\n", "u")],
        "username STRING, email STRING, profilePicUrl STRING",
    )
    v = profiles.validate_profiles(df)
    errors = [r["error"] for r in v.collect()]
    assert errors == [None, None, "username.empty", "email.empty", "email.empty", "username.empty", None]
    js = [r["json"] for r in profiles.profiles_json(v).collect()]
    assert js[0] == '{"username":"a","email":"a@example.com","profilePicUrl":null}'
    assert js[1] == '{"username":" ","email":"x","profilePicUrl":"p.png"}'
    assert js[2] == '{"username":"q\\"\\\\/é","email":"e\\n","profilePicUrl":"u"}'


def test_day_key(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 12, 31, 23, 59, 59),), (None,)], "ts TIMESTAMP_NTZ")
    assert [r[0] for r in df.select(day_key(F.col("ts"))).collect()] == ["2017-12-31", None]

"""Malformed text is rejected, and late surprises do not drop rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagloom.functions.media import payload_kind, post_count
from tagloom.functions.parsing import finite_decimal_or_null, int32_or_null
from tagloom.operators.popularity import is_json_array


def _document(count):
    return '{"data":{"hashtag":{"edgeHashtagToMedia":{"count":%s}}}}' % count


@pytest.mark.parametrize("payload,count,kind", [
    (_document("120"), 120, "ok"),
    (_document("120") + " x", 0, "invalid_json"),
    (_document("120").replace('"', "'"), 0, "invalid_json"),
    (_document("120") + ',"x":1', 0, "invalid_json"),
    (_document("120")[:-1] + ',"x":NaN}', 0, "invalid_json"),
    (_document("120")[:-1] + ',"data":{}}', 0, "invalid_json"),
    (_document("49.9999999"), 49, "ok"),
    (_document('"148"'), 148, "ok"),
    (_document('"148\\n"'), 0, "bad_count"),
])
def test_post_counts_of_malformed_documents(spark, payload, count, kind):
    row = spark.createDataFrame([(payload,)], "p string").select(post_count(F.col("p")), payload_kind(F.col("p"))).first()
    assert tuple(row) == (count, kind)


def test_carriage_returns_and_trailing_text(spark):
    row = spark.createDataFrame([("1\r", "3\r", '["a"] x', '["a"]]', '["a"]')], "i string, r string, a string, b string, c string")
    got = row.select(int32_or_null(F.col("i")), finite_decimal_or_null(F.col("r")), *(is_json_array(F.col(c)) for c in "abc"))
    assert tuple(got.first()) == (None, None, False, False, True)

"""Approximate answers stay within their stated error on real tables."""

import math

from pyspark.sql import functions as F

from tagloom.operators import popularity, sketches
from tagloom.operators.ratings import valid_ratings
from tagloom.sources.tables import read_table


def test_approx_tag_reach_within_five_percent(spark, data_dir):
    ratings = read_table(spark, f"{data_dir}/sf0.01", "tag_ratings")
    exact = {r[0]: r[1] for r in valid_ratings(ratings).groupBy("tag_id").agg(F.countDistinct("user_id")).collect()}
    approx = {r["tag_id"]: r["approx_users"] for r in sketches.approx_tag_reach(ratings).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_percentiles_rank_error(spark, data_dir):
    counts = popularity.post_counts_by_name(read_table(spark, f"{data_dir}/sf0.01", "tag_media"))
    values = sorted(r[0] for r in counts.select("post_count").collect())
    n = len(values)
    r = sketches.approx_post_count_percentiles(counts).first()
    assert r["n_names"] == n
    for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
        k = math.ceil(q * n)
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= k + 0.01 * n and at_most >= k - 0.01 * n


def test_heavy_hitters(spark, data_dir):
    ratings = read_table(spark, f"{data_dir}/sf0.01", "tag_ratings")
    valid = valid_ratings(ratings)
    n = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("tag_id").count().collect()}
    got = {r["tag_id"]: r["approx_count"] for r in sketches.heavy_hitter_tags(ratings).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.009 * n and abs(got[t] - exact[t]) <= 0.001 * n for t in got)
    # The hot tag is among them.
    assert 7 in got

"""Publishing models and tables: all or nothing, and again without harm.

Ratings, names and documents are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom import defaults, schemas
from tagloom.plans.model import BLOCKS_SETTING, FactorModel, blocks_for, fit_factor_model
from tagloom.sinks import current_folder, publish_together, read_loaded

DAY = dt.datetime(2026, 3, 1)
TASTE = [(u, t, 5.0 if u % 2 == t % 2 else 1.0) for u in range(60) for t in range(20) if (u * 7 + t * 3) % 5]
NAMES = [(t, f"t{t}", t) for t in range(20)]


@pytest.fixture()
def tables(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/tables/{name}.parquet")

    write("tag_ratings", [(*r, DAY, DAY) for r in TASTE + TASTE[:50]], schemas.TAG_RATINGS)
    write("hashtags", NAMES + [(3, "renamed", 99)], schemas.HASHTAGS)
    write("upload_lines", [("tags-1.csv", 1, "1,x")], schemas.UPLOAD_LINES)
    write("tag_media", [("t1", '{"data":{"hashtag":{"edgeHashtagToMedia":{"count":70}}}}', DAY), ("t1", None, DAY)], schemas.TAG_MEDIA)
    for side, n in (("user", 60), ("tag", 20)):
        write(f"{side}_factors", [(i, [0.1] * 8) for i in range(n - 1)], "id BIGINT, features ARRAY<FLOAT>")
    return f"{scratch}/tables", write


def factors(model):
    return {r.id: np.array(r.features) for r in model.tag_factors.collect()}


def test_a_stop_between_two_tables_leaves_the_old_version(spark, scratch):
    path, one = f"{scratch}/model", spark.range(1)
    assert current_folder(spark, path) is None
    publish_together(spark, {"a": one, "b": one}, path)
    with pytest.raises(Exception, match="stopped"):
        publish_together(spark, {"a": spark.range(5), "b": one.select(F.raise_error(F.lit("stopped")).alias("id"))}, path)
    assert spark.read.parquet(f"{current_folder(spark, path)}/a").count() == 1
    publish_together(spark, {"a": spark.range(5), "b": one}, path)
    assert spark.read.parquet(f"{current_folder(spark, path)}/a").count() == 5


def test_blocks_follow_the_ratings_and_can_be_set(spark):
    ratings = spark.createDataFrame(TASTE, "user_id BIGINT, tag_id BIGINT, rating DOUBLE")
    few, many = (factors(fit_factor_model(spark, ratings.repartition(n))) for n in (2, 9))
    assert all(np.allclose(few[i], many[i], atol=1e-3) for i in few)
    assert blocks_for(100) == defaults.ALS_BLOCKS and blocks_for(10**12) == 250_000
    given = factors(fit_factor_model(spark, ratings, num_blocks=3))
    spark.conf.set(BLOCKS_SETTING, "3")
    try:
        from_setting = factors(fit_factor_model(spark, ratings))
    finally:
        spark.conf.unset(BLOCKS_SETTING)
    assert all(np.allclose(given[i], from_setting[i], atol=1e-3) for i in given)
    assert not all(np.allclose(given[i], few[i], atol=1e-3) for i in given)

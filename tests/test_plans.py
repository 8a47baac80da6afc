"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from tagloom.plans import catalog


def _plan(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_scoring_scan_is_pruned_and_filtered(spark, tables):
    plan = _plan(catalog.predict_holdout_fixed_model(spark, tables))
    assert "ReadSchema: struct<user_id:bigint,tag_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("query", ["related_tags_fixed_model", "recommend_for_users_fixed_model",
                                   "recommend_all_tags_fixed_model", "popular_related_tags"])
def test_recommendations_never_pair_all_rows(spark, tables, query):
    df = getattr(catalog, query)(spark, tables)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_global_top_hundred_is_a_bounded_sort(spark, tables):
    plan = _plan(catalog.most_posted_tags(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_heavy_hitters_scan_ratings_once(spark, tables):
    df = catalog.heavy_hitter_tags(spark, tables)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan


def test_media_payload_is_parsed_once(spark, tables):
    # Strict parsing reads the whole document, so one pass per row matters.
    plan = catalog.load_post_counts(spark, tables)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") == 1 and "edgehashtagtomedia" in plan

"""Answers to all requests, merged tags and backtests, on made-up rows."""

import datetime as dt

import pytest
from tagloom.plans import catalog
from tests.helpers import spark_rows

DAY = dt.datetime(2026, 3, 5)


def test_answers_by_name_from_the_model_are_the_popular_related_tags(spark, data_dir):
    tables = f"{data_dir}/odd"
    popular = catalog.popular_related_tags(spark, tables)
    answers = catalog.answer_search_requests(spark, tables)
    assert spark_rows(answers.where("matched_by = 'name' AND source = 'model'").select(popular.columns)) == spark_rows(popular)

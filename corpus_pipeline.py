"""From raw documents to training tokens.

``STAGES`` run in order.  Each takes the documents that the stage before it
kept, and is written as a table before the next one starts, so a lost executor
costs at most the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import byte_bpe, decontamination, near_duplicates, pseudonyms, quality_model
from tagloom.llm.queries import QUALITY_THRESHOLD, table
from tagloom.llm.work_tables import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model.fit_quality_model(docs, table(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(quality_model.quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_duplicates.first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and the decoded text."""
    return byte_bpe.encode_documents(docs, byte_bpe.vocabulary_path(None, "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

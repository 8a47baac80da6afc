"""Named queries over a folder of corpus tables.

Each takes a SparkSession and the folder with ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``benchmark.parquet``, and applies
one operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (
    byte_bpe, collocations, decontamination, html_text, near_duplicates, pseudonyms, quality_model, quality_rules, secret_scan, sharding,
    toxicity, warc,
)
from tagloom.llm.labelled import fold
from tagloom.session import new_work_path

SHARDS = 24
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def _scored(documents: DataFrame, score, held_out, threshold: float) -> DataFrame:
    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), score.alias("score"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document, from a model fitted on the other folds."""
    documents = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    model = toxicity.fit_toxicity_model(documents, table(spark, tables_dir, "labels"), ~held_out)
    return _scored(documents, toxicity.toxicity_score(spark, model), held_out, toxicity.THRESHOLD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, from a model fitted on the other folds."""
    documents = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = quality_model.fit_quality_model(documents, table(spark, tables_dir, "labels"), ~held_out)
    return _scored(documents, quality_model.quality_score(model), held_out, QUALITY_THRESHOLD)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as WARC archives, as read back from them."""
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the class of near duplicates it belongs to."""
    return near_duplicates.duplicate_classes(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measurements per document, and what the current policy keeps."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(table(spark, tables_dir, "documents")))
    base = F.col("failures").bitwiseAND(F.lit(quality_rules.policy_mask("base"))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        "kept", "failures",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded and decoded again."""
    return byte_bpe.encode_documents(
        table(spark, tables_dir, "documents"), byte_bpe.vocabulary_path(None, "byte_bpe_multi_50k.tiktoken"), with_ids=False
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text with personal data replaced by pseudonyms."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonyms.session_key(spark), count="n_replaced")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts of three kinds, and all spans as text.

    With the ledger of an earlier run only new texts and changed rules are
    scanned; without one the scan starts anew.
    """
    found = secret_scan.scan_versions(table(spark, tables_dir, "documents"), ledger_path or new_work_path(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")
    of = lambda *chosen: F.filter("spans", lambda s: s["kind"].isin(*chosen))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )

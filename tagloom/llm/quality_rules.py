"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is a bitmask: changing it, comparing
versions or asking what each rule removes never reads a text again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.arrow_text import SpanHasher, text_chunks
from tagloom.llm.text_measures import measure

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rule names by bit, lowest first. New rules go at the end: stored ledgers keep their bits.
RULES = (
    "too_few_words",
    "repeated_runs",
    "word_length",
    "symbols",
    "words_without_letters",
    "duplicate_lines",
    "shouting",
    "stuttering",
)

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_runs"),
    "v1": RULES,
}


def failed_rules(m: dict[str, np.ndarray]) -> np.ndarray:
    """One int64 per document with the bits of the rules that it fails."""
    words = m["n_words"]
    failures = {
        "too_few_words": words < 20,
        "repeated_runs": 100 * m["n_repeat_words"] > 30 * words,
        "word_length": (m["word_chars"] < 2 * words) | (m["word_chars"] > 15 * words),
        "symbols": 10 * m["n_symbols"] > words,
        "words_without_letters": 5 * m["n_letterless_words"] > words,
        "duplicate_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
        "shouting": 2 * m["n_upper"] > m["n_upper"] + m["n_lower"],
        "stuttering": 5 * m["n_stuttered_words"] > words,
    }
    bits = np.zeros(len(words), np.int64)
    for bit, rule in enumerate(RULES):
        bits |= failures[rule].astype(np.int64) << bit
    return bits


def policy_mask(policy: str) -> int:
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def rule_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures`` (a bitmask) per document.

    Null and empty texts have no words and fail ``too_few_words``.  Repeated
    rows each get a row; other columns of the input are ignored.
    """

    def rows(batches):
        hasher = SpanHasher()
        for batch, data, offsets in text_chunks(batches):
            m = measure(data, offsets, hasher)
            columns = [batch.column("doc_id")]
            columns += [pa.array(m[name], pa.int64()) for name in MEASUREMENTS]
            columns.append(pa.array(failed_rules(m), pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASUREMENTS, "failures"])

    schema = "doc_id BIGINT, " + ", ".join(f"{name} BIGINT" for name in MEASUREMENTS) + ", failures BIGINT"
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, schema)


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents failing it, and documents
    that only it rejects, which dropping the rule would win back.

    The ledger is first counted by bitmask (at most one row per combination of
    rules), so the work after that does not grow with the documents.
    """
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failures")).agg(
        F.count("*").alias("n")
    )
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES.index(rule)).cast("bigint").alias("bit"))
        for rule in POLICIES[policy]
    ])
    failed = combinations.select("failures", "n", F.inline(rules))
    return failed.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )

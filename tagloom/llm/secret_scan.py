"""Secrets in texts, found once per distinct text and rule version.

Every version of a text is addressed by its SHA-256.  A ledger records which
rule versions have scanned which texts and what they found, so a run reads only
texts that are new, or whose rules have changed, and joins the findings back to
every row that holds the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written
from tagloom.sinks import add_changes, read_changes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose last group, or else the
    whole match, has ``least`` characters or more.  Raise ``version`` when the
    rule changes: texts are then scanned for it again.

    A text is searched only if it holds one of the ``hints``, in lower case.
    """

    kind: str
    version: int
    pattern: str
    least: int
    hints: tuple[str, ...] = ()
    flags: int = re.ASCII

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


# In the order in which spans at the same place are listed.
RULES = (
    Rule("assign", 1, r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6,
         ("password", "passwd", "secret", "token", "apikey", "api_key"), re.ASCII | re.IGNORECASE),
    Rule("access", 1, "AKIA[A-Z0-9]+", 20, ("akia",)),
    Rule("hex", 1, "[0-9a-f]{24,}", 24),
    Rule("private_key", 1, "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 1, ("private key-----",)),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 1, ("eyj",)),
    Rule("login_url", 1, r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:([^\s:/@]{1,128})@", 3, ("://",)),
)
LEDGER = "blob BINARY, rules ARRAY<STRING>, found ARRAY<STRUCT<rule: STRING, start: INT, stop: INT>>"


def find_secrets(text: str, rules: list[Rule]) -> list[dict]:
    """Rule, start and end (in code points) of each finding."""
    lower = text.lower()
    found = []
    for rule in rules:
        if rule.hints and not any(hint in lower for hint in rule.hints):
            continue
        pattern = re.compile(rule.pattern, rule.flags)
        for match in pattern.finditer(text):
            start, stop = match.span(pattern.groups)
            if stop - start >= rule.least:
                found.append({"rule": rule.name, "start": match.start(), "stop": match.end()})
    return found


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for texts with ``blob``, ``text`` and ``rules``, the names
    of the rules to apply."""

    def rows(batches):
        by_name = {rule.name: rule for rule in rules}
        found_type = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            found = [
                find_secrets(text.as_py(), [by_name[name] for name in names.as_py()])
                for text, names in zip(batch.column("text"), batch.column("rules"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(found, found_type)], ["blob", "rules", "found"]
            )

    return texts.select("blob", "text", "rules").mapInArrow(rows, LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per text: the rule versions that have scanned it, and findings."""
    try:
        scans = read_changes(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        scans = spark.createDataFrame([], LEDGER)
    merge = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return scans.groupBy("blob").agg(merge("rules"), merge("found"))


def scan_versions(versions: DataFrame, ledger_path: str, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``spans``, the secrets in each row's text.

    ``versions`` has ``key`` and ``text`` for every version of every text.  The
    ledger at ``ledger_path`` is started if it is not there.  A scan that stops
    half-way leaves no entries, and the next run does it again.

    Spans have ``kind``, ``start`` and ``stop`` in code points and are ordered by
    start, then in the order of ``rules``.  Null texts are empty, repeated rows
    and rows without a key each get a row, and other columns are ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(F.col(key).alias("key"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    paths = written(addressed.select("key", "blob"), "secret-paths")
    names = F.array(*[F.lit(rule.name) for rule in rules])
    # Each text is read from one of the rows that hold it.
    due = written(
        paths.groupBy("blob").agg(F.min("key").alias("owner"))
        .join(read_ledger(spark, ledger_path).select("blob", "rules"), "blob", "left")
        .select("blob", "owner", F.array_except(names, F.coalesce("rules", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0),
        "secret-unseen",
    )
    if not due.isEmpty():
        unseen = addressed.alias("a").join(due.alias("d"), (F.col("a.blob") == F.col("d.blob")) & F.col("key").eqNullSafe(F.col("owner")))
        add_changes(spark, scan_texts(unseen.select("a.blob", "text", "rules"), rules), ledger_path)

    current = F.filter("found", lambda f: F.array_contains(names, f["rule"]))
    listed = F.transform(current, lambda f: F.struct(f["start"].alias("start"), F.array_position(names, f["rule"]).alias("place"), f["stop"].alias("stop")))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = F.transform(F.array_sort(listed), lambda f: F.struct(
        F.element_at(kinds, f["place"].cast("int")).alias("kind"), f["start"].alias("start"), f["stop"].alias("stop")))
    findings = read_ledger(spark, ledger_path).select("blob", spans.alias("spans")).where(F.size("spans") > 0)
    nothing = F.array().cast("array<struct<kind: string, start: int, stop: int>>")
    return paths.join(findings, "blob", "left").select(F.col("key").alias(key), F.coalesce("spans", nothing).alias("spans"))

"""Labelled documents for fitting a classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written


def fold(doc_id: str, folds: int):
    """The fold of a document: a fixed hash of its id written as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def labelled_ids(labels: DataFrame, label: str, usable) -> DataFrame:
    """``doc_id`` and ``label`` of the documents labelled 0 or 1.

    ``usable`` is a condition on ``doc_id``.  A document labelled twice takes
    the larger label.
    """
    return (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).alias("label"))
        .where(F.col("label").isin(0, 1) & usable)
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )


PARTS = "documents ARRAY<STRUCT<doc_id: BIGINT, text: STRING, label: INT, held_back: BOOLEAN>>"


def _as_part(texts: pa.Table, ids: pa.Table) -> pa.Table:
    """The labelled ones of some documents, by id, as one row."""
    at = pc.index_in(texts.column("doc_id"), ids.column("doc_id").combine_chunks())
    known = texts.append_column("label", ids.column("label").take(at)).filter(at.is_valid()).sort_by("doc_id")
    columns = [known.column(name).combine_chunks() for name in ("doc_id", "text", "label")]
    columns.append(pa.array(np.arange(len(known)) % 5 == 0))
    documents = pa.StructArray.from_arrays(columns, ["doc_id", "text", "label", "held_back"])
    return pa.table({"documents": pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), documents)})


def labelled_parts(documents: DataFrame, labels: DataFrame, label: str, usable, part_rows: int) -> tuple[DataFrame, int]:
    """All labelled documents in parts of about ``part_rows``, and the number of
    parts.

    Each part is one row (see ``PARTS``), so that it can be read again and again
    without a shuffle; the texts are shuffled once.  Parts follow a hash of the
    id, so they do not depend on the layout of the tables.  Every fifth document
    of a part is marked ``held_back``.
    """
    chosen = written(labelled_ids(labels, label, usable), "labelled-ids")
    parts = max(1, -(-chosen.count() // part_rows))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(usable)
    # More tasks than parts, so that few tasks get two; a fixed number keeps small
    # parts from being put together.
    texts, chosen = (
        side.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition(4 * parts, "part").groupBy("part")
        for side in (texts, chosen)
    )
    return written(texts.cogroup(chosen).applyInArrow(_as_part, PARTS), "labelled-documents"), parts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents.

    The documents with the smallest hashes of their ids are taken, so the sample
    does not depend on the layout of the tables.  The chosen ids are few by
    construction and are broadcast, so texts are not shuffled.
    """
    chosen = labelled_ids(labels, label, usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        F.broadcast(chosen), "doc_id"
    ).select("doc_id", "text", "label")

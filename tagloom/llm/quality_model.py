"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import boosted_trees
from tagloom.llm.arrow_text import SpanHasher, text_chunks
from tagloom.llm.boosted_trees import BoostedTrees
from tagloom.llm.labelled import labelled_sample
from tagloom.llm.text_measures import measure


def features(m: dict[str, np.ndarray]) -> np.ndarray:
    """Scale-free statistics, one row per document; an empty text gives zeros."""
    words = np.maximum(m["n_words"], 1)
    letters = np.maximum(m["n_upper"] + m["n_lower"], 1)
    lines = np.maximum(m["n_lines"], 1)
    shares = [
        m[name] / words
        for name in (
            "word_chars", "n_symbols", "n_repeat_words", "n_digits", "n_stops", "n_exclaims", "n_commas",
            "n_letterless_words", "n_stuttered_words", "n_known_words", "n_long_words", "n_short_words",
            "n_capitalised", "n_odd_endings",
        )
    ]
    return np.stack([
        np.log1p(m["n_words"]), *shares, m["n_upper"] / letters, m["n_dup_lines"] / lines,
        m["n_words"] / lines, m["n_non_ascii"] / np.maximum(m["n_chars"], 1),
    ], axis=1)


def fit_quality_model(documents: DataFrame, labels: DataFrame, usable, sample_rows: int = 20_000) -> BoostedTrees:
    """Fit on at most ``sample_rows`` labelled documents (``labels.quality``).

    Only their statistics reach the driver: a fixed number of values each.
    """
    sample = labelled_sample(documents, labels, "quality", usable, sample_rows)

    def rows(batches):
        hasher = SpanHasher()
        for batch, data, offsets in text_chunks(batches):
            x = features(measure(data, offsets, hasher))
            values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), values, batch.column("label")], ["doc_id", "x", "label"]
            )

    found = sample.mapInArrow(rows, "doc_id BIGINT, x ARRAY<DOUBLE>, label INT").toPandas()
    found = found.sort_values("doc_id", kind="stable")
    if len(found) == 0:
        return boosted_trees.fit(np.zeros((0, 1)), np.zeros(0))
    return boosted_trees.fit(np.stack(found["x"].to_numpy()), found["label"].to_numpy(float))


def quality_score(model: BoostedTrees, text: str | Column = "text") -> Column:
    """The probability of label 1 for a text column; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher = SpanHasher()
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [
            model.probability(features(measure(data, offsets, hasher))) for _, data, offsets in text_chunks([batch])
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)

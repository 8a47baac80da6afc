"""Toxicity scores from a convolutional text classifier.

Decision thresholds differ by language.  The language is read from the text
itself, by its function words, and each language's threshold is moved to the
same score, ``THRESHOLD``, so one cut serves every text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import text_cnn
from tagloom.llm.arrow_text import SpanHasher, text_chunks
from tagloom.llm.labelled import labelled_parts
from tagloom.llm.shared_objects import share, shared_value

THRESHOLD = 0.7

# Frequent words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the and of to that is was with",
    "fr": "le les des et est une dans pour",
    "de": "der die und das ist nicht mit von",
    "es": "el los las que con para una por",
}


class LanguageGuess:
    """The language with the most function words in each row; -1 for none."""

    def __init__(self) -> None:
        hasher = SpanHasher()
        self.tables = []
        for words in FUNCTION_WORDS.values():
            data = np.frombuffer(words.encode(), np.uint8)
            ids, _ = text_cnn.word_buckets(data, np.array([0, len(data)]), hasher)
            table = np.zeros(text_cnn.BUCKETS, np.int64)
            table[ids[:, 0]] = 1
            self.tables.append(table)

    def of(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        counts = []
        for table in self.tables:
            total = np.append(0, np.cumsum(table[buckets[:, 0]]))
            counts.append(total[first[1:]] - total[first[:-1]])
        counts = np.stack(counts)
        return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), -1)


def best_cut(groups: pd.DataFrame) -> float:
    """The middle of the gap that gives the highest F1.

    ``groups`` are rows with near log-odds: ``bin``, ``low`` and ``high`` of their
    log-odds, ``n`` rows, ``ones`` of them with label 1.
    """
    found = groups.groupby("bin").agg({"low": "min", "high": "max", "n": "sum", "ones": "sum"}).sort_index(ascending=False)
    low, high = found["low"].to_numpy(), found["high"].to_numpy()
    f1 = 2 * found["ones"].cumsum().to_numpy() / (found["n"].cumsum().to_numpy() + found["ones"].sum())
    k = int(np.flatnonzero(f1 == f1.max())[-1])
    return float((low[k] + high[k + 1]) / 2) if k + 1 < len(low) else float(low[k] - 1)


def both_labels(groups: pd.DataFrame, least: int = 1) -> bool:
    return least <= groups["ones"].sum() < groups["n"].sum()


class ToxicityModel:
    def __init__(self, cnn: text_cnn.TextCNN, cuts: np.ndarray):
        self.cnn, self.cuts = cnn, cuts  # cuts: one per language, the last for no language

    def scorer(self):
        """A function from a chunk of texts to scores; it keeps its hash tables."""
        hasher, guess = SpanHasher(), LanguageGuess()

        def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            buckets, first = text_cnn.word_buckets(data, offsets, hasher)
            z = self.cnn.log_odds(buckets, first) - self.cuts[guess.of(buckets, first)]
            return 1 / (1 + np.exp(-np.clip(z + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))

        return score


def _hashed(table: pa.Table, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    parts = [text_cnn.word_buckets(data, offsets, hasher) for _, data, offsets in text_chunks(table.to_batches())]
    buckets = np.concatenate([np.zeros((0, 1 + len(text_cnn.PREFIXES)), np.int32), *(ids for ids, _ in parts)])
    return buckets, np.append(0, np.cumsum(np.concatenate([np.zeros(0, int), *(np.diff(f) for _, f in parts)])))


def _count_words(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """:func:`tagloom.llm.text_cnn.words_by_label` over all rows."""
    def count(batches):
        hasher, totals = SpanHasher(), np.zeros((2, text_cnn.BUCKETS))
        for batch, data, offsets in text_chunks(batches):
            buckets, first = text_cnn.word_buckets(data, offsets, hasher)
            totals += text_cnn.words_by_label(buckets, first, batch.column("label").to_numpy().astype(float))
        at = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, *totals[:, at])], ["bucket", "ones", "zeros"])

    counts = rows.select("text", "label").mapInArrow(count, "bucket BIGINT, ones DOUBLE, zeros DOUBLE")
    found = counts.groupBy("bucket").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).toPandas()
    totals = np.zeros((2, text_cnn.BUCKETS))
    totals[:, found["bucket"].to_numpy(int)] = found[["ones", "zeros"]].to_numpy().T
    return totals[0], totals[1]


def _train_on_parts(parts: DataFrame, model: text_cnn.TextCNN, random: np.random.Generator, epochs: int) -> text_cnn.TextCNN:
    """Train on each part by itself and take the mean of the results.

    A value that only some parts have changed, such as the embedding of a rare
    word, is the mean of those parts.
    """
    shared = share(parts.sparkSession, (model, random.bit_generator.state))
    names = [f"v{j}" for j in range(text_cnn.DIMENSIONS)]

    def train(part: pa.Table) -> pa.RecordBatch:
        start, state = shared_value(shared)
        random = np.random.default_rng()
        random.bit_generator.state = state
        before = text_cnn.as_rows(start)
        labels, held_back = part.column("label").to_numpy().astype(float), part.column("held_back").to_numpy()
        after = text_cnn.as_rows(text_cnn.train(
            text_cnn.from_rows(before.copy()), random, *_hashed(part, SpanHasher()), labels, held_back, epochs
        ))
        at = np.flatnonzero((after != before).any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, after[at].T.astype(float, order="C"))], ["at", *names])

    def train_each(batches):
        for batch in batches:
            for i in range(len(batch)):
                documents = batch.column("documents").slice(i, 1).flatten()
                if len(documents):
                    yield train(pa.table(documents.flatten(), names=[field.name for field in documents.type]))

    trained = parts.mapInArrow(train_each, "at BIGINT, " + ", ".join(f"{v} DOUBLE" for v in names))
    found = trained.groupBy("at").agg(*[F.avg(v).alias(v) for v in names]).toPandas()
    shared.unpersist()
    values = text_cnn.as_rows(model)
    values[found["at"].to_numpy(int)] = found[names].to_numpy()
    return text_cnn.from_rows(values)


def _log_odds_groups(rows: DataFrame, cnn: text_cnn.TextCNN) -> pd.DataFrame:
    """Rows grouped by language and near log-odds; the groups are bounded in number."""
    shared = share(rows.sparkSession, cnn)

    def score(batches):
        hasher, guess = SpanHasher(), LanguageGuess()
        for batch, data, offsets in text_chunks(batches):
            buckets, first = text_cnn.word_buckets(data, offsets, hasher)
            columns = [pa.array(x) for x in (guess.of(buckets, first), shared_value(shared).log_odds(buckets, first))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("label"), batch.column("held_back")], ["language", "z", "label", "held_back"])

    scored = rows.select("text", "label", "held_back").mapInArrow(score, "language BIGINT, z DOUBLE, label INT, held_back BOOLEAN")
    near = F.floor(F.greatest(F.lit(-30), F.least(F.lit(30), "z")) * 1024)
    found = scored.groupBy("held_back", "language", near.alias("bin")).agg(
        F.min("z").alias("low"), F.max("z").alias("high"), F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")
    ).toPandas()
    shared.unpersist()
    return found


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, usable, part_rows: int = 6_000, least_positives: int = 10, epochs: int = 12
) -> ToxicityModel:
    """Fit on the whole texts of all labelled documents.

    They are trained on in parts of about ``part_rows``; several parts share what
    they have learnt three times.  A fifth of the documents is held back to
    choose the epoch and the thresholds.  A language with fewer than
    ``least_positives`` toxic rows there takes the threshold found over all
    languages.
    """
    parts, n_parts = labelled_parts(documents, labels, "toxic", usable, part_rows)
    rows = parts.select(F.inline("documents"))
    sizes = rows.groupBy("held_back", "label").count().toPandas()
    size = lambda label, where=True: int(sizes["count"][(sizes["label"] == label) & where].sum())
    trained = ~sizes["held_back"].astype(bool)
    ones, zeros = size(1, trained), size(0, trained)
    cnn, random = text_cnn.untrained(*_count_words(rows.where("NOT held_back")), ones, zeros)
    if ones and zeros:
        # With more documents fewer passes over them take as many steps.
        rounds, passes = (1, epochs) if n_parts == 1 else (3, max(1, epochs // 6))
        for _ in range(rounds):
            cnn = _train_on_parts(parts, cnn, random, passes)
            random = random.spawn(1)[0]
    else:
        cnn.weights[:] = 0
        cnn.offset = float(np.log((size(1) + 1) / (size(0) + 1)))

    groups = _log_odds_groups(rows, cnn)
    held_back = groups[groups["held_back"].astype(bool)]
    checked = held_back if both_labels(held_back) else groups
    general = best_cut(checked) if both_labels(checked) else 0.0
    cuts = np.full(len(FUNCTION_WORDS) + 1, general)
    for k in range(len(FUNCTION_WORDS)):
        own = checked[checked["language"] == k]
        if both_labels(own, least_positives):
            cuts[k] = best_cut(own)
    return ToxicityModel(cnn, cuts)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str | Column = "text") -> Column:
    """A score from 0 to 1 for the whole text; null and empty texts score as
    texts without any evidence.  The model, whose size is fixed by the
    classifier's constants, is broadcast."""
    shared = share(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        of = shared_value(shared).scorer()
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(of(data, offsets) for _, data, offsets in text_chunks([batch]))]))

    return score(text)

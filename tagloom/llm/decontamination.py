"""Benchmark passages found in documents, copied or paraphrased.

Documents and benchmark items are compared in a latent space: the leading
right singular vectors of the TF-IDF passages of the whole corpus, from a
randomised decomposition whose sums are formed in the tasks.  Windows of every
document that lie close to an item are candidates.  A candidate counts if most
of the item's words stand in the window in order (their longest common
subsequence), or many of them and the item's answer.  In a benchmark without
answers, many words are enough if they are too numerous to meet by chance.

Only words of the benchmark can tell an item, so a document is stored as the
numbers of those words, and the latent space has one row for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.arrow_text import SpanHasher, flat_bytes, plain_words, text_chunks
from tagloom.llm.near_duplicates import own_key
from tagloom.llm.shared_objects import share, shared_value
from tagloom.llm.work_tables import written

BLOCK = 16  # words between the starts of two windows
PASSAGE_BLOCKS = 4
RANK = 160
COSINE = 0.4
RARE = 0.05  # share of documents up to which a word tells passages apart
LEAST_WORDS = 6
COPIED = 0.8
PARAPHRASED = 0.6
ANSWER_WORDS = 5
# In clean documents, up to 9 words of short items stand in order by chance.
CHANCE_WORDS = 9
SUM_WORDS = 1024  # vocabulary rows per partial sum
SUMMED_AT_ONCE = 32


@dataclass
class Item:
    item_id: int
    words: np.ndarray  # numbers in the vocabulary, from 1
    answer: np.ndarray
    answered: bool  # whether the benchmark gives the answer


def read_items(benchmark: DataFrame) -> tuple[np.ndarray, list[Item]]:
    """The sorted word hashes of a benchmark, and its items as word numbers.

    ``answer`` is taken from the column of that name, if there is one, and
    else from the last words of the text.  Items without words are left out.
    """
    columns = ["text"] + ["answer"] * ("answer" in benchmark.columns)
    table = benchmark.select("item_id", *(F.lower(name).alias(name) for name in columns)).toPandas()
    hasher = SpanHasher()

    def hashed(texts) -> list[np.ndarray]:
        data, offsets = flat_bytes(pa.array(texts, pa.string()))
        data, words = plain_words(data, offsets)
        hasher.load(data)
        return np.split(hasher.ranges(words.starts, words.ends), words.first[1:-1]) if len(offsets) > 1 else []

    texts = hashed(table["text"])
    answers = hashed(table["answer"]) if "answer" in table else [words[-ANSWER_WORDS:] for words in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts, *answers]))
    number = lambda words: np.searchsorted(vocabulary, words) + 1
    return vocabulary, [
        Item(int(i), number(t), number(a), "answer" in table) for i, t, a in zip(table["item_id"], texts, answers) if len(t)
    ]


def numbered_words(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id`` and ``words``: the vocabulary number of each word of the
    whole text, 0 for words outside it, as packed unsigned integers."""
    kind = "<u2" if len(vocabulary) < 65_535 else "<u4"
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches):
        hasher, known = SpanHasher(), shared.value
        for batch, data, offsets in text_chunks(batches):
            data, words = plain_words(data, offsets)
            hasher.load(data)
            hashes = hasher.ranges(words.starts, words.ends)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            numbers = np.where(known[at] == hashes, at + 1, 0).astype(kind)
            packed = [numbers[a:b].tobytes() for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "words"])

    # The words are compared in lower case, in all alphabets.
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        rows, "doc_id BIGINT, words BINARY"
    )


def _runs(batches, kind: str, most_words: int = 100_000):
    """Documents in runs of bounded size: ids, word numbers, first words."""
    for batch in batches:
        data, offsets = flat_bytes(batch.column("words"))
        numbers, first = np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(first, first[start] + most_words, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.column("doc_id").slice(start, end - start), numbers[first[start]:first[end]], first[start:end + 1] - first[start]
            start = end


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word, and the first block of each document."""
    sizes = np.diff(first)
    first_block = np.append(0, np.cumsum(-(-sizes // BLOCK)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    return np.repeat(first_block[:-1], sizes) + place // BLOCK, first_block


def _sums_by_key(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum rows of ``values`` with equal ``keys``, which are in order."""
    out = np.zeros((size, values.shape[1]), values.dtype)
    if len(keys):
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        out[keys[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _summed(numbered: DataFrame, of, shape: tuple[int, int]) -> np.ndarray:
    """Add up a matrix that every task forms from its documents.

    Tasks send it in blocks of rows.  Each step adds up to ``SUMMED_AT_ONCE``
    of them, with as many steps as the number of tasks needs, so neither one
    task nor the driver receives the matrices of all tasks.
    """

    def partial(batches):
        total = np.zeros(shape)
        for add in of(batches):
            total += add
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(0, shape[0], SUM_WORDS), pa.int32()),
            "sums": [total[at:at + SUM_WORDS].tobytes() for at in range(0, shape[0], SUM_WORDS)],
        })

    def add(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(sums) for sums in table["sums"]], axis=0)
        return pd.DataFrame({"part": [key[0]], "sender": [key[1]], "sums": [total.tobytes()]})

    senders = numbered.rdd.getNumPartitions()
    sums = numbered.mapInArrow(partial, "part INT, sums BINARY").withColumn("sender", F.spark_partition_id())
    while senders > 1:
        sums = sums.groupBy("part", F.floor(F.col("sender") / SUMMED_AT_ONCE).cast("int").alias("sender")).applyInPandas(
            add, "part INT, sender INT, sums BINARY"
        )
        senders = -(-senders // SUMMED_AT_ONCE)
    sums = sums.toPandas().sort_values("part")
    return np.concatenate([np.frombuffer(part) for part in sums["sums"]]).reshape(shape) if len(sums) else np.zeros(shape)


def word_weights(numbered: DataFrame, kind: str, size: int) -> np.ndarray:
    """Inverse document frequencies over all documents; index 0 weighs nothing."""

    def counts(batches):
        for ids, numbers, first in _runs(batches, kind):
            cells = np.unique(np.repeat(np.arange(len(ids)), np.diff(first)) * size + numbers)
            found = np.bincount(cells % size, minlength=size).astype(float)
            found[0] = len(ids)
            yield found[:, None]

    found = _summed(numbered, counts, (size, 1))[:, 0]
    weights = np.log((1 + found[0]) / (1 + found))
    weights[0] = 0
    return weights


def telling_weights(weights: np.ndarray, items: list[Item]) -> np.ndarray:
    """The weights without common words, but with each item's rarest ones."""
    keep = weights >= -np.log(RARE)
    for item in items:
        words = np.unique(item.words)
        keep[words[np.argsort(-weights[words], kind="stable")[:LEAST_WORDS]]] = True
    return np.where(keep, np.maximum(weights, 1e-3), 0) * (np.arange(len(weights)) > 0)


def latent_space(numbered: DataFrame, kind: str, weights: np.ndarray, rank: int = RANK, seed: int = 11) -> np.ndarray:
    """One weighted row per vocabulary word: its place in the latent space.

    Two passes over the corpus: the first finds the subspace that holds most of
    the TF-IDF passages, the second the singular vectors within it.
    """
    size, spark = len(weights), numbered.sparkSession
    width, telling = min(rank + 8, size), weights > 0
    own = np.flatnonzero(telling)
    if len(own) <= rank:  # no more words than dimensions: each word is one
        space = np.zeros((size, len(own)), np.float32)
        space[own, np.arange(len(own))] = weights[own]
        return space

    def passages(numbers, first, rows):
        """TF-IDF passages times a matrix, with the words and passages behind them."""
        block, first_block = _blocks(first)
        own = np.flatnonzero(telling[numbers])
        passage = block[own] // PASSAGE_BLOCKS
        return own, passage, _sums_by_key(passage, rows[numbers[own]], int(first_block[-1]) // PASSAGE_BLOCKS + 1)

    start = np.random.default_rng(seed).normal(size=(size, width)) * weights[:, None]
    shared = spark.sparkContext.broadcast(start.astype(np.float32))

    def spread(batches):
        for _, numbers, first in _runs(batches, kind):
            own, passage, projected = passages(numbers, first, shared.value)
            order = np.argsort(numbers[own], kind="stable")
            yield _sums_by_key(numbers[own][order], projected[passage[order]], size)

    basis, _ = np.linalg.qr(_summed(numbered, spread, (size, width)) * weights[:, None])
    inside = spark.sparkContext.broadcast((basis * weights[:, None]).astype(np.float32))

    def gram(batches):
        for _, numbers, first in _runs(batches, kind):
            _, _, projected = passages(numbers, first, inside.value)
            yield projected.T @ projected

    values, turn = np.linalg.eigh(_summed(numbered, gram, (width, width)))
    top = np.argsort(-values)[:rank]
    # Common directions count for less; rare ones are not blown up.
    scale = np.sqrt(np.maximum(values[top], 0) + max(values[top].mean(), 1e-9))
    return (basis @ (turn[:, top] / scale) * weights[:, None]).astype(np.float32)


class CommonSubsequence:
    """Length of the longest common subsequence with one fixed word list.

    The state is one integer with a bit per word of the list.
    """

    def __init__(self, words: np.ndarray):
        self.size, self.places = len(words), {}
        for at, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << at

    def length(self, words: list[int]) -> int:
        state = full = (1 << self.size) - 1
        for word in words:
            places = self.places.get(word)
            if places is not None:
                met = state & places
                state = ((state + met) | (state - met)) & full
        return self.size - state.bit_count()


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``doc_id``, ``item_id``, ``kind`` (copy or paraphrase) and ``share``, the
    part of the item's words found in order, for each item found in a document.

    Null and empty texts hold nothing, items without words are never found,
    and rows that repeat a document are searched once each.  The benchmark is
    the query set: it is held on the driver and broadcast.
    """
    spark = documents.sparkSession
    vocabulary, items = read_items(benchmark)
    schema = "doc_id BIGINT, item_id BIGINT, kind STRING, share DOUBLE"
    if not items:
        return spark.createDataFrame([], schema)
    kind = "<u2" if len(vocabulary) < 65_535 else "<u4"
    numbered = written(numbered_words(documents, vocabulary), "numbered-words")
    weights = telling_weights(word_weights(numbered, kind, len(vocabulary) + 1), items)
    space = latent_space(numbered, kind, weights)
    # A window of this many blocks holds the item wherever it starts.
    scales: dict[int, list[int]] = {}
    for i, item in enumerate(items):
        scales.setdefault(-(-(len(item.words) + BLOCK - 1) // BLOCK), []).append(i)
    places = np.stack([space[item.words].sum(axis=0) for item in items])
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-12)
    shared = share(spark, (weights > 0, space, items, scales, places))

    def rows(batches):
        telling, space, items, scales, places = shared_value(shared)
        whole = [CommonSubsequence(item.words) for item in items]
        answer = [CommonSubsequence(item.answer) for item in items]
        for ids, numbers, first in _runs(batches, kind):
            if not len(numbers):
                continue
            block, first_block = _blocks(first)
            own = np.flatnonzero(telling[numbers])
            sums = _sums_by_key(block[own], space[numbers[own]], int(first_block[-1]))
            left = np.repeat(first_block[1:], np.diff(first_block)) - np.arange(len(sums))
            document = np.repeat(np.arange(len(ids)), np.diff(first_block))
            window, found = np.zeros_like(sums), {}
            for scale in range(1, max(scales) + 1):
                reach = len(sums) - scale + 1
                if reach > 0:
                    window[:reach] += sums[scale - 1:] * (left[:reach, None] >= scale)
                if scale not in scales:
                    continue
                near = window @ places[scales[scale]].T
                near /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-12)
                for at, i in zip(*(x.tolist() for x in np.nonzero(near >= cosine))):
                    row, i = int(document[at]), scales[scale][i]
                    begin = int(first[row]) + BLOCK * (at - int(first_block[row]))
                    words = numbers[begin:min(begin + BLOCK * scale, int(first[row + 1]))].tolist()
                    in_order = whole[i].length(words)
                    share = in_order / whole[i].size
                    if share < PARAPHRASED or share <= found.get((row, i), (0,))[0]:
                        continue
                    if share >= COPIED:
                        found[row, i] = (share, "copy")
                    elif (not items[i].answered and in_order > CHANCE_WORDS) or answer[i].length(words) >= 0.8 * answer[i].size:
                        found[row, i] = (share, "paraphrase")
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[row].as_py() for row, _ in found], pa.int64()),
                "item_id": pa.array([items[i].item_id for _, i in found], pa.int64()),
                "kind": pa.array([k for _, k in found.values()], pa.string()),
                "share": pa.array([s for s, _ in found.values()], pa.float64()),
            })

    return numbered.mapInArrow(rows, schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, all columns.

    Rows without ``doc_id`` are told apart by their texts.
    """
    key = "key"
    while key in documents.columns:
        key += "_"
    leaks = find_leaks(documents.select(own_key().alias("doc_id"), "text"), benchmark)
    leaked = written(leaks.select(F.col("doc_id").alias(key)).distinct(), "leaked-documents")
    return documents.withColumn(key, own_key()).join(leaked, key, "left_anti").drop(key)

"""Phrases of two to four words that keep together, mined per language.

Texts are read once, in chunks with a vocabulary of their own.  Words that are
frequent over all documents get ids, and every chunk counts its n-grams of
frequent words in a counting quotient filter.  The filters are cut into ranges
of quotients, whose size is even whatever the words, and each range is merged
in a task of its own.  A phrase can be frequent only if all its words are, so
nothing is lost by leaving the others out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.arrow_text import Spans, text_chunks
from tagloom.llm.quotient_filter import Layout, counted, from_planes, merged, packed, planes, unpacked
from tagloom.llm.work_tables import written

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
CHUNK_BYTES = 8 << 20
SHARD_ENTRIES = 4_000_000
LEAST_SHARDS = 64
SALTS = 32

CHUNKS = "chunk BIGINT, tokens BINARY, words ARRAY<STRUCT<lang: STRING, word: STRING, n: BIGINT>>"
FILTERS = "pairs BOOLEAN, shard INT, slots BINARY, runs BINARY, remainders BINARY, counts BINARY"
NGRAMS = ", ".join(f"id{i} BIGINT" for i in range(LONGEST)) + ", f BIGINT"


def pieces_of_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Spans, np.ndarray]:
    """Lower-case bytes, the words in them, and whether each starts a piece."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    kind = np.zeros(256, np.uint8)
    kind[list(SPACES)], kind[list(PIECE_ENDS)] = 1, 2
    kind = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside, before = np.append(kind == 0, False), np.append(False, kind == 0)
    words = Spans(np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge)), offsets)
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kind == 2, out=ends[1:])
    ends += np.cumsum(edge)
    piece = ends[words.starts]
    return data, words, np.diff(piece, prepend=-1) != 0


def chunk_words(documents: DataFrame) -> DataFrame:
    """Runs of documents as numbered words, with the words of each number.

    ``tokens`` holds the byte planes of 32-bit numbers: a word's place in
    ``words`` plus one, and 0 between pieces.
    """

    def rows(batches):
        task, n = TaskContext.get().partitionId(), 0
        for batch, data, offsets in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            data, words, starts_piece = pieces_of_words(data, offsets)
            if not len(words.starts):
                continue
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[words.starts] += 1
            in_word[words.ends] -= 1
            letters = data[np.cumsum(in_word[:-1], dtype=np.int8) > 0]
            ends = np.append(0, np.cumsum(words.ends - words.starts))
            texts = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[words.rows()].astype(np.int64)
            pair, token, count = np.unique(
                lang * len(texts.dictionary) + texts.indices.to_numpy(), return_inverse=True, return_counts=True
            )
            tokens = np.zeros(len(token) + int(starts_piece.sum()), np.uint32)
            tokens[np.arange(len(token)) + np.cumsum(starts_piece)] = token + 1
            lang, word = np.divmod(pair, len(texts.dictionary))
            vocabulary = pa.StructArray.from_arrays(
                [langs.dictionary.take(pa.array(lang)), texts.dictionary.take(pa.array(word)).cast(pa.string()), pa.array(count, pa.int64())],
                ["lang", "word", "n"],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + n]), pa.array([planes(tokens)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(pair)], pa.int32()), vocabulary)],
                ["chunk", "tokens", "words"],
            )
            n += 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    return documents.select("text", lang).mapInArrow(rows, CHUNKS)


def layouts(largest_id: int, occurrences: int) -> tuple[int, Layout, Layout]:
    """Bits per word id, and the layouts of word pairs and of longer n-grams."""
    shard_bits = (max(LEAST_SHARDS, -(-occurrences // SHARD_ENTRIES)) - 1).bit_length()
    width = max(int(largest_id).bit_length(), shard_bits, 20)
    if width > 31:
        raise ValueError(f"word id {largest_id} does not fit in 31 bits")
    return width, Layout.of(width, shard_bits), Layout.of(2 * width, shard_bits)


def ngram_filters(chunks: DataFrame, width: int, pairs: Layout, longer: Layout) -> DataFrame:
    """The n-grams of each chunk as filters, one row per chunk and shard.

    ``ids`` lists the places of frequent words in the chunk's vocabulary and
    their ids.  Word pairs have filters of their own, with short remainders.
    """

    def rows(batches):
        w = np.uint64(width)
        for batch in batches:
            for tokens, ids in zip(batch.column("tokens"), batch.column("ids")):
                tokens = from_planes(tokens.as_buffer(), np.uint32)
                place, number = (ids.values.field(name).to_numpy() for name in ("pos", "id"))
                lookup = np.zeros(int(tokens.max()) + 1, np.uint64)
                lookup[place + 1] = number
                words = np.append(lookup[tokens], np.zeros(LONGEST, np.uint64))
                columns = [words[i:len(tokens) + i] for i in range(LONGEST)]
                # One length at a time: only its n-grams are held in memory.
                at = np.flatnonzero(columns[0])
                for size in range(2, LONGEST + 1):
                    at = at[columns[size - 1][at] > 0]
                    layout = pairs if size == 2 else longer
                    a, b, *more = (column[at] for column in columns[:size])
                    if more:
                        a, b = (a << w) | b, more[0] << w
                        b |= more[1] if size == 4 else np.uint64(0)
                    del more
                    parts = [(shard, *packed(part)) for shard, part in layout.shards(counted(*layout.split(a, b)))]
                    del a, b
                    if parts:
                        shard, *blobs = zip(*parts)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([size == 2] * len(parts)), pa.array(shard, pa.int32()), *(pa.array(blob, pa.binary()) for blob in blobs)],
                            ["pairs", "shard", "slots", "runs", "remainders", "counts"],
                        )

    return chunks.mapInArrow(rows, FILTERS)


def merged_counts(filters: DataFrame, width: int, pairs: Layout, longer: Layout, min_count: int) -> DataFrame:
    """N-grams found ``min_count`` times or more in all chunks, as word ids."""

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = (table.column(name).to_pylist() for name in ("slots", "runs", "remainders", "counts"))
        total = merged([unpacked(*blobs) for blobs in zip(*columns)])
        often = total.counts >= min_count
        is_pairs = key[0].as_py()
        a, b = (pairs if is_pairs else longer).join(total.quotients[often], total.remainders[often])
        w, low = np.uint64(width), np.uint64((1 << width) - 1)
        ids = (a, b, a & np.uint64(0), b & np.uint64(0)) if is_pairs else (a >> w, a & low, b >> w, b & low)
        return pa.Table.from_arrays(
            [pa.array(c.astype(np.int64)) for c in (*ids, total.counts[often])], [*(f"id{i}" for i in range(LONGEST)), "f"]
        )

    return filters.groupBy("pairs", "shard").applyInArrow(merge, NGRAMS)


def frequent_phrases(documents: DataFrame, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """Words per language, and the frequent words and phrases.

    The first table has ``lang`` and ``n``, all word occurrences.  The second
    has ``lang``, ``words``, ``phrase`` (the words joined by spaces) and ``f``,
    its contiguous occurrences within pieces, of one to four words.
    """
    chunks = written(chunk_words(documents), "phrase-chunks")
    vocabulary = chunks.select("chunk", F.posexplode("words").alias("pos", "w")).select("chunk", "pos", "w.*")
    counts = written(vocabulary.groupBy("lang", "word").agg(F.sum("n").alias("f")), "phrase-words")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))

    # The row number of a written task is unique, dense and stable.
    place = F.monotonically_increasing_id()
    frequent = written(
        counts.where(F.col("f") >= min_count)
        .select("lang", "word", "f", F.shiftright(place, 33).alias("task"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row")),
        "phrase-frequent-words",
    )
    size = frequent.agg(F.max("task"), F.max("row"), F.sum("f")).first()
    task_bits, row_bits = (int(n or 0).bit_length() for n in size[:2])
    frequent = frequent.select("lang", "word", "f", (F.shiftleft("task", row_bits) + F.col("row") + 1).alias("id"))
    plan = layouts(1 << (task_bits + row_bits), 2 * int(size[2] or 0))

    ids = vocabulary.join(frequent, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("pos", "id")).alias("ids"))
    filters = ngram_filters(chunks.select("chunk", "tokens").join(ids, "chunk").select("tokens", "ids"), *plan)
    ngrams = written(merged_counts(filters, *plan, min_count), "phrase-ngrams")

    key = [*(f"id{i}" for i in range(LONGEST)), "f"]
    spelled = (
        ngrams.select(*key, F.posexplode(F.array(*key[:-1])).alias("pos", "id")).where("id > 0")
        .join(frequent.select("id", "lang", "word"), "id")
        .groupBy(*key).agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("pos", "word")))["word"].alias("words"))
    )
    both = spelled.select("lang", "words", "f").unionByName(frequent.select("lang", F.array("word").alias("words"), "f"))
    return totals, written(both.withColumn("phrase", F.array_join("words", " ")), "phrase-counts")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the score of their weakest cut.

    Cutting after the first k words gives the counts ``l`` and ``r`` of both
    parts and the score floor(2000000 * a / (l + r)), computed in decimals.
    """
    several = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
    size = F.size("words")
    cuts = several.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("tail"),
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV CAST(l + r AS DECIMAL(20, 0))")
    return (
        cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def within_longer(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, the count of the most frequent such."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform("
        "sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2)
    return longer.select("lang", "f", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(documents: DataFrame, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.  A phrase is left out if a
    longer frequent phrase holds it in ``covered_percent`` of its occurrences
    or more.  Null texts are empty, a null language is ``und``, repeated rows
    count each time, and other columns are ignored.
    """
    totals, phrases = frequent_phrases(documents, min_count)
    kept = scored(phrases).join(within_longer(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    # A common language is ranked in salted parts first.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

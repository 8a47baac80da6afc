"""Classes of near-duplicate documents.

Equal texts are grouped first.  The distinct texts get ProbMinHash signatures
over their sets of word shingles; texts that share a band of registers are
candidates, and a link counts only if the exact Jaccard similarity of their
shingle sets reaches the threshold.  Classes are the connected components of
the links.

Every text is first compared with one leader, the text of its buckets that
shares most with others, so thousands of near copies cost one comparison each.  Leaders of
other buckets, and then the other texts, are compared only where a bucket still
holds several classes.  What is left in large buckets is searched exactly: two
alike texts of different classes must share one of their rarest shingles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.arrow_text import SpanHasher, flat_bytes, text_chunks
from tagloom.llm.components import component_roots
from tagloom.llm.prob_minhash import band_keys, shingles, signatures
from tagloom.llm.work_tables import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 5 registers in each of 24 bands, texts of similarity 0.8 share no band
# once in 14,000 cases.
BANDS = 24
BAND_REGISTERS = 5
NEIGHBOURS = 8
CELL_ROWS = 1_000
SKETCH_WORDS = 8


def own_key() -> Column:
    """``doc_id``, or a hash of the text for rows without one."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(F.coalesce("text", F.lit(""))))


def text_signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (see ``own_key``), ``text_key`` (equal for equal
    texts) and the keys of its bands.

    All shingles weigh the same, as in the similarity that decides a link.
    Texts without words have no bands.
    """

    def rows(batches):
        hasher = SpanHasher()
        for batch, data, offsets in text_chunks(batches):
            own, runs, _ = shingles(data, offsets, hasher, shingle_words)
            owners = signatures(own, runs, np.ones(len(runs)), batch.num_rows, BANDS * BAND_REGISTERS)
            keys = band_keys(owners, BANDS).view(np.int64)
            filled = np.zeros(batch.num_rows, bool)
            filled[own] = True
            ends = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
            text = [
                hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("key"), pa.array(text, pa.binary()),
                    pa.ListArray.from_arrays(ends, keys[filled].ravel()),
                ],
                ["doc_id", "key", "text_key", "bands"],
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), own_key().alias("key"), "text").mapInArrow(
        rows, "doc_id BIGINT, key BIGINT, text_key BINARY, bands ARRAY<BIGINT>"
    )


def jaccard(left: pa.Array, right: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of two columns, row by row."""
    hasher, sizes, found = SpanHasher(), [], []
    for column in (left, right):
        data, offsets = flat_bytes(column)
        rows, runs, _ = shingles(data, offsets, hasher, shingle_words)
        sizes.append(np.bincount(rows, minlength=len(column)))
        found.append((rows, runs))
    rows, runs = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    twice = (rows[1:] == rows[:-1]) & (runs[1:] == runs[:-1])
    shared = np.bincount(rows[1:][twice], minlength=len(left))
    return shared / np.maximum(sizes[0] + sizes[1] - shared, 1)


def confirmed(pairs: DataFrame, documents: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    texts = documents.select(own_key().alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        step = 128
        parts = [
            jaccard(left.slice(at, step), right.slice(at, step), shingle_words) >= similarity
            for at in range(0, len(left), step)
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *parts]))

    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .where(alike("left", "right")).select("a", "b")
    )


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``id``, ``band``, size ``n``, ``leader`` and its ``reach``,
    for all buckets of two or more texts.

    The leader is the text whose buckets hold the most texts.  In a group of
    edited copies that is the text closest to all others, mostly the original.
    Sizes and leaders are written first, so that Spark can split a bucket with
    very many texts when it joins them.
    """
    rows = texts.select("id", F.posexplode("bands").alias("band", "bucket"))
    sizes = written(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shared = written(rows.join(sizes, "bucket"), "shared")
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    leaders = shared.select("bucket", "id").join(reach, "id").groupBy("bucket").agg(
        F.max(F.struct("reach", F.bitwise_not("id").alias("inverse"))).alias("top")
    ).select("bucket", F.bitwise_not("top.inverse").alias("leader"), "top.reach")
    return written(shared.join(written(leaders, "leaders"), "bucket"), "buckets")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _other_leaders(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts and the leaders of their buckets that are in different classes."""
    pairs = _ordered(buckets.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    of = lambda node: roots.select(F.col("a").alias(node), F.col("b").alias(f"{node}_root"))
    return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(
        "coalesce(a_root, a) <> coalesce(b_root, b)"
    ).select("a", "b")


def _pairs_across(buckets: DataFrame, texts: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Pairs of different classes within buckets.

    The first turn pairs all texts of small buckets.  Large buckets are split
    by a second band, another one each turn: alike texts share about eight
    bands, so they are likely to meet in one of these smaller groups, where
    one text, drawn anew each turn, stands for its class.  A group that is
    still large is cut into cells, so no task holds it whole, and each text
    meets the next ``NEIGHBOURS`` in a random order.
    """
    classes = texts.join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
        "id", F.coalesce("root", "id").alias("root"), "bands"
    )
    small = F.col("n") <= NEIGHBOURS + 1
    second = F.get("bands", (F.col("band") + 1 + (turn - 1) % (BANDS - 1)) % BANDS)
    placed = buckets.where(F.lit(turn == 1) | ~small).join(classes, "id").select(
        F.when(small, F.col("bucket")).otherwise(F.xxhash64("bucket", second)).alias("bucket"),
        "id", "root", F.when(small, F.col("id")).alias("alone"),
    ).groupBy("bucket", "root", "alone").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("id"))
    mixed = placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low <> high").select(
        "bucket", F.ceil(F.col("n") / CELL_ROWS).alias("cells"), (F.col("n") <= NEIGHBOURS + 1).alias("small")
    )
    order = F.xxhash64("id", "bucket", F.lit(turn))
    cells = placed.join(mixed, "bucket").select(
        "bucket", "id", "root", "small", F.pmod(order, F.col("cells")).alias("cell"), order.alias("place")
    )
    following = F.expr(
        "collect_list(struct(id AS b, root AS other)) OVER (PARTITION BY bucket, cell ORDER BY place, id "
        f"ROWS BETWEEN 1 FOLLOWING AND {NEIGHBOURS} FOLLOWING)"
    )
    met = cells.select(F.col("id").alias("a"), "root", "small", following.alias("next")).select(
        "a", "root", "small", F.inline(F.filter("next", lambda met: met["other"] != F.col("root")))
    ).withColumn("every", F.when(F.col("small"), F.col("b")))
    return _ordered(met.groupBy("a", "other", "every").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("b")))


def _shingle_sets(documents: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``size``, ``runs`` (the shingles) and ``sketch`` of some texts.

    Bit i of a sketch tells whether an odd number of shingles fall on i, so two
    sketches differ in no more bits than the sets differ in shingles.
    """
    bits = 64 * SKETCH_WORDS

    def rows(batches):
        hasher = SpanHasher()
        for batch, data, offsets in text_chunks(batches):
            own, runs, _ = shingles(data, offsets, hasher, shingle_words)
            sizes = np.bincount(own, minlength=batch.num_rows)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            odd = np.bincount(own * bits + (runs % np.uint64(bits)).astype(np.int64), minlength=batch.num_rows * bits) % 2
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
            places = np.arange(0, len(sketch) + 1, SKETCH_WORDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, runs.view(np.int64)),
                    pa.ListArray.from_arrays(places, sketch),
                ],
                ["id", "size", "runs", "sketch"],
            )

    return documents.select(own_key().alias("id"), "text").join(ids, "id").dropDuplicates(["id"]).mapInArrow(
        rows, "id BIGINT, size BIGINT, runs ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
    )


def _at_least(share: float, of: Column) -> Column:
    return F.ceil(share * of - 1e-6)


def _pairs_by_rare_shingles(sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can reach the similarity.

    Shingles are ordered from rare to common.  Texts of sizes m and n are alike
    only if they share s / (1 + s) * (m + n) shingles, so the first shared one
    has at least as many from it on in both texts.  For the smaller text that
    leaves about a ninth of its shingles at similarity 0.8, so a passage that many
    texts share does not bring them together unless it makes them alike.  The
    largest class of a shingle is not paired with itself.
    """
    runs = sets.select("id", "size", F.explode("runs").alias("run"))
    common = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("texts", F.lit(1)), "run")
    placed = runs.join(common, "run", "left").withColumn("rest", F.col("size") + 1 - F.row_number().over(rarest)).where(
        F.col("texts").isNotNull() & (F.col("rest") >= _at_least(similarity, F.col("size")))
    )
    held = written(
        placed.join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left")
        .select("run", "id", "size", "rest", F.coalesce("root", "id").alias("root")),
        "rare-shingles",
    )
    mixed = held.groupBy("run", "root").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.count("*").alias("classes"), F.max_by("root", F.struct("n", "root")).alias("main")
    ).where("classes > 1")
    mixed = written(mixed.select("run", "main"), "mixed-shingles")
    held = held.join(mixed, "run").join(sets.select("id", "sketch"), "id").withColumn(
        "main", F.col("main") == F.col("root")
    )
    share = 2 * similarity / (1 + similarity)
    # Texts of the main class meet only the others, which are listed twice.
    small = held.where(F.col("rest") >= _at_least(share, F.col("size"))).withColumn("side", F.col("main").cast("int"))
    large = held.withColumn("side", F.explode(F.when(F.col("main"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
    x, y = small.alias("x"), large.alias("y")
    both = F.col("x.size") + F.col("y.size")
    needed = _at_least(share / 2, both)
    differ = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS))
    return _ordered(x.join(
        y,
        (F.col("x.run") == F.col("y.run")) & (F.col("x.side") == F.col("y.side")) & (F.col("x.root") != F.col("y.root"))
        & (F.col("x.size") <= F.col("y.size")) & (F.least("x.rest", "y.rest") >= needed) & (differ <= both - 2 * needed),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def _keyed_classes(documents: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``key`` of each document with ``text``, the first document
    with its text, and ``first``, the first of its class: structs of ``nameless``
    (true if no such document has a ``doc_id``) and ``id``, its key."""
    signed = written(text_signatures(documents, shingle_words), "signatures")
    texts = written(
        signed.groupBy("text_key").agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "key", "bands")).alias("first"))
        .select("text_key", "first.nameless", F.col("first.key").alias("id"), "first.bands"),
        "texts",
    )
    buckets = _shared_buckets(texts)
    nearest = F.max_by("leader", F.struct("reach", F.bitwise_not("leader")))
    pairs = written(_ordered(buckets.groupBy(F.col("id").alias("a")).agg(nearest.alias("b"))), "pairs")
    roots = component_roots(confirmed(pairs, documents, similarity, shingle_words))
    tested, turn, found = pairs, 0, True
    while found or turn < 2:
        pairs = _pairs_across(buckets, texts, roots, turn) if turn else _other_leaders(buckets, roots)
        pairs = written(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        links = written(confirmed(pairs, documents, similarity, shingle_words), "links")
        found = not links.isEmpty()
        if found:
            roots = component_roots(roots.union(links))
        tested, turn = tested.union(pairs), turn + 1
    crowded = buckets.where(F.col("n") > NEIGHBOURS + 1).select("id").distinct()
    sets = written(_shingle_sets(documents, crowded, shingle_words), "shingle-sets")
    pairs = written(_pairs_by_rare_shingles(sets, roots, similarity).join(tested, ["a", "b"], "left_anti"), "pairs")
    links = written(confirmed(pairs, documents, similarity, shingle_words), "links")
    if not links.isEmpty():
        roots = component_roots(roots.union(links))
    classes = texts.join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
        "text_key", F.coalesce("root", "id").alias("root"), F.struct("nameless", "id").alias("text")
    )
    # The root of a class is its smallest key, which may belong to a text without doc_id.
    firsts = classes.groupBy("root").agg(F.min("text").alias("first"), F.max("text.nameless").alias("some")).where("some")
    named = classes.join(firsts.select("root", "first"), "root", "left").select(
        "text_key", "text", F.coalesce("first", F.struct(F.lit(False).alias("nameless"), F.col("root").alias("id"))).alias("first")
    )
    return signed.select("doc_id", "key", "text_key").join(named, "text_key").drop("text_key")


def duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and
    ``text_id`` (the smallest ``doc_id`` with exactly this text).

    A document without near duplicates is a class of its own.  Texts without
    words are alike only if equal; null counts as empty.  Rows that repeat a
    ``doc_id`` are the same document.  Rows without ``doc_id`` belong to the
    class of their text; an id is null only if all its documents have none.
    Other columns are ignored.
    """
    name = lambda of: F.when(~F.col(f"{of}.nameless"), F.col(f"{of}.id"))
    return _keyed_classes(documents, similarity, shingle_words).select(
        "doc_id", name("first").alias("class_id"), name("text").alias("text_id")
    ).distinct()


def first_of_each_class(
    documents: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The documents with the smallest ``doc_id`` of their class, all columns.

    A class in which no document has a ``doc_id`` keeps one of them.
    """
    key = "key"
    while key in documents.columns:
        key += "_"
    kept = _keyed_classes(documents, similarity, shingle_words).where("key = first.id").select(F.col("key").alias(key))
    return documents.withColumn(key, own_key()).join(kept.distinct(), key, "left_semi").dropDuplicates([key]).drop(key)

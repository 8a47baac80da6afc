"""A trie of conversations by their shared openings.

Conversations are cut into blocks of a fixed number of turns.  They are grouped
by successive block digests first.  Only where different blocks follow the same
opening are the blocks cut at every turn and grouped again; elsewhere all turns
of a block are shared by the same conversations.  A training job that caches
shared openings saves the tokens that the trie counts.

A node is named by its smallest conversation.  The nodes that carry one name
follow each other, so the trie is a small tree of such chains, and sums over
subtrees take a number of steps that grows with the logarithm of its height.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written

BLOCK_TURNS = 4
# Conversation ids of one end are hashed in runs of neighbouring ids.
RUN_BITS = 10


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), two hashes of the turn at that depth,
    and ``chars``, its length in code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    return rows.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", *[F.xxhash64(F.lit(seed), "depth", "digest").alias(f"h{seed}") for seed in (0, 1)], "chars"
    )


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns.

    An opening is identified by the exclusive-or of its turns' hashes, which
    include their depth.  ``o0`` and ``o1`` identify what comes before the block
    and ``e0`` and ``e1`` what ends with it.
    """
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")
    blocks = turn_digests(turns).groupBy("conv_id", block).agg(
        F.bit_xor("h0").alias("x0"), F.bit_xor("h1").alias("x1"),
        F.sort_array(F.collect_list(F.struct("depth", "h0", "h1", "chars"))).alias("turns"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("block")
    ends = [F.bit_xor(f"x{i}").over(so_far).alias(f"e{i}") for i in (0, 1)]
    return blocks.select("conv_id", "block", "turns", "x0", "x1", *ends).select(
        "conv_id", "block", "turns", *[F.col(f"e{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"o{i}") for i in (0, 1)], "e0", "e1"
    )


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """The nodes below the root: ``k0`` and ``k1`` identify the opening and
    ``p0`` and ``p1`` that of its parent."""
    groups = blocks.groupBy("o0", "o1", "e0", "e1").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")
    )
    groups = written(groups, "trie-blocks")
    siblings = groups.groupBy("o0", "o1").agg((F.count("*") > 1).alias("diverge"))
    # Every turn of a block, with the opening that it completes.
    step = lambda s, t: F.struct(
        s["k0"].bitwiseXOR(t["h0"]).alias("k0"), s["k1"].bitwiseXOR(t["h1"]).alias("k1"), s["k0"].alias("p0"), s["k1"].alias("p1"),
        t["depth"].alias("depth"), t["chars"].alias("chars"),
    )
    start = F.struct(
        F.col("o0").alias("k0"), F.col("o1").alias("k1"), F.col("o0").alias("p0"), F.col("o1").alias("p1"), F.lit(0).alias("depth"), F.lit(0).alias("chars")
    )
    path = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda n: F.aggregate(F.slice("turns", F.lit(1), n), start, step))
    turns = groups.join(siblings, ["o0", "o1"]).select("diverge", "n_convs", "conv_id", F.inline(path))
    columns = ["k0", "k1", "p0", "p1", "depth", "chars"]
    refined = turns.where("diverge").groupBy(*columns).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return refined.unionByName(turns.where("NOT diverge").drop("diverge"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each opening,
    ascending and joined by commas, in bounded memory whatever their number."""
    run = F.shiftright("conv_id", RUN_BITS).alias("run")
    runs = ends.groupBy("k0", "k1", run).agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def rows(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for *this, ids in zip(*(batch.column(c).to_pylist() for c in ("k0", "k1", "ids"))):
                if this == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = this, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["k0", "k1", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], ["k0", "k1", "ends_sha256"])

    return runs.repartition("k0", "k1").sortWithinPartitions("k0", "k1", "run").select("k0", "k1", "ids").mapInArrow(
        rows, "k0 BIGINT, k1 BIGINT, ends_sha256 STRING"
    )


def chain_totals(chains: DataFrame) -> DataFrame:
    """Sums over each chain and all chains below it, by doubling steps.

    ``chains`` has ``conv_id``, ``above`` (the chain that it hangs from, null
    for the root's), ``leaves`` and ``saved``.  After n steps a chain holds the
    sums of the chains less than 2^n below it and points 2^n chains up.
    """
    while not chains.where(F.col("above").isNotNull()).isEmpty():
        below = chains.where(F.col("above").isNotNull()).groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        higher = chains.where(F.col("above").isNotNull()).select(F.col("conv_id").alias("above"), F.col("above").alias("higher"))
        chains = written(
            chains.join(below, "conv_id", "left").join(higher, "above", "left").select(
                "conv_id", F.col("higher").alias("above"),
                *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
            ),
            "trie-chains",
        )
    return chains.drop("above")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are put in
    the order of ``turn`` (null first, ties by role and a digest of the text).
    ``conversations`` lists all ``conv_id``, once each, if some have no turns.
    Null roles and texts are empty, repeated rows are turns of their own, rows
    without ``conv_id`` belong to no conversation, and other columns are
    ignored.  Without conversations there is no node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens``
    (both over the subtree; each node saves its last text for all members but
    one) and ``ends_sha256`` of the members that end there.
    """
    blocks = written(conversation_blocks(turns), "trie-conversations")
    if conversations is None:
        conversations = blocks.where("block = 0").select("conv_id")
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("e0", "e1"), "block").alias("end"))
    zero = F.lit(0).cast("bigint")
    ends = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("end.e0", zero).alias("k0"), F.coalesce("end.e1", zero).alias("k1")
    )
    ends = written(ends, "trie-ends")
    nothing = F.lit(None).cast("bigint")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        zero.alias("k0"), zero.alias("k1"), nothing.alias("p0"), nothing.alias("p1"), F.lit(0).alias("depth"), F.lit(0).alias("chars"),
        "n_convs", "conv_id",
    )
    nodes = written(trie_nodes(blocks).unionByName(root), "trie-nodes")
    parents = nodes.select(F.col("k0").alias("p0"), F.col("k1").alias("p1"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("p0").alias("k0"), F.col("p1").alias("k1")).agg(F.count("*").alias("n_children"))
    nodes = written(
        nodes.join(parents, ["p0", "p1"], "left").join(children, ["k0", "k1"], "left").join(end_digests(ends), ["k0", "k1"], "left").select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            F.col("n_children").isNull().cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        ),
        "trie-linked-nodes",
    )

    # Where chains hang from each other, and what each adds there.
    own = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    tops = nodes.where(F.col("parent_conv_id").isNull() | (F.col("parent_conv_id") != F.col("conv_id"))).select(
        "conv_id", F.col("parent_conv_id").alias("above"), (F.col("depth") - 1).alias("depth")
    )
    totals = chain_totals(written(own.join(tops, "conv_id").select("conv_id", "above", "leaves", "saved"), "trie-chains"))
    hanging = tops.where(F.col("above").isNotNull()).join(totals, "conv_id").groupBy(F.col("above").alias("conv_id"), "depth").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    downwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    subtree = lambda c: F.sum(F.col(c) + F.coalesce(f"more_{c}", zero)).over(downwards)
    return nodes.join(hanging, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        subtree("leaves").alias("n_leaves"), subtree("saved").alias("saved_tokens"), "ends_sha256",
    )

"""Contiguous shards of near-equal size that never split a group of copies.

Groups of equal texts are ordered by a hash of the text and cut into runs, so
that the largest run is as small as it can be.  The smallest feasible capacity
is found by binary search with a greedy check.  The search needs the sizes of
single groups only near the cuts: everywhere else it works on sums over hash
prefixes, so what reaches the driver does not grow with the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written

FIRST_DIGITS = 4  # hash digits of the first sums: at most 65,536 rows
MORE_DIGITS = 2
KEY_DIGITS = 32
SLOT_CELLS = 256  # cells per shard in which slots are numbered


@dataclass
class Blocks:
    """Runs of neighbouring groups: the hash prefix they share, their total
    size, number of groups and largest group."""

    prefix: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    largest: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.prefix)
        for name in ("prefix", "size", "groups", "largest"):
            setattr(self, name, getattr(self, name)[order])


def greedy_cuts(blocks: Blocks, capacity: int, shards: int, divisible: bool) -> list[float] | None:
    """Where each shard ends if filled from the left up to ``capacity``.

    A group larger than the capacity takes a shard of its own.  Blocks of
    several groups are whole, or, if ``divisible``, may be cut anywhere and
    hold such a group for free, which never needs more shards than the groups
    themselves.  Ends are block positions, with the used share of a cut block.
    None: the shards do not suffice.
    """
    several = blocks.groups > 1
    size = np.where(divisible & several & (blocks.largest > capacity), blocks.size - blocks.largest, blocks.size)
    total = np.append(0, np.cumsum(size))
    at, used, cuts = 0, 0, []
    while at < len(size):
        if len(cuts) == shards:
            return None
        reach = total[at] + used + capacity
        end = int(np.searchsorted(total, reach, side="right")) - 1
        if end < len(size) and divisible and several[end]:
            at, used = end, int(reach - total[end])
        elif end > at or used:
            at, used = end, 0
        elif several[at]:
            return None
        else:
            at, used = at + 1, 0
        cuts.append(at + (used / size[at] if used else 0))
    return cuts


def smallest_capacity(blocks: Blocks, shards: int, divisible: bool) -> int:
    low, high = 1, max(1, int(blocks.size.sum()))
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(blocks, middle, shards, divisible) is None:
            low = middle + 1
        else:
            high = middle
    return low


def undecided(blocks: Blocks, shards: int) -> np.ndarray:
    """Positions of blocks whose single groups can still move a cut."""
    low = smallest_capacity(blocks, shards, divisible=True)
    several = blocks.groups > 1
    large = np.flatnonzero(several & (blocks.size >= low))
    if len(large):
        return large
    high = smallest_capacity(blocks, shards, divisible=False)
    near = np.zeros(len(several), bool)
    first = greedy_cuts(blocks, low, len(several) + shards, divisible=False)
    last = greedy_cuts(blocks, high, shards, divisible=True)
    last += [len(several)] * (shards - len(last))
    for a, b in zip(first[:shards], last):
        near[int(a):int(np.ceil(b)) + 1] = True
    return np.flatnonzero(near & several)


def shard_starts(groups: DataFrame, shards: int) -> list[str]:
    """The hash at which each shard but the first begins.

    ``groups`` has one row per group: ``key`` (hexadecimal hash) and ``size``.
    """

    def sums(table: DataFrame, digits: int) -> Blocks:
        found = table.groupBy(F.substring("key", 1, digits).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count("*").alias("groups"), F.max("size").alias("largest")
        ).toPandas()
        return Blocks(found["prefix"].to_numpy(str), *(found[c].to_numpy(np.int64) for c in ("size", "groups", "largest")))

    digits = FIRST_DIGITS
    blocks = sums(groups, digits)
    while len(open_blocks := undecided(blocks, shards)):
        prefixes = blocks.prefix[open_blocks]
        chosen = F.lit(False)
        for length in np.unique(np.char.str_len(prefixes)):
            own = [str(p) for p in prefixes[np.char.str_len(prefixes) == length]]
            chosen = chosen | F.substring("key", 1, int(length)).isin(own)
        digits = min(digits + MORE_DIGITS, KEY_DIGITS)
        finer, rest = sums(groups.where(chosen), digits), np.delete(np.arange(len(blocks.size)), open_blocks)
        blocks = Blocks(*(
            np.append(getattr(blocks, name)[rest], getattr(finer, name)) for name in ("prefix", "size", "groups", "largest")
        ))
    capacity = smallest_capacity(blocks, shards, divisible=False)
    cuts = greedy_cuts(blocks, capacity, shards, divisible=False)
    return [str(blocks.prefix[int(cut)]) for cut in cuts if cut < len(blocks.size)]


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into a shard: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its gapless number within the shard.

    The size is the text's UTF-8 length plus 8.  Equal texts share a shard; a
    null text counts as an empty one.  The largest shard is as small as this
    order of texts allows, except that a group larger than an even share fills
    a shard alone.  Repeated rows each get a slot; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.md5(text).alias("key"),
            (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        ),
        "shard-rows",
    )
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    shard = F.lit(0)
    for start in shard_starts(groups, shards):
        shard = shard + (F.col("key") >= start).cast("int")
    # Slots are numbered in cells of a shard, so that no task holds a whole one.
    placed = rows.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"),
        F.pmod(F.xxhash64("doc_id", "key"), F.lit(SLOT_CELLS)).cast("int").alias("cell"),
    )
    counts = placed.groupBy("shard", "cell").count()
    before = F.expr("sum(count) OVER (PARTITION BY shard ORDER BY cell) - count")
    offsets = counts.select("shard", "cell", before.alias("before"))
    number = F.expr("row_number() OVER (PARTITION BY shard, cell ORDER BY doc_id, text_crc32)")
    return placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")
    )

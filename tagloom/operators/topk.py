"""Exact top-k inner-product search between two factor tables.

Spark's built-in top-k needs every (query, item) pair as a row.  Here the
pairs never become rows: queries and items are hashed into blocks, and every
(query block, item block) cell is one cogroup group.  A cell does not score all
its pairs either.  It parts its queries into ever nearer groups, and each group
keeps a short list of the items that its queries can need.  Where queries are too
different for that, small groups of near items are bounded by their smallest and
largest values, and those that cannot reach a query's k best so far are skipped.
A final window keeps the k best per query across item blocks.

* Block counts come from the table sizes, so a cell holds at most about
  ``queries_per_block`` queries, ``items_per_block`` items and
  ``exclusions_per_block`` excluded pairs, and memory per task is bounded
  whatever the data size.
* Each query row is copied once per item block and each item once per query
  block; nothing else is replicated.
* Excluded pairs are routed to the one cell that holds them, so exclusion
  lists of any length stay exact.  The pairs of a very active user spread over
  all item blocks; pairs without a query or an item are dropped first.
* Ties are broken by the smaller item id, also at the cut of k.
* Dot products are summed in index order from double-widened elements, the
  same arithmetic as :func:`tagloom.functions.vectors.dot`.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions.vectors import dot
from tagloom.session import default_parallelism, ensure_checkpoint_dir

_CELL_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("dot", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

# Items of a group that is bounded as one, and queries that are searched together.
_NEAR_ITEMS = 64
_NEAR_QUERIES = 32
# Groups of items scored in the first step of a search, and in each later one.
_FIRST_STEP, _LARGEST_STEP = 32, 128
# Items that a group of near queries scores without looking for bounds again.
_SHORT_LIST = 8192
# Far above the rounding error of a dot product, relative to the lengths.
_SLACK = 1e-12


def _matrix(pdf: pd.DataFrame, prefix: str, rank: int) -> np.ndarray:
    """The vectors of a cell as a dense (rows x rank) float64 matrix."""
    return np.column_stack([pdf[f"{prefix}{j}"].to_numpy(np.float64) for j in range(rank)]).reshape(len(pdf), rank)


def _near_order(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which each run of ``size`` holds near vectors."""
    order = np.arange(len(vectors))
    parts = [(0, len(vectors))]
    while parts:
        start, stop = parts.pop()
        runs = -(-(stop - start) // size)
        if runs < 2:
            continue
        rows = order[start:stop]
        # A few hundred rows show well enough which element varies most.
        axis = np.argmax(np.ptp(vectors[rows[:: 1 + len(rows) // 500]], axis=0))
        half = runs // 2 * size
        order[start:stop] = rows[np.argpartition(vectors[rows, axis], half)]
        parts += [(start, start + half), (start + half, stop)]
    return order


class _NearItems:
    """The items of a cell in groups of near vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = _near_order(vectors, _NEAR_ITEMS)
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), _NEAR_ITEMS)
        self.first_id = np.minimum.reduceat(self.ids, starts)
        self.box = np.hstack([np.maximum.reduceat(self.vectors, starts), np.minimum.reduceat(self.vectors, starts)])
        self.longest = np.sqrt((self.vectors**2).sum(axis=1).max())
        self.by_id = np.argsort(self.ids, kind="stable")
        self.sorted_ids = self.ids[self.by_id]

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The row of each id, -1 for ids that are not here."""
        at = np.minimum(np.searchsorted(self.sorted_ids, ids), len(self.ids) - 1)
        return np.where(self.sorted_ids[at] == ids, self.by_id[at], -1)


def _short_lists(items: _NearItems, towards: np.ndarray, wanted: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """Groups of near queries, each with the rows of all items that can be among
    the ``wanted`` best of one of its queries; None where these are many.

    With c the middle of a group and m any point, an item a scores
    (a - m) . c for the group, give or take its distance to m times that of the
    query to c, plus what all items get alike.
    """
    length = np.sqrt((towards**2).sum(axis=1, keepdims=True))
    towards = towards / np.where(length > 0, length, 1)
    # Queries that want many more items than others would lengthen their lists.
    sizes = np.frexp(np.maximum(wanted, 64))[1]
    whole = np.arange(len(items.ids)), items.vectors, (items.vectors**2).sum(axis=1)
    waiting = [(np.flatnonzero(sizes == size), *whole) for size in np.unique(sizes)]
    found = []
    while waiting:
        queries, rows, vectors, squares = waiting.pop()
        need = wanted[queries].max()
        if len(rows) > need:
            near = towards[queries]
            middle = near.mean(axis=0)
            score = vectors @ middle
            # The best items lie around m, so the bounds are narrow for them.
            m = vectors[np.argpartition(score, -need)[-need:]].mean(axis=0)
            # The last term covers the rounding error of the others.
            apart = squares - 2 * (vectors @ m) + m @ m + 1e-13 * items.longest**2
            give = np.sqrt(np.maximum(apart, 0)) * np.sqrt(((near - middle) ** 2).sum(axis=1).max())
            least = np.partition(score - give, -need)[-need]
            kept = np.flatnonzero(score + give >= least - 4 * _SLACK * items.longest)
            if len(kept) < len(rows) / 2 or len(queries) <= _NEAR_QUERIES:
                rows, vectors, squares = rows[kept], vectors[kept], squares[kept]
        if len(queries) <= _NEAR_QUERIES:
            found.append((queries, rows if len(rows) <= _SHORT_LIST else None))
            continue
        # Cut in the middle of the values, which parts clusters, unlike the median.
        along = towards[queries, np.argmax(np.ptp(towards[queries], axis=0))]
        upper = along > (along.min() + along.max()) / 2
        if not upper.any():
            upper[len(upper) // 2 :] = True
        waiting += [(queries[side], rows, vectors, squares) for side in (upper, ~upper)]
    return found


def _best_of(items: _NearItems, rows: np.ndarray, towards: np.ndarray, exact, excluded: tuple[np.ndarray, np.ndarray], k: int):
    """:func:`_search` among the items of some ``rows`` (ascending), all scored."""
    near = towards @ items.vectors[rows].T
    at = np.minimum(np.searchsorted(rows, excluded[1]), len(rows) - 1)
    here = rows[at] == excluded[1]
    near[excluded[0][here], at[here]] = -np.inf
    slack = _SLACK * np.sqrt((towards**2).sum(axis=1)) * items.longest
    cut = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -np.inf)
    q, c = np.nonzero((near >= (cut - slack)[:, None]) & (near > -np.inf))
    dots, scores = exact(q, rows[c])
    real = np.isfinite(scores)
    q, i, dots, scores = q[real], rows[c[real]], dots[real], scores[real]
    order = np.lexsort((items.ids[i], -scores, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return q[order], i[order], dots[order], scores[order]


def _search(items: _NearItems, towards: np.ndarray, exact, excluded: tuple[np.ndarray, np.ndarray], k: int):
    """(query, item row, dot, score) of the k best items of a few near queries.

    Scores grow with the inner product with ``towards``; ``exact`` gives (dot,
    score) of chosen pairs.  ``excluded`` holds (query, item row) pairs.
    """
    n = len(towards)
    slack = _SLACK * np.sqrt((towards**2).sum(axis=1)) * items.longest
    # What no item of a group can exceed, per group and query.
    reach = items.box @ np.hstack([np.maximum(towards, 0), np.minimum(towards, 0)]).T + slack
    promise = -reach.sum(axis=1)
    waiting = np.argpartition(promise, _FIRST_STEP) if len(promise) > _FIRST_STEP else np.arange(len(promise))
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    # The k-th best inner product of each query so far and the id it belongs to.
    kth, kth_id = np.full(n, -np.inf), np.full(n, np.iinfo(np.int64).max)
    column = np.full(len(reach), -1)
    step = _FIRST_STEP
    while len(waiting):
        now, waiting = waiting[:step], waiting[step:]
        rows = (now[:, None] * _NEAR_ITEMS + np.arange(_NEAR_ITEMS)).ravel()
        column[now] = np.arange(len(now)) * _NEAR_ITEMS
        inside = rows < len(items.ids)
        near = towards @ items.vectors[np.where(inside, rows, 0)].T
        near[:, ~inside] = -np.inf
        at = column[excluded[1] // _NEAR_ITEMS]
        near[excluded[0][at >= 0], (at + excluded[1] % _NEAR_ITEMS)[at >= 0]] = -np.inf
        column[now] = -1
        cut = kth
        if np.isinf(kth).any() and near.shape[1] > k:
            cut = np.maximum(kth, np.partition(near, -k, axis=1)[:, -k])
        q, c = np.nonzero((near >= (cut - slack)[:, None]) & (near > -np.inf))
        if len(q):
            dots, scores = exact(q, rows[c])
            real = np.isfinite(scores)
            q, i, dots, scores = (np.concatenate([old, new[real]]) for old, new in zip(best, (q, rows[c], dots, scores)))
            order = np.lexsort((items.ids[i], -scores, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            last = order[place == k - 1]
            order = order[place < k]
            best = q[order], i[order], dots[order], scores[order]
            kth[q[last]] = (towards[q[last]] * items.vectors[i[last]]).sum(axis=1)
            kth_id[q[last]] = items.ids[i[last]]
        waiting = waiting[(reach[waiting] >= kth - slack).any(axis=1)]
        # Items as good as the k-th best only count with a smaller id.
        waiting = waiting[((reach[waiting] > kth - slack) | (items.first_id[waiting][:, None] < kth_id)).any(axis=1)]
        if step == _FIRST_STEP:
            # Most promising groups first, those with the smallest ids among equals.
            waiting = waiting[np.lexsort((items.first_id[waiting], promise[waiting]))]
            step = _LARGEST_STEP
    return best


def _make_kernel(k: int, rank: int, numerator, has_den: bool, has_self: bool):
    def kernel(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        kind = ipdf["kind"].to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        m, q = _matrix(ipdf[kind == 0], "i", rank), _matrix(qpdf, "q", rank)
        scale = np.full(len(q), 1.0 if numerator is None else numerator)
        den = qpdf["den"].to_numpy(np.float64) if has_den and numerator is not None else np.ones(len(q))
        # Pairs with a missing or infinite element have no score.
        known = np.isfinite(m).all(axis=1)
        asked = np.flatnonzero(np.isfinite(q).all(axis=1) & np.isfinite(den) & (den != 0))
        if known.any() and len(asked):
            items = _NearItems(ipdf["item_id"].to_numpy(np.int64)[kind == 0][known], m[known])
            qids, q, den = qpdf["qid"].to_numpy(np.int64)[asked], q[asked], den[asked]
            length = np.abs(q).max(axis=1, keepdims=True)
            towards = q / np.where(length > 0, length, 1) * np.sign(scale[asked] / den)[:, None]

            # Excluded pairs, and each query's own item, as rows of both sides.
            by_qid = np.argsort(qids, kind="stable")
            pair_qid, pair_item = (ipdf[c].to_numpy()[kind == 1].astype(np.int64) for c in ("qid", "item_id"))
            at = np.minimum(np.searchsorted(qids[by_qid], pair_qid), len(qids) - 1)
            real = qids[by_qid][at] == pair_qid
            rows, places = by_qid[at[real]], items.places(pair_item[real])
            if has_self:
                own = qpdf["self_id"].to_numpy(np.int64)[asked]
                rows, places = np.append(rows, np.arange(len(qids))), np.append(places, items.places(own))
            rows, places = rows[places >= 0], places[places >= 0]
            groups = _short_lists(items, towards, k + np.bincount(rows, minlength=len(qids)))
            order = np.concatenate([queries for queries, _ in groups])
            qids, q, den, towards = qids[order], q[order], den[order], towards[order]
            rows = np.argsort(order)[rows]
            by_row = np.argsort(rows, kind="stable")
            rows, places = rows[by_row], places[by_row]

            stop = 0
            for queries, listed in groups:
                start, stop = stop, stop + len(queries)

                def exact(some, chosen):
                    # Sum of element products in index order, as the SQL dot product.
                    x, y = q[start + some], items.vectors[chosen]
                    dots = x[:, 0] * y[:, 0]
                    for j in range(1, rank):
                        dots += x[:, j] * y[:, j]
                    return dots, dots if numerator is None else numerator * dots / den[start + some]

                first, last = np.searchsorted(rows, [start, stop])
                excluded = rows[first:last] - start, places[first:last]
                if listed is None:
                    some, chosen, dots, scores = _search(items, towards[start:stop], exact, excluded, k)
                else:
                    some, chosen, dots, scores = _best_of(items, listed, towards[start:stop], exact, excluded, k)
                found.append((qids[start + some], items.ids[chosen], dots, scores))
        return pd.DataFrame(dict(zip(_CELL_SCHEMA.names, map(np.concatenate, zip(*found)))))

    return kernel


def _sizes(*tables: DataFrame) -> list[int]:
    """Row counts of all inputs in one job; they size the blocks."""
    sides = reduce(DataFrame.unionByName, [t.select(F.lit(side).alias("side")) for side, t in enumerate(tables)])
    counts = {r["side"]: r["n"] for r in sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(side, 0) for side in range(len(tables))]


def block_counts(n_queries: int, n_items: int, n_exclusions: int, slots: int, queries_per_block: int,
                 items_per_block: int, exclusions_per_block: int) -> tuple[int, int]:
    """Query blocks and item blocks that keep every cell within its limits."""
    item_blocks = max(1, math.ceil(n_items / items_per_block))
    query_blocks = max(
        math.ceil(n_queries / queries_per_block),
        math.ceil(n_exclusions / (item_blocks * exclusions_per_block)),
        # Enough cells for about four per task slot, so the last wave is short,
        # but no cell with fewer than ~1,000 queries.
        min(math.ceil(4 * slots / item_blocks), max(1, n_queries // 1000)),
    )
    # A few queries against many items: the items are what can be shared out.
    return query_blocks, max(item_blocks, min(slots // query_blocks, n_items // 50_000))


def in_block(key: str, blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def top_k_inner_product(
    spark: SparkSession,
    queries: DataFrame,
    items: DataFrame,
    k: int,
    rank: int,
    *,
    exclusions: DataFrame | None = None,
    numerator: float | None = None,
    items_per_block: int = 2_000_000,
    queries_per_block: int = 200_000,
    exclusions_per_block: int = 5_000_000,
    items_materialized: bool = False,
) -> DataFrame:
    """The k best items per query by score, as (qid, item_id, dot, score, rank).

    ``queries``: qid BIGINT, qvec ARRAY, and optionally ``den`` DOUBLE and
    ``self_id`` BIGINT.  The score is ``dot`` or, with ``numerator``,
    ``numerator * dot / den``.  ``self_id`` is never returned for its query.
    ``items``: item_id BIGINT, ivec ARRAY.  ``exclusions``: (qid, item_id)
    pairs that are never returned.  Vectors have ``rank`` elements.
    ``items_materialized`` says ``items`` is already checkpointed (for
    example a static candidate table reused by every micro-batch).
    """
    has_den = "den" in queries.columns
    has_self = "self_id" in queries.columns
    # Materialise both inputs once in the shared checkpoint folder: their
    # sizes pick the block counts, the scoring job then reads them without
    # recomputing their upstream plans, and a lost executor recovers from
    # the checkpoint rather than from the original scans.
    ensure_checkpoint_dir(spark)
    # Vectors travel as ``rank`` scalar columns: Arrow hands primitive
    # columns to pandas without per-row objects, which matters for the
    # exclusion rows that share the item side of the cogroup.
    q_cols = ["qid"] + (["den"] if has_den else []) + (["self_id"] if has_self else [])
    q_vec = [F.col("qvec").getItem(j).cast("double").alias(f"q{j}") for j in range(rank)]
    i_vec = [F.col("ivec").getItem(j).cast("float").alias(f"i{j}") for j in range(rank)]
    queries = queries.select(*q_cols, *q_vec).checkpoint()
    items = items.select("item_id", *i_vec)
    if not items_materialized:
        items = items.checkpoint()
    if exclusions is None:
        exclusions = spark.createDataFrame([], "qid BIGINT, item_id BIGINT")
    else:
        exclusions = (
            exclusions.select("qid", "item_id").distinct()
            .join(items.select("item_id"), "item_id", "left_semi").join(queries.select("qid"), "qid", "left_semi").checkpoint()
        )
    n_queries, n_items, n_exclusions = _sizes(queries, items, exclusions)
    if n_items == 0 or n_queries == 0:
        empty = T.StructType(_CELL_SCHEMA.fields + [T.StructField("rank", T.IntegerType())])
        return spark.createDataFrame([], empty)
    query_blocks, item_blocks = block_counts(
        n_queries, n_items, n_exclusions, default_parallelism(spark), queries_per_block, items_per_block, exclusions_per_block
    )

    q = (
        queries
        .withColumn("qb", in_block("qid", query_blocks))
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
    )
    i = (
        items.select(
            F.lit(0).alias("kind"), "item_id", F.lit(None).cast("bigint").alias("qid"),
            *[f"i{j}" for j in range(rank)],
        )
        .withColumn("ib", in_block("item_id", item_blocks))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )
    if n_exclusions:
        e = exclusions.select(
            F.lit(1).alias("kind"), "item_id", "qid",
            *[F.lit(None).cast("float").alias(f"i{j}") for j in range(rank)],
        )
        e = e.withColumn("ib", in_block("item_id", item_blocks)).withColumn("qb", in_block("qid", query_blocks))
        i = i.unionByName(e)

    kernel = _make_kernel(k, rank, numerator, has_den, has_self)
    # More tasks than cells, so that few tasks get two; a fixed number keeps small
    # cells from being put together.
    tasks = 4 * query_blocks * item_blocks
    q, i = (side.repartition(tasks, "qb", "ib") for side in (q, i))
    cells = q.groupBy("qb", "ib").cogroup(i.groupBy("qb", "ib")).applyInPandas(kernel, _CELL_SCHEMA)
    # Each cell gives at most k rows per query; keep the k best across cells.
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("item_id"))
    return cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_for_vector(items: DataFrame, vector: list[float], k: int, exclude_ids: list[int] = ()) -> DataFrame:
    """The k items with the largest dot product with one known vector.

    Used when there is a single query: the vector (rank values) is a
    literal, every item is scored by the unrolled dot product inside
    generated code, and ``orderBy(...).limit(k)`` keeps k rows per partition
    before merging them.  Returns (item_id, dot, rank); ties go to the
    smaller id, and ``exclude_ids`` are never returned.
    """
    lit_vec = F.array(*[F.lit(float(v)).cast("float") for v in vector])
    scored = items.withColumn("dot", dot(F.col("ivec"), lit_vec, len(vector)))
    if exclude_ids:
        scored = scored.where(~F.col("item_id").isin([int(i) for i in exclude_ids]))
    scored = scored.where(~F.isnan("dot"))
    top = scored.orderBy(F.desc("dot"), F.asc("item_id")).limit(k).select("item_id", "dot")
    # ``top`` holds at most k rows, so the unpartitioned window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("dot"), F.asc("item_id"))))

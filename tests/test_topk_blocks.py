"""Cells of the top-k search stay within their limits."""

import numpy as np
from pyspark.sql import functions as F

from tagloom.operators import topk
from tagloom.operators.topk import block_counts, in_block, top_k_inner_product


def test_pairs_of_a_very_active_user_are_spread(spark):
    n_users, n_tags, limit = 300, 1000, 400
    rng = np.random.default_rng(1)
    pairs = {(0, t) for t in range(n_tags)} | {(u, int(t)) for u in range(1, n_users) for t in rng.integers(0, n_tags, 12)} - {(7, 3)}
    sizes = dict(queries_per_block=200, items_per_block=250, exclusions_per_block=limit)
    query_blocks, item_blocks = block_counts(n_users, n_tags, len(pairs), slots=1, **sizes)
    excluded = spark.createDataFrame([*pairs, *list(pairs)[:500], (10**9, 3), (3, 10**9)], "qid BIGINT, item_id BIGINT")
    real = excluded.distinct().where(f"qid < {n_users} AND item_id < {n_tags}")
    cells = real.groupBy(in_block("qid", query_blocks), in_block("item_id", item_blocks)).count()
    assert item_blocks == 4 and cells.agg(F.max("count")).first()[0] < 2 * limit

    x, y = rng.normal(size=(n_users, 3)).astype("f4"), rng.normal(size=(n_tags, 3)).astype("f4")
    users = spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(x)], "qid BIGINT, qvec ARRAY<FLOAT>")
    tags = spark.createDataFrame([(t, v.tolist()) for t, v in enumerate(y)], "item_id BIGINT, ivec ARRAY<FLOAT>")
    scores = x.astype("f8") @ y.astype("f8").T
    for u, t in pairs:
        scores[u, t] = -np.inf
    best = {(u, int(t)) for u in range(1, n_users) for t in np.argsort(-scores[u])[:5]}
    found = top_k_inner_product(spark, users, tags, 5, 3, exclusions=excluded, **sizes)
    assert {(r.qid, r.item_id) for r in found.collect()} == best


class Counted:
    """Vectors that count how many of their rows are read."""

    def __init__(self, vectors):
        self.vectors, self.rows = vectors, 0

    def __getitem__(self, rows):
        self.rows += len(rows)
        return self.vectors[rows]


def test_a_search_scores_few_of_many_items():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200_000, 4)).astype("f4").astype("f8")
    items = topk._NearItems(rng.permutation(len(vectors)), vectors)
    scores = items.vectors @ np.array([1.0, -2.0, 0.5, 0.0])
    items.vectors = Counted(items.vectors)
    none = np.zeros(0, np.int64)
    _, found, _, _ = topk._search(items, np.array([[1.0, -2.0, 0.5, 0.0]]), lambda q, i: (scores[i], scores[i]), (none, none), 20)
    assert found.tolist() == np.argsort(-scores)[:20].tolist()
    assert items.vectors.rows < len(vectors) / 10


def test_equal_scores_go_to_the_smallest_ids(spark):
    tags = spark.range(3000).selectExpr("id AS item_id", "array(float(1), float(id % 2)) AS ivec")
    users = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0])], "qid BIGINT, qvec ARRAY<DOUBLE>")
    seen = spark.createDataFrame([(1, 0), (2, 3)], "qid BIGINT, item_id BIGINT")
    found = top_k_inner_product(spark, users, tags, 3, 2, exclusions=seen).orderBy("qid", "rank").collect()
    assert [(r.qid, r.item_id) for r in found] == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 5), (2, 7), (3, 0), (3, 2), (3, 4)]


def test_a_few_queries_share_out_many_items():
    sizes = dict(queries_per_block=200_000, items_per_block=2_000_000, exclusions_per_block=5_000_000)
    query_blocks, item_blocks = block_counts(1_500, 1_000_000, 0, slots=12, **sizes)
    assert query_blocks * item_blocks >= 12
    # Many queries: no more copies of the items than four for each task slot.
    assert block_counts(2_000_000, 1_000_000, 0, slots=12, **sizes) == (48, 1)


def test_near_queries_share_a_short_list_that_holds_their_best_items():
    rng = np.random.default_rng(4)
    middles = 3 * np.eye(5)
    vectors = middles[rng.integers(0, 5, 60_000)] + rng.normal(0, 0.1, (60_000, 5))
    queries = middles[rng.integers(0, 5, 400)] + rng.normal(0, 0.1, (400, 5))
    items = topk._NearItems(rng.permutation(len(vectors)), vectors)
    wanted = rng.integers(5, 30, len(queries))
    groups = topk._short_lists(items, queries, wanted)
    assert sorted(np.concatenate([some for some, _ in groups])) == list(range(len(queries)))
    assert sum(len(some) * len(rows) for some, rows in groups) < len(queries) * len(vectors) / 20
    for some, rows in groups:
        for query in some:
            assert set(np.argsort(-(items.vectors @ queries[query]))[: wanted[query]]) <= set(rows)

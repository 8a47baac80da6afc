"""Scoring with fixed factors, held-out error and fold-in ranking."""

import numpy as np
import pytest

from tagloom.operators import foldin
from tagloom.operators.topk import top_k_inner_product

TAG_FACTORS = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (5, [-1.0, 1.0]), (6, [0.5, 0.0])]
USER_FACTORS = [(10, [2.0, 1.0]), (11, [0.0, 3.0])]
DICTIONARY = [(i, n) for i, n in [(1, "cat"), (2, "dog"), (3, "kitten"), (4, "sushi"), (5, "ramen"), (6, "猫"),
                                  (7, "unrated"), (8, "cat"), (9, '"a')]]


def _factors(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, features ARRAY<FLOAT>")


def _test_rows(spark):
    return spark.createDataFrame(
        [(10, 1, 3.0), (10, 1, 5.0), (11, 4, 3.0), (11, 2, 1.0), (12, 1, 4.0), (10, 7, 2.0)],
        "user_id BIGINT, tag_id BIGINT, rating DOUBLE",
    )


def test_fold_in_ranking(spark):
    dictionary = spark.createDataFrame(DICTIONARY, "tag_id BIGINT, tag_name STRING")
    seeds = spark.createDataFrame([(1,)], "tag_id BIGINT")
    got = foldin.related_for_seed_tags(spark, seeds, dictionary, _factors(spark, TAG_FACTORS), k=20, rank=2)
    rows = [(r["rank"], r["tag_id"], r["tag_name"], round(r["score"], 6)) for r in got.orderBy("rank").collect()]
    assert rows == [
        (1, 3, "kitten", 5.940594), (2, 2, "dog", 1.485149), (3, 6, "猫", 1.485149),
        (4, 4, "sushi", 0.0), (5, 5, "ramen", -2.970297),
    ]
    top2 = foldin.related_for_seed_tags(spark, seeds, dictionary, _factors(spark, TAG_FACTORS), k=2, rank=2)
    assert sorted(r["tag_id"] for r in top2.collect()) == [2, 3]


def test_fold_in_user_vectors_match_normal_equations(spark):
    rng = np.random.default_rng(7)
    tags = [(t, [float(x) for x in rng.normal(size=3).astype(np.float32)]) for t in range(1, 30)]
    ratings = [(u, int(t), float(rng.integers(1, 6))) for u in range(5) for t in rng.choice(range(1, 35), 12)]
    ratings.append((9, 1, 2.0))
    r_df = spark.createDataFrame(ratings, "user_id BIGINT, tag_id BIGINT, rating DOUBLE")
    got = {r["user_id"]: (np.array(r["features"]), r["n_ratings"]) for r in
           foldin.fold_in_user_vectors(r_df, _factors(spark, tags), 0.01, 3).collect()}
    y = {t: np.array(v, dtype=np.float32).astype(np.float64) for t, v in tags}
    for u in {u for u, _, _ in ratings}:
        rows = [(t, r) for uu, t, r in ratings if uu == u and t in y]
        Y = np.array([y[t] for t, _ in rows])
        r = np.array([r for _, r in rows])
        x = np.linalg.solve(Y.T @ Y + 0.01 * len(rows) * np.eye(3), Y.T @ r)
        assert got[u][1] == len(rows)
        assert np.allclose(got[u][0], x, atol=1e-9)


@pytest.mark.parametrize("items_per_block,queries_per_block", [(50_000, 20_000), (7, 5)])
def test_top_k_matches_brute_force(spark, items_per_block, queries_per_block):
    rng = np.random.default_rng(3)
    # Coarse values make many exact ties, including at the cut of k.
    items = [(int(i), [float(v) for v in rng.integers(-2, 3, size=4)]) for i in range(1, 60)]
    queries = [(int(q), [float(v) for v in rng.integers(-2, 3, size=4)], int(rng.integers(1, 60))) for q in range(100, 140)]
    excl = [(q, int(i)) for q, _, _ in queries for i in rng.choice(range(1, 60), 5)]
    q_df = spark.createDataFrame(queries, "qid BIGINT, qvec ARRAY<FLOAT>, self_id BIGINT")
    i_df = spark.createDataFrame(items, "item_id BIGINT, ivec ARRAY<FLOAT>")
    e_df = spark.createDataFrame(excl, "qid BIGINT, item_id BIGINT")
    k = 6
    got = top_k_inner_product(spark, q_df, i_df, k, 4, exclusions=e_df,
                              items_per_block=items_per_block, queries_per_block=queries_per_block)
    got_rows = sorted((r["qid"], r["rank"], r["item_id"], r["dot"]) for r in got.collect())
    expected = []
    excluded = set(excl)
    for qid, qv, self_id in queries:
        cands = [(sum(a * b for a, b in zip(qv, iv)), iid) for iid, iv in items
                 if iid != self_id and (qid, iid) not in excluded]
        cands.sort(key=lambda t: (-t[0], t[1]))
        expected += [(qid, r + 1, iid, d) for r, (d, iid) in enumerate(cands[:k])]
    assert got_rows == sorted(expected)


def test_top_k_for_vector_matches_brute_force(spark):
    from tagloom.operators.topk import top_k_for_vector

    rng = np.random.default_rng(5)
    items = [(int(i), [float(v) for v in rng.integers(-2, 3, size=4)]) for i in range(1, 80)]
    vector = [1.0, -1.0, 2.0, 0.5]
    i_df = spark.createDataFrame(items, "item_id BIGINT, ivec ARRAY<FLOAT>")
    got = [(r["rank"], r["item_id"], r["dot"]) for r in top_k_for_vector(i_df, vector, 7, [3]).orderBy("rank").collect()]
    cands = sorted(((-sum(a * b for a, b in zip(vector, v)), i) for i, v in items if i != 3))[:7]
    assert got == [(r + 1, i, -d) for r, (d, i) in enumerate(cands)]


def test_top_k_with_empty_inputs_then_normal_call(spark):
    empty_q = spark.createDataFrame([], "qid BIGINT, qvec ARRAY<FLOAT>")
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "item_id BIGINT, ivec ARRAY<FLOAT>")
    for _ in range(2):
        out = top_k_inner_product(spark, empty_q, items, 5, 2)
        assert out.count() == 0 and out.columns == ["qid", "item_id", "dot", "score", "rank"]
    q = spark.createDataFrame([(7, [2.0, 1.0])], "qid BIGINT, qvec ARRAY<FLOAT>")
    got = [(r["rank"], r["item_id"]) for r in top_k_inner_product(spark, q, items, 5, 2).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2)]


def test_unresolved_requests_give_no_rows(spark):
    dictionary = spark.createDataFrame(DICTIONARY, "tag_id BIGINT, tag_name STRING")
    resolved = spark.createDataFrame([(1, None), (2, None)], "request_id BIGINT, tag_id BIGINT")
    out = foldin.related_tags_for_requests(spark, resolved, dictionary, _factors(spark, TAG_FACTORS), rank=2)
    assert out.count() == 0


def test_recommend_for_new_users_brute_force(spark):
    rng = np.random.default_rng(11)
    tag_rows = [(t, [float(v) for v in rng.normal(size=3).astype(np.float32)]) for t in range(1, 25)]
    dictionary = spark.createDataFrame([(t, f"t{t}") for t in range(1, 23)], "tag_id BIGINT, tag_name STRING")
    # Users 1-3 are known to the saved model; 7 and 8 are new, 8 also has a NaN rating.
    ratings = [(u, int(t), float(rng.integers(1, 6))) for u in (1, 2, 3, 7, 8) for t in rng.choice(range(1, 25), 6, replace=False)]
    ratings.append((8, 21, float("nan")))
    r_df = spark.createDataFrame(ratings, "user_id BIGINT, tag_id BIGINT, rating DOUBLE")
    users = spark.createDataFrame([(u, [0.1, 0.2, 0.3]) for u in (1, 2, 3)], "id BIGINT, features ARRAY<FLOAT>")
    got = foldin.recommend_for_new_users(spark, r_df, users, dictionary, _factors(spark, tag_rows), k=5, rank=3)
    rows = sorted((r["user_id"], r["rank"], r["tag_id"]) for r in got.collect())
    y = {t: np.array(v, dtype=np.float32).astype(np.float64) for t, v in tag_rows}
    expected = []
    for u in (7, 8):
        mine = [(t, r) for uu, t, r in ratings if uu == u and not np.isnan(r)]
        Y = np.array([y[t] for t, _ in mine])
        x = np.linalg.solve(Y.T @ Y + 0.01 * len(mine) * np.eye(3), Y.T @ np.array([r for _, r in mine]))
        rated = {t for uu, t, _ in ratings if uu == u}
        cands = sorted(((-float(x @ y[t]), t) for t in range(1, 23) if t not in rated))
        expected += [(u, i + 1, t) for i, (_, t) in enumerate(cands[:5])]
    assert rows == sorted(expected)

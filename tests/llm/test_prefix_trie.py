"""The trie of conversations against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

from tagloom.llm.prefix_trie import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                     *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0]))


def trie_rows(trie):
    return sorted((tuple(r[c] for c in COLUMNS) for r in trie.collect()), key=lambda r: (r[1], r[0]))


def test_trie_equals_a_plain_one(spark):
    # Chat turns made up for the test.
    pick = random.Random(2)
    conversations = {7: [], 4000: []}
    for conv in pick.sample(range(-50, 5000), 400):
        origin = conversations[pick.choice(list(conversations))]
        opening = origin[:pick.randrange(12)]
        conversations[conv] = opening + [(pick.choice(["user", "assistant", ""]), pick.choice(["", "yes", "né", "no " * 9])) for _ in range(pick.randrange(9))]
    conversations |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(10_000, 13_000)}
    conversations |= {c: [("user", "x" * 200_000)] for c in (20_000, 20_001)}
    rows = [(c, i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING").repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id BIGINT")
    assert trie_rows(prefix_trie(turns, ids)) == plain_trie(conversations)
    assert trie_rows(prefix_trie(turns)) == plain_trie({c: t for c, t in conversations.items() if t})


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "a"), (1, 2, None, None), (1, 2, None, None), (2, 5, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING")
    assert trie_rows(prefix_trie(turns)) == plain_trie({1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a")]})
    assert trie_rows(prefix_trie(turns.where("false"))) == []

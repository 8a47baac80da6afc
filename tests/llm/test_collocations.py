"""Phrase mining against a plain count of all phrases of a small corpus."""

import random
import re
from collections import Counter

import numpy as np

from tagloom.llm import collocations
from tagloom.llm.quotient_filter import Layout, counted, merged, packed, unpacked


def plain_collocations(rows, min_count, top):
    result = []
    for lang in sorted({lang or "und" for lang, _ in rows}):
        f, n = Counter(), 0
        for row_lang, text in rows:
            if (row_lang or "und") != lang:
                continue
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\n-\r]", lowered):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                for size in range(1, 5):
                    f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in often.items():
            inside = (q for q in often if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if any(100 * often[q] >= 80 * a for q in inside):
                continue
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return result


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(5)
    words = ["a", "B", "c", "Ä", "ä", "d e", "the", "new", "york", "city", "x" * 50]
    rows = [
        (pick.choice(["en", "en", "de", None]),
         "".join(pick.choice(words) + pick.choice([" ", " ", " ", " \t", ", ", ".", "\n", "\x0b", ""]) for _ in range(pick.randrange(60))))
        for _ in range(400)
    ]
    rows += [("en", "new york city hall " * 3000), ("en", None), ("de", ""), ("en", "\n,. "), ("fr", "rare words")] + [("de", "Zug um Zug")] * 20
    frame = spark.createDataFrame([(*row, 1, "clash") for row in rows], "lang STRING, text STRING, id INT, phrase STRING")
    for min_count, top in ((5, 40), (30, 2000)):
        got = collocations.collocations(frame.repartition(5), min_count, top=top).collect()
        assert sorted(tuple(r) for r in got) == plain_collocations(rows, min_count, top)
    assert collocations.collocations(frame.where("false")).collect() == []
    assert collocations.collocations(frame.where("text = ''")).collect() == []


def test_filters_keep_every_number_and_its_count():
    rng = np.random.default_rng(3)
    for half, shard_bits in ((20, 6), (20, 20), (40, 6), (62, 30)):
        layout = Layout.of(half, shard_bits)
        numbers = [rng.integers(0, 1 << half, 5000).astype(np.uint64) for _ in range(2)]
        quotients, remainders = layout.split(*numbers)
        assert all((a == b).all() for a, b in zip(layout.join(quotients, remainders), numbers))
        halves = [counted(quotients[s], remainders[s]) for s in (slice(0, 3000), slice(2000, 5000))]
        total = merged([unpacked(*packed(part)) for half in halves for _, part in layout.shards(half)])
        plain = Counter(zip(*(np.concatenate([c[:3000], c[2000:]]).tolist() for c in numbers)))
        assert dict(zip(zip(*(c.tolist() for c in layout.join(*total[:2]))), total.counts.tolist())) == plain

"""Text operators against brute-force versions, on small and odd input."""

import io
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import boosted_trees, byte_bpe, text_cnn, warc
from tagloom.llm.arrow_text import SpanHasher, text_chunks
from tagloom.llm.decontamination import CommonSubsequence
from tagloom.llm.html_text import extract_text
from tagloom.llm.sharding import Blocks, greedy_cuts, smallest_capacity, undecided
from tagloom.llm.text_measures import measure

TEXT = st.text(alphabet="ab \n\té#\x0b", max_size=120)


def counted(text):
    words, seen, copies = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(covered)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_measurements_equal_a_plain_count(texts):
    hasher, found = SpanHasher(), []
    for _, data, offsets in text_chunks([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})], chunk_bytes=64):
        m = measure(data, offsets, hasher)
        found += zip(*(m[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert found == [counted(text) for text in texts]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=60), st.integers(1, 7))
def test_capacity_is_the_smallest_feasible(sizes, shards):
    def needed(capacity):
        count = at = 0
        while at < len(sizes):
            total, at, count = sizes[at], at + 1, count + 1
            while at < len(sizes) and total + sizes[at] <= capacity:
                total, at = total + sizes[at], at + 1
        return count

    ones = np.ones(len(sizes), int)
    blocks = Blocks(np.array([f"{i:04x}" for i in range(len(sizes))]), np.array(sizes), ones, np.array(sizes))
    capacity = smallest_capacity(blocks, shards, divisible=False)
    assert needed(capacity) <= shards and (capacity == 1 or needed(capacity - 1) > shards)
    assert len(greedy_cuts(blocks, capacity, shards, divisible=False)) == needed(capacity)
    assert len(undecided(blocks, shards)) == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(byte_bpe.vocabulary_path(None, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_bpe.Vocabulary.parse(file.read())


def test_ids_equal_the_library_and_decode_back(vocabulary):
    import regex
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    transducer, split = byte_bpe.Transducer(vocabulary), regex.compile(byte_bpe.SPLIT_PATTERN).findall

    @settings(max_examples=200, deadline=None)
    @given(st.one_of(st.text(max_size=60), st.text(alphabet="abeth 's1\n=é日😀", max_size=200)))
    def same(text):
        ids = transducer.encode(split(text))
        assert ids == library.encode_ordinary(text)
        decoder = byte_bpe.StreamDecoder(vocabulary)
        assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True) == text

    same()
    assert transducer.encode(split("a" * 5000)) == library.encode_ordinary("a" * 5000)


def test_a_worker_holds_the_states_of_rare_words_in_little_memory(vocabulary):
    transducer = byte_bpe.Transducer(vocabulary)
    # Made up for this test: words that occur once.
    letters = random.Random(3)
    words = ["".join(letters.choices("etaoinshrdlu", k=9)) for _ in range(6000)]
    tracemalloc.start()
    try:
        transducer.encode(words)
        used, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert used / len(transducer.readings) < 800
    assert transducer.encode(words) == [i for w in words for i in transducer.encode_piece(w.encode())]



@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=20), st.lists(st.integers(0, 5), max_size=30))
def test_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for a in left:
        row = _next(row, a, right)
    assert CommonSubsequence(np.array(left)).length(right) == row[-1]


def _next(row, a, right):
    new = [0]
    for j, b in enumerate(right):
        new.append(row[j] + 1 if a == b else max(row[j + 1], new[j]))
    return new


def test_archives_round_trip_and_report_damage():
    import hashlib

    payloads = [b"", "é".encode() * 300_000, b"x\r\n\r\ny"]
    members = [
        warc.encode_record(i, f"http://a.example/ü {i}", p, hashlib.sha256(p).hexdigest(), None, "2026-01-01T00:00:00Z")
        for i, p in enumerate(payloads)
    ]
    records = list(warc.read_records(io.BytesIO(b"".join(members)), step=100))
    assert [r.payload for r in records] == payloads
    # Archives damaged on purpose.
    with pytest.raises(warc.BrokenArchive):
        list(warc.read_records(io.BytesIO(b"".join(members)[:-20])))


@pytest.mark.parametrize("source,text", [
    (None, ""),
    ("", ""),
    ("text only", "text only"),
    ("<p>a<p>b &amp;\n c", "a\n\nb & c"),
    ("<p>1 < 2<br>and</p>", "1 < 2 and"),
    ('<script>var t="</p>";</script><nav><a href=x>Menu</a></nav><article><h1>T</h1><p>Some, text.</p></article>'
     "<footer>f</footer>", "T\n\nSome, text."),
    ("<article><p>" + "words, " * 30 + '</p><div class="comments"><p>I, agree, too.</p></div></article>', ("words, " * 30).strip()),
])
def test_main_text(source, text):
    assert extract_text(source) == text


def test_trees_and_network_learn_and_take_one_class():
    random = np.random.default_rng(1)
    x = random.normal(size=(600, 4))
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5)).astype(float)
    model = boosted_trees.fit(x[:400], y[:400])
    assert ((model.probability(x[400:]) > 0.5) == y[400:]).mean() > 0.95
    assert boosted_trees.fit(x[:5], np.ones(5)).probability(x[:2]).min() > 0.5

    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(random.choice(words, 40)) + (" vile" if i % 4 == 0 else "") for i in range(400)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    buckets, first = text_cnn.word_buckets(data, offsets, SpanHasher())
    labels, held_back = (np.arange(400) % 4 == 0).astype(float), np.arange(400) % 5 == 0
    z = text_cnn.fit(buckets, first, labels, held_back, epochs=4).log_odds(buckets, first)
    assert z[held_back & (labels == 1)].min() > z[held_back & (labels == 0)].max()


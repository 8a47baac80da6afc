"""Corpus operators as Spark jobs, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tagloom.llm import decontamination, near_duplicates, pseudonyms, quality_rules, sharding, warc

WORDS = [f"word{i}" for i in range(60)]
BASE = " ".join(WORDS)
DOCUMENTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("word30", "other")), (4, " ".join(reversed(WORDS))),
    (5, None), (6, ""), (7, "short text"), (8, "short text"), (9, "x" * 300_000), (9, "x" * 300_000),
]


@pytest.fixture()
def documents(spark):
    rows = [(i, text, 0, "clash") for i, text in DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, shard INT, digest STRING")


def test_near_duplicates_share_a_class(documents):
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9}
    assert {r.doc_id for r in near_duplicates.first_of_each_class(documents).collect()} == {1, 4, 5, 7, 9}


def test_shards_hold_equal_texts_together_without_gaps(documents):
    rows = sharding.shard_documents(documents, 3).collect()
    assert len(rows) == len(DOCUMENTS)
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[1] == shard[2] and shard[5] == shard[6] and shard[7] == shard[8]
    for k in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert sharding.shard_documents(documents.where("false"), 3).count() == 0


def test_leaks_are_found_and_clean_documents_left(spark):
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(i, f"{' '.join(f'd{i}w{j}' for j in range(90))}") for i in range(30)]
    rows += [(90, f"{BASE} {item} {BASE}"), (91, BASE + " " + item.replace("item3 ", "")), (92, None), (93, "")]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"),
        spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id BIGINT, text STRING"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(90, 1), (91, 1)}


def test_pages_come_back_from_their_archives(spark):
    html = "<p>" + "a" * 200 + "</p>"
    pages = spark.createDataFrame(
        [(3, "u", html), (1, None, html), (2, "u", "x"), (4, "u", "x"), (5, "u", None)], "page_id BIGINT, url STRING, html STRING"
    )
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert rows == {
        1: ("response", None, 207), 3: ("revisit", 1, 207), 2: ("response", None, 1), 4: ("response", None, 1), 5: ("response", None, 0),
    }
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    text = "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; 10.1.2.3; 1980-02-29; a.b@c.example; +1 (555) 555-0100"
    frame = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None), (4, "clean")], "doc_id INT, text STRING")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame, "key").collect()}
    assert got[3] is None and got[4] == "clean" and got[2] in got[1] and got[2] != "4111111111111111"
    assert "4111111111111112" in got[1] and len(got[2]) == 16
    for gone in ("4111111111111111,", "10.1.2.3", "1980-02-29", "a.b@c", "555-0100"):
        assert gone not in got[1]
    sizes = [F.lit(n).cast("bigint") for n in (189, 773)]
    moved = spark.range(189 * 773).select(pseudonyms.permuted(F.col("id"), *sizes, "key").alias("p"))
    assert moved.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first() == (146097, 0, 146096)


def test_phone_numbers_in_any_grouping_get_pseudonyms(spark):
    # Phone numbers made up for the test; each row holds one number in two layouts, or one that has no other.
    rows = [
        ("+18265554081", "+1 (826) 555-4081"), ("826.555.4081", "826 555 4081"), ("+33 1 23 45 67 89", "+33123456789"),
        ("+49 30 12345678", "+49 (30) 1234-5678"), ("+34 612 345 678", "+34.612.345.678"), ("+353 1 234 5678", "+35312345678"),
    ]
    digits = lambda text: "".join(c for c in text if c.isdigit())
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    frame = spark.createDataFrame([(i, f"call {a}, or {b}.") for i, (a, b) in enumerate(rows)], "doc_id INT, text STRING")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame, "key").collect()}
    for i, (a, b) in enumerate(rows):
        first, second = got[i][5:-1].split(", or ")
        assert (shape(first), shape(second)) == (shape(a), shape(b))
        assert digits(first) == digits(second) != digits(a)
    assert got[0].startswith("call +1") and got[5].startswith("call +353 ")


def test_different_slash_dates_stay_different(spark):
    days = spark.range(12_000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    dates = days.select(F.explode(F.array(*(F.date_format("day", f) for f in ("dd/MM/yyyy", "MM/dd/yyyy")))).alias("text")).distinct()
    moved = pseudonyms.pseudonymise(dates, "key")
    assert moved.distinct().count() == dates.count()
    assert moved.where(F.coalesce(F.try_to_date("text", "dd/MM/yyyy"), F.try_to_date("text", "MM/dd/yyyy")).isNull()).isEmpty()


def test_a_session_without_a_key_draws_one_for_itself(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    drawn = pseudonyms.session_key(spark)
    assert len(drawn) == 64 and pseudonyms.session_key(spark) == drawn
    spark.conf.set(pseudonyms.KEY_SETTING, "own")
    assert pseudonyms.session_key(spark) == "own"
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_ablations_count_what_a_rule_alone_rejects(documents):
    ledger = quality_rules.rule_ledger(documents)
    kept = {r.doc_id for r in quality_rules.apply_policy(ledger).where("kept").collect()}
    assert kept == {1, 2, 3, 4}
    alone = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(ledger).collect()}
    assert alone["too_few_words"] == (6, 4) and alone["word_length"] == (2, 0)


def test_edited_copies_join_through_their_original_and_half_equal_texts_stay_apart(spark):
    # Each copy is alike to the original alone; the half-equal texts share long passages but only one pair is alike.
    core = [f"c{i}" for i in range(500)]
    rows = [(40, " ".join(core))]
    for copy in range(60):
        words = list(core)
        for k in range(9):
            words[50 * k + 6 * (copy % 8) + copy // 8] = f"edit{copy}x{k}"
        rows.append((copy if copy < 40 else copy + 1, " ".join(words)))
    shared = " ".join(f"s{i}" for i in range(300))
    rows += [(1000 + k, shared + "".join(f" k{k}o{i}" for i in range(130))) for k in range(60)]
    rows.append((2000, rows[-1][1].replace("k59o60", "z")))
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert {found[i] for i in range(61)} == {0}
    assert found[2000] == 1059 and len({found[1000 + k] for k in range(60)}) == 60


def test_rows_without_an_id_neither_vanish_nor_take_their_copies_along(spark):
    near, alone = BASE.replace("word30", "other"), " ".join(f"alone{i}" for i in range(40))
    rows = [(None, BASE), (7, BASE), (8, BASE), (9, near), (None, near + " end"), (None, alone), (None, alone), (None, alone + " end")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {tuple(r) for r in near_duplicates.duplicate_classes(documents).collect()}
    assert found == {(None, 7, 7), (7, 7, 7), (8, 7, 7), (9, 7, 9), (None, 7, None), (None, None, None)}
    kept = near_duplicates.first_of_each_class(documents).collect()
    assert len(kept) == 2 and (7, BASE) in kept and {r.text for r in kept if r.doc_id is None} <= {alone, alone + " end"}


def test_copies_that_repeat_lines_more_often_share_a_band(spark):
    rows = []
    for k in range(60):
        words = [f"t{k}w{i}" for i in range(200)]
        repeated = " ".join(words[:44])
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:44] + [repeated] * 300 + words[44:]))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in found)


def test_every_alike_pair_among_half_alike_texts_is_linked(spark):
    # All texts share a long passage; only texts 2k and 2k + 1 below 400 also share enough of their own words.
    shared, rows = " ".join(f"s{i}" for i in range(245)), []
    for k in range(2500):
        group = k // 2 if k < 400 else k
        rows.append((k, shared + "".join(f" g{group}w{i}" for i in range(30)) + "".join(f" k{k}w{i}" for i in range(25))))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert all(r.class_id == (r.doc_id // 2 * 2 if r.doc_id < 400 else r.doc_id) for r in found)


def test_passages_without_their_end_are_leaks_if_the_benchmark_has_no_answers(spark):
    item, short = [f"item{i}" for i in range(36)], [f"short{i}" for i in range(10)]
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(90))) for i in range(30)]
    rows += [(90, f"{BASE} {' '.join(item[:26])} {BASE}"), (91, f"{BASE} {' '.join(item[10:])} {BASE}"), (92, f"{BASE} {' '.join(short[:6])} {BASE}")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, " ".join(item), "item34 item35"), (2, " ".join(short), "short9")], "item_id BIGINT, text STRING, answer STRING")
    found = lambda benchmark: {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found(items.drop("answer")) == {(90, 1), (91, 1)}
    assert found(items) == {(91, 1)}


def test_leaks_in_capitals_and_in_rows_without_an_id_are_dropped(spark):
    item = " ".join(f"été{i} größe{i}" for i in range(12))
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(90)), "x") for i in range(30)]
    rows += [(90, f"{BASE} {item.upper().replace('SS', 'ß')} {BASE}", "x"), (None, f"{BASE} {item}", "x"), (None, BASE, "x")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, key STRING")
    benchmark = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    kept = decontamination.without_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("doc_id IS NOT NULL").collect()) == [r[:2] for r in rows[:30]]
    assert [r.text for r in kept.where("doc_id IS NULL").collect()] == [BASE]
    assert decontamination.without_leaks(documents.where("false"), benchmark).count() == 0


def test_sums_of_many_tasks_are_added_in_steps(spark):
    item = " ".join(f"item{i}" for i in range(20))
    documents = spark.createDataFrame([(i, f"{item} d{i}") for i in range(80)], "doc_id BIGINT, text STRING").repartition(40)
    vocabulary, _ = decontamination.read_items(spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING"))
    numbered = decontamination.numbered_words(documents, vocabulary)
    assert decontamination.word_weights(numbered, "<u2", 21).tolist() == [0.0] * 21

"""The stages from raw documents to tokens, on rows made up for the test."""

import random

import pytest

import corpus_pipeline

ITEM = " ".join(f"question{i}" for i in range(24))
PHONE = "+49 30 12345678"  # made up for the test


def prose(seed: int) -> str:
    draw = random.Random(seed)
    words = [f"{draw.choice('bcdfglmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.choice('aeiou')}" for _ in range(120)]
    return ". ".join(" ".join(words[at:at + 12]).capitalize() for at in range(0, 120, 12)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(i)) for i in range(120)]
    junk = [(200 + i, "$$$ | ### >>> " * 30 + str(i)) for i in range(120)]
    rows = good + junk + [
        (400, good[5][1]), (401, good[6][1] + " End."), (402, f"{prose(402)} {ITEM.upper()} {prose(403)}"), (403, f"{prose(404)} Call {PHONE}."),
        (None, f"{prose(405)} {ITEM}"),
    ]
    tables = {
        "documents": spark.createDataFrame([(*row, "en") for row in rows], "doc_id BIGINT, text STRING, lang STRING"),
        "labels": spark.createDataFrame([(i, int(i < 200), 0) for i, _ in good + junk], "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    clean = set(range(120))

    kept = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert ids(kept) == clean | {400, 401, 402, 403, None}
    assert ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id < 200 OR doc_id > 399"), tables)) == clean | {402, 403}
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, kept, tables)) == clean | {400, 401, 403}

    hidden = corpus_pipeline.replace_personal_data(spark, kept, tables)
    assert hidden.columns == docs.columns
    texts, before = ({r.doc_id: r.text for r in frame.collect()} for frame in (hidden, kept))
    assert {i for i in before if texts[i] != before[i]} == {403} and PHONE not in texts[403]


def test_the_whole_run_gives_tokens_of_what_the_stages_keep(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} == set(range(120)) | {403} and len(rows) == 121
    assert all(r.n_tokens > 0 for r in rows)

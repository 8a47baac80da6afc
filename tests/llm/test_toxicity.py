import random

from pyspark.sql import functions as F

from tagloom.llm.labelled import labelled_parts
from tagloom.llm.toxicity import THRESHOLD, fit_toxicity_model, toxicity_score


def test_every_labelled_document_teaches_the_toxicity_model(spark):
    # Made-up words stand for insults; each occurs in a few documents only.
    pick, insults = random.Random(3), [f"zz{chr(97 + i)}{chr(120 - i)}grob" for i in range(20)]
    plain = lambda: [f"w{pick.randrange(300)}" for _ in range(30)]
    texts = [(i, " ".join([*plain(), insults[i // 4 % 20], *plain()] if i % 4 == 0 else plain()), int(i % 4 == 0)) for i in range(1200)]
    documents = spark.createDataFrame(texts, "doc_id BIGINT, text STRING, toxic INT")
    model = fit_toxicity_model(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"), F.lit(True), part_rows=150)

    new = [(i, " ".join([*plain(), word])) for i, word in enumerate([*insults, *["calm"] * 20])]
    found = spark.createDataFrame(new, "id INT, text STRING").select("id", toxicity_score(spark, model).alias("score")).collect()
    assert {r.id for r in found if r.score >= THRESHOLD} == set(range(20))


def test_labels_of_one_kind_give_every_text_the_same_score(spark):
    documents = spark.createDataFrame([(i, f"text {i}", 0) for i in range(20)], "doc_id BIGINT, text STRING, toxic INT")
    for labels in (documents, documents.limit(0)):
        model = fit_toxicity_model(documents.select("doc_id", "text"), labels.select("doc_id", "toxic"), F.lit(True))
        assert documents.select(toxicity_score(spark, model).alias("score")).distinct().count() == 1


def test_labelled_documents_are_read_part_by_part_without_a_shuffle(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 120, 3)], "doc_id BIGINT, toxic INT")
    parts, n = labelled_parts(documents, labels, "toxic", F.col("doc_id") != 9, part_rows=10)
    assert n == 4 and parts.count() == 4
    rows = parts.select(F.inline("documents"))
    assert "Exchange" not in rows._jdf.queryExecution().toString()
    assert {(r.doc_id, r.text, r.label) for r in rows.collect()} == {(i, f"text {i}", i % 2) for i in range(0, 100, 3) if i != 9}
    for part in parts.collect():
        assert [r.held_back for r in part.documents] == [i % 5 == 0 for i in range(len(part.documents))]

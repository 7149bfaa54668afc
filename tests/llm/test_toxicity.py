"""Nearest labelled examples: exact against a full search, and accurate on texts held out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowform.llm.toxicity import Index, document_toxicity, score_toxicity


def test_the_index_finds_what_a_full_search_finds():
    rng = random.Random(3)
    unit = lambda v: {t: w / sum(x * x for x in v.values()) ** 0.5 for t, w in v.items()}
    made = lambda: unit({t: rng.choice([1.0, 2.0, 3.5]) for t in rng.sample(range(30), rng.randint(1, 4))})
    vectors = [made() for _ in range(900)]
    ids = rng.sample(range(5000), 900)
    index = Index(vectors, [float(i % 2) for i in ids], ids)
    least = {}
    for vector, i in zip(vectors, ids):
        key = tuple(sorted(vector.items()))
        least[key] = min(i, least.get(key, i))
    for _ in range(300):
        query = made()
        scores = [(-round(sum(w * query.get(t, 0) for t, w in key), 12), i) for key, i in least.items()]
        expected = sorted(s for s in scores if s[0] < 0)[:15]
        found = [(-similarity, index.ids[entry]) for similarity, entry in index.nearest(query, 15)]
        assert [i for _, i in found] == [i for _, i in expected]
        assert [s for s, _ in found] == pytest.approx([s for s, _ in expected])


def test_odd_rows_have_scores(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (3, None), (777, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert {r["score"] for r in found} == {0.5}
    assert score_toxicity(no_docs, labels).count() == 0
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_insults_are_found_in_texts_held_out(spark):
    rng = random.Random(8)
    words = [a + b for a in "ba do fi gu le".split() for b in "ran tol mis ver kup".split()]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 90))
        toxic = i % 6 == 0
        if toxic:  # made-up insults for this test
            text[3], text[9] = rng.sample(["Zwack", "zworp", "ZWELM"], 2)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs.drop("toxic"), docs.where("doc_id % 4 > 0")).where("doc_id % 4 = 0").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 6 == 0) for r in found)
    evidence = next(r["neighbours"] for r in found if r["doc_id"] == 12)
    assert all(n["doc_id"] % 4 > 0 for n in evidence) and evidence[0]["label"] == 1.0


def test_accuracy_on_the_documents_held_out(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    hits = found.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic"), F.avg((F.col("score") - F.col("toxic")) ** 2)).first()
    assert hits[0] / hits[1] >= 0.9 and hits[0] / hits[2] >= 0.8
    assert hits[3] < 0.03  # calibrated: far below the variance of the labels

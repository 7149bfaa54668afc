"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from rowform.llm.common import stored
from rowform.sources.workspace import run_folder
from tests.llm.conftest import prose


def test_each_stage_decides_on_what_the_one_before_kept(spark):
    passage = prose(500, 40)
    texts = {i: prose(i, 150) for i in range(1, 41)}
    copies = {101: texts[3], 102: texts[3], 103: texts[7]}
    poor = {201: None, 202: "", 203: "too short", 204: "the same three words " * 60}
    leaked = {301: prose(301, 60) + " " + passage + " " + prose(302, 60)}
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in (texts | copies | poor | leaked).items()]
    rows.append(rows[0])  # a repeated row
    tables = run_folder(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([("b1", passage), (None, None)], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "pipeline-test")
        kept[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
        assert name == "sharding" or docs.columns == columns

    assert kept["quality rules"] == Counter([*texts, *copies, *leaked, 1])
    single = kept["near-deduplication"]
    assert set(single.values()) == {1} and len(single) == len(texts) + len(leaked)
    assert len(single.keys() & {3, 101, 102}) == len(single.keys() & {7, 103}) == 1
    assert kept["benchmark decontamination"] == Counter(single.keys() - leaked.keys())
    mixed = kept["source mixing"]
    assert mixed.keys() <= kept["benchmark decontamination"].keys() and max(mixed.values()) <= 3
    assert kept["sharding"] == mixed

    result = corpus_pipeline.run(spark, tables).collect()
    assert Counter(r["doc_id"] for r in result) == mixed
    slots = {}
    for r in result:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert slots.keys() <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_an_empty_documents_table_passes_through(spark, no_docs):
    tables = run_folder(spark, "pipeline-test")
    no_docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0

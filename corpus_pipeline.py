"""Prepare the documents table for training, stage by stage.

Rejects poor documents and template lines, keeps one of each group of near
duplicates, drops documents that hold benchmark passages, mixes the sources to
target weights and deals the result into shards. Every stage is written as
Parquet and read again by the next, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowform.llm.common import stored
from rowform.llm.decontamination import drop_contaminated
from rowform.llm.mixing import mix_documents
from rowform.llm.quality import clean_documents
from rowform.llm.sharding import assign_shards
from rowform.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that recur across their source.

    NULL, empty and very short texts are rejected; repeated rows are judged alike and stay.
    """
    return clean_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows and texts without words each form such a group."""
    return drop_near_duplicates(docs, length=3, most=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages worth mentioning; texts and items without words hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sources mixed to their target weights; documents of small sources come up to three times.

    Rows without a source form one of their own. A source too large for its target loses documents.
    """
    return mix_documents(docs, weights=(1, 2, 3), most=3)


def sharding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document with its shard and its place in it; repeated rows each have a place."""
    return assign_shards(docs, shards=24)


STAGES = [
    ("quality rules", quality_rules),
    ("near-deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

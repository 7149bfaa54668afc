"""Token totals by source, language and tokenizer, kept up to date by signed deltas.

A ledger is a folder with one part for each batch. A batch inserts, revises or
deletes documents; its part holds the new state of every document it touches
and the signed change to the totals of each source, language and tokenizer.
Totals are the sum of all changes, so no text is counted again. A batch reads
only the parts before it and replaces its own, so committing it again, also
after a failure half way, changes nothing.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored
from rowform.sources.workspace import exists

#: The pattern that cuts a text into pieces before byte pairs are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: White space of this length or more is cut out by hand: the pattern's look-ahead needs stack space for each character.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")

STATES = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean, batch long"
CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, batch long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ledger", pat_str=PIECES, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text, whatever the length of its white space.

    The pattern makes one piece of a run of white space, but leaves its last character to what follows.
    """
    total, start = 0, 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() if space.end() == len(text) else space.end() - 1
        total += len(encoding.encode_ordinary(text[start : space.start()])) + len(encoding._encode_single_piece(text[space.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def bpe_counter(spark: SparkSession, vocabulary: str | None = None) -> Callable[[Column], Column]:
    """Counts tokens with a byte-pair rank file; 0 for NULL. The driver reads the file, tasks get its content.

    Without a path, the file is looked for in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([count_tokens(encoding, t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")


def _part(spark: SparkSession, ledger: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """A ledger table, or its rows from batches before the given one."""
    folder = f"{ledger}/{table}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if before is None else rows.where(F.col("batch") < before)


def commit_batch(
    ledger: str, batch: int, changes: DataFrame, counter: Callable[[Column], Column], tokenizer: str
) -> None:
    """Apply inserts, revisions and deletions of documents to the ledger, once.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and ``deleted``.
    A document that the ledger holds is replaced under the same tokenizer
    version; one that it does not hold is inserted; deleting an unknown one
    does nothing. Of several rows with one ``doc_id`` in a batch one counts: a deletion
    first, else that with the most tokens. Rows without ``doc_id`` are left out. NULL
    texts count 0 tokens; NULL sources and languages have totals of their own.
    """
    spark = changes.sparkSession
    state = F.struct("deleted", "tokens", "source", "lang")
    new = (
        changes.where("doc_id IS NOT NULL")
        .select("doc_id", "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"), F.when(F.col("deleted"), None).otherwise(F.col("text")).alias("text"))
        .select("doc_id", "source", "lang", "deleted", counter(F.col("text")).alias("tokens"))
        .groupBy("doc_id").agg(F.max(state).alias("new"))
    )
    new = stored(new, "token-counts")
    last = (
        _part(spark, ledger, "states", STATES, batch).where(F.col("tokenizer") == tokenizer)
        .join(new.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max_by(state, "batch").alias("old"))
    )
    paired = stored(new.join(last, "doc_id", "left"), "token-counts")
    signed = lambda side, sign: paired.where(F.col(side).isNotNull() & ~F.col(side)["deleted"]).select(
        f"{side}.source", f"{side}.lang", F.lit(sign).cast("long").alias("documents"), (sign * F.col(f"{side}.tokens")).alias("tokens")
    )
    deltas = signed("new", 1).union(signed("old", -1)).groupBy("source", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    name = F.lit(tokenizer).alias("tokenizer")
    states = paired.select("doc_id", "new.source", "new.lang", name, "new.tokens", "new.deleted")
    for table, rows in (("states", states), ("changes", deltas.select("source", "lang", name, "documents", "tokens"))):
        rows.write.mode("overwrite").parquet(f"{ledger}/{table}/batch={batch}")


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens held now, by source, language and tokenizer version."""
    changes = _part(spark, ledger, "changes", CHANGES)
    totals = changes.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents > 0")

"""Conversations from messages that quote each other, as in mail archives.

A reply quotes the message it answers, line by line behind ``>`` marks. Quote
levels are parsed, quoted passages are hashed without regard to case and line
breaks, and each is joined to the latest earlier message that holds the passage
as text of its own. The best match is the message answered; these links make up
conversations, which are returned in order and without the quotes.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowform.llm.common import stored
from rowform.llm.components import component_roots

MARKS = re.compile(r"(?:[ \t]?>)*")
#: Lines that introduce a quotation, such as "On Monday, Ann wrote:".
INTRODUCTION = re.compile(r"(On|Am|Le|El)\b.*(wrote|schrieb|a écrit|escribió).*:\s*")
#: Where a sentence ends within a paragraph.
SENTENCE_END = re.compile(r"(?<=[.!?…])\s+")
_KIND = pa.struct([("own", pa.string()), ("passages", pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())])))])


def parse_quotes(text: str | None) -> dict:
    """The message's own text, and its paragraphs, lines and sentences with their quote level, hashed."""
    lines = []
    for line in (text or "").split("\n"):
        marks = MARKS.match(line).group()
        lines.append((marks.count(">"), line[len(marks):].strip() if marks else line))
    own: list[str] = []
    passages: set[tuple[int, int, int]] = set()
    paragraph: list[str] = []

    def add(level: int, parts: list[str]) -> None:
        words = " ".join(parts).lower().split()
        if words:
            passages.add((level, xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63), len(words)))

    for at, (level, line) in enumerate(lines):
        following = next((lv for lv, later in lines[at + 1 : at + 3] if later.strip() or lv), 0)
        if following > level and INTRODUCTION.fullmatch(line.strip()):
            continue
        if level == 0:
            own.append(line)
        if line.strip():
            add(level, [line])
            paragraph.append(line)
        if not line.strip() or at + 1 == len(lines) or lines[at + 1][0] != level:
            add(level, paragraph)
            for sentence in SENTENCE_END.split(" ".join(paragraph)):
                add(level, [sentence])
            paragraph = []
    return {
        "own": "\n".join(own).strip(),
        "passages": [{"level": lv, "hash": h, "words": n} for lv, h, n in sorted(passages)],
    }


def _parsed(text: Column) -> Column:
    parse = lambda texts: pa.array([parse_quotes(t) for t in texts.to_pylist()], _KIND)
    return F.arrow_udf(parse, "own string, passages array<struct<level:int,hash:long,words:int>>")(text)


def _sources(passages: DataFrame) -> DataFrame:
    """For each quoted passage, the latest earlier message that has it as own text.

    Passages are matched day by day; the last holder before each day comes from
    one row per passage and day, so a very common passage is spread over its days.
    """
    days = passages.withColumn("day", F.floor(F.col("time") / 86400))
    holder = F.when(F.col("level") == 0, F.struct("time", "id"))
    within = Window.partitionBy("hash", "day").orderBy("time", F.desc("level"), "id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("hash").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = stored(
        days.groupBy("hash", "day").agg(F.max(holder).alias("last"), F.max("level").alias("quoted"))
        .withColumn("before", F.last("last", ignorenulls=True).over(earlier)).where("quoted > 0 AND before IS NOT NULL").select("hash", "day", "before"),
        "quote-holders",
    )
    found = days.withColumn("same_day", F.last(holder, ignorenulls=True).over(within)).where("level > 0")
    return found.join(last, ["hash", "day"], "left").withColumn("source", F.coalesce("same_day", "before")).where("source IS NOT NULL")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its conversation and the message it answers, in order and without quotes.

    ``messages`` has ``message_id`` (long), ``sent`` (timestamp) and ``text``;
    other columns are kept. ``parent_id`` is the message whose text is quoted at
    the lowest level, by the longest passage, latest first; NULL if nothing is quoted or the
    original is missing. ``conversation_id`` is the least id of the messages so
    linked. Messages without a time count as sent first; those without an id
    stay unlinked. NULL texts become empty. Repeated messages get equal results.
    """
    others = [c for c in messages.columns if c not in ("text", "parent_id", "conversation_id")]
    parsed = messages.select("message_id", "sent", F.struct(*others).alias("message"), _parsed(F.col("text")).alias("parsed"))
    parsed = stored(parsed.select("message_id", "sent", "message", "parsed.*"), "parsed-messages")
    time = F.coalesce(F.unix_micros("sent") / 1e6, F.lit(float("-inf")))
    passages = parsed.where("message_id IS NOT NULL").select(
        F.col("message_id").alias("id"), F.greatest(time, F.lit(-1e15)).alias("time"), F.explode("passages").alias("p")
    ).select("id", "time", "p.*")
    rank = F.struct(-F.col("level"), "words", "source")
    parents = stored(
        _sources(passages).groupBy("id").agg(F.max(rank).alias("best")).select(F.col("id").alias("message_id"), F.col("best.source.id").alias("parent_id")),
        "message-links",
    )
    roots = component_roots(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    return (
        parsed.join(parents, "message_id", "left").join(roots.withColumnRenamed("a", "message_id"), "message_id", "left")
        .withColumn("conversation", F.coalesce("root", "message_id")).orderBy("conversation", "sent", "message_id")
        .select("message.*", F.col("conversation").alias("conversation_id"), "parent_id", F.col("own").alias("text"))
    )

"""Which offsets of a topic partition are there: bitmaps to look them up, and the gaps between them.

A bitmap covers 32,768 offsets in 4 kB, so the coordinates of a table take one bit
a record where offsets are dense. Bitmaps add up: those of several batches are
united bit by bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
HELD = "_held"
PLACE = ["topic", "partition", BUCKET]
#: Offsets whose gaps are searched together.
BLOCK_OFFSETS = 1 << 20


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """One bitmap per topic, partition and bucket of offsets; copies of a record change nothing."""
    held = F.bitmap_construct_agg(F.bitmap_bit_position("offset"))
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias(BUCKET)).agg(held.alias(HELD))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.call_function("div", bit, F.lit(8)) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1


def without_held(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose coordinates no bitmap holds. Several bitmaps of one bucket count together."""
    held = bitmaps.groupBy(*PLACE).agg(F.bitmap_or_agg(HELD).alias(HELD))
    placed = records.withColumn(BUCKET, F.bitmap_bucket_number("offset")).join(held, PLACE, "left")
    unseen = F.col(HELD).isNull() | ~_is_set(F.col(HELD), F.bitmap_bit_position("offset"))
    return placed.where(unseen).select(*records.columns)


def offset_gaps(records: DataFrame, by: list[str]) -> DataFrame:
    """The longest ranges of offsets that no record of a group has, between its least and greatest offset.

    The next offset is looked up within blocks of offsets; only the last of a block
    needs the first of the next block that has any. So a partition with most of the
    records is spread over its blocks, and a gap is one row however long it is.
    """
    blocked = records.select(*by, "offset", F.floor(F.col("offset") / BLOCK_OFFSETS).alias("_block"))
    firsts = blocked.groupBy(*by, "_block").agg(F.min("offset").alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*by).orderBy("_block"))
    firsts = firsts.select(*by, "_block", later.alias("_later"))
    within = F.lead("offset").over(Window.partitionBy(*by, "_block").orderBy("offset"))
    following = blocked.withColumn("_next", within).join(firsts, [*by, "_block"]).withColumn("_next", F.coalesce("_next", "_later"))
    return following.where(F.col("_next") > F.col("offset") + 1).select(
        *by, (F.col("offset") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"))

"""Deal rows into shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of places. Each shard owns the stretches that end
at its virtual nodes, and each row belongs to the place its key hashes to. A
shard takes rows up to its capacity; what overflows continues clockwise to the
next shard with room. Spark counts the rows of each place, the walk around the
ring runs over those counts alone (one number per place, however large the
data), and Spark then ranks the rows within their places and looks their shard
up. Places crowded by a very common key are ranked in parts, dealt by a hash of the row.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Places on the ring. The plan has about one row per place, which bounds its size.
RING_PLACES = 1 << 16
#: Parts in which the rows of a crowded place are ranked, so that a very common key takes many tasks.
PARTS = 256
#: A place is crowded if it holds more than this many rows and more than a thousandth of all.
CROWD = 10_000


def place_owners(shards: int, virtual_nodes: int = 512) -> list[int]:
    """The shard owning each place: that of the first virtual node at or after it."""
    def point(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big")

    ring = sorted((point(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    points = [p for p, _ in ring]
    width = (1 << 64) // RING_PLACES
    return [ring[bisect_left(points, place * width) % len(ring)][1] for place in range(RING_PLACES)]


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may take. Without slack they add up to ``rows`` exactly."""
    if slack > 0:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill(owners: Sequence[int], counts: dict[int, int], room: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the counted rows: (place, first rank, end rank, shard, slot of the first rank).

    Each shard first takes from its own places in ring order. The rest goes
    clockwise, oldest first, to the next shard that has room.
    """
    taken = [0] * len(room)
    plan: list[tuple[int, int, int, int, int]] = []
    left: dict[int, int] = {}

    def give(place: int, first: int, end: int, shard: int) -> int:
        end = min(end, first + room[shard] - taken[shard])
        if end > first:
            plan.append((place, first, end, shard, taken[shard]))
            taken[shard] += end - first
        return end

    for place in sorted(counts):
        done = give(place, 0, counts[place], owners[place])
        if done < counts[place]:
            left[place] = done
    waiting: deque[list[int]] = deque()
    for step in range(2 * len(owners)):
        place = step % len(owners)
        if step < len(owners) and place in left:
            waiting.append([place, left[place]])
        while waiting and taken[owners[place]] < room[owners[place]]:
            overflow = waiting[0]
            overflow[1] = give(overflow[0], overflow[1], counts[overflow[0]], owners[place])
            if overflow[1] == counts[overflow[0]]:
                waiting.popleft()
        if step >= len(owners) and not waiting:
            break
    return plan


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(RING_PLACES)).cast("int")


def _row_hash(df: DataFrame) -> Column:
    """Hash of a row's columns but those that hold maps or variants, which have no hash."""
    hashed = [F.col("`" + f.name.replace("`", "``") + "`") for f in df.schema if not re.search(r"\b(map<|variant)", f.dataType.simpleString())]
    return F.xxhash64(*hashed) if hashed else F.lit(0).cast("long")


def _ranked(df: DataFrame, key: str, counts: dict[int, int]) -> DataFrame:
    """Every row (``row``) with its ``own_place`` and ``rank`` there, from 0; crowded places are ranked part by part."""
    least = max(CROWD, sum(counts.values()) // 1000)
    crowded = [place for place, n in counts.items() if n > least]
    part = F.pmod("hash", F.lit(PARTS)).cast("int")
    placed = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), _place(key).alias("own_place"), _row_hash(df).alias("hash"))
    placed = placed.withColumn("part", F.when(F.col("own_place").isin(crowded), part).otherwise(0) if crowded else F.lit(0))
    in_part = Window.partitionBy("own_place", "part").orderBy(F.xxhash64("key", F.lit(1)), "key", "hash")
    ranked = placed.withColumn("rank", F.row_number().over(in_part).cast("long") - 1)
    if not crowded:
        return ranked
    sizes = placed.where(F.col("own_place").isin(crowded)).groupBy("own_place", "part").agg(F.count("*").alias("n"))
    before = sizes.select("own_place", "part", (F.sum("n").over(Window.partitionBy("own_place").orderBy("part")) - F.col("n")).alias("before"))
    # At most a thousand places are crowded, so this side has at most 256,000 rows.
    return ranked.join(F.broadcast(before), ["own_place", "part"], "left").withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0)))


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0, virtual_nodes: int = 512
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    ``slack`` is the share by which a shard may exceed the mean row count. At 0
    the counts differ by one at most; more slack moves fewer rows when the
    number of shards changes. Rows with equal or NULL keys share a place and
    still get slots of their own. Any columns named shard or slot are replaced.
    An empty table stays empty.
    """
    spark: SparkSession = df.sparkSession
    df = df.drop("shard", "slot")
    counts = {r["place"]: r["n"] for r in df.groupBy(_place(key).alias("place")).agg(F.count("*").alias("n")).collect()}
    plan = fill(place_owners(shards, virtual_nodes), counts, capacities(sum(counts.values()), shards, slack))
    segments = spark.createDataFrame(plan, "place int, first long, end long, shard int, first_slot long")
    found = (F.col("own_place") == F.col("place")) & F.col("rank").between(F.col("first"), F.col("end") - 1)
    return (
        _ranked(df, key, counts).join(F.broadcast(segments), found)
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )


def balanced_document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """All documents in shards whose row counts differ by one at most, with size and checksum of each text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(rows, shards).withColumn("grown_shard", F.lit(None).cast("int"))

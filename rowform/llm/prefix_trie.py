"""Trie of the turns that conversations begin with, from vertical bitmaps.

Conversations are dealt into shards by id. In each shard every turn at every
position has a bitmap of the conversations that hold it there. A depth-first walk
intersects the bitmap of a node with those of the next position: each intersection
is a child, its count the conversations below it, and the members without a further
turn make up its end list. Nodes carry a hash of all their turns, by which Spark
adds up the shards.

Sums over subtrees need no walk over the whole trie. Each node is owned by its
least conversation, so that what a conversation owns is one unbroken run of depths.
A second walk adds up, for every node, what its members own.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowform.llm.common import stored

#: Key of the root.
ROOT = ""
#: Conversations in a shard.
SHARD_BITS = 10
#: Turns of a conversation that are walked together; longer ones are cut.
SEGMENT = 512
#: Turn numbers that are ranked together.
BLOCK = 4096

NODES = "key string, parent string, depth int, members long, conv_id long, bytes long, shard long, ends array<long>"
OWNED = "key string, leaves long, saved long"


def ranked_turns(turns: DataFrame, *ties: Column | str) -> DataFrame:
    """``turns`` with ``place``, counted from 0 in each conversation by ``turn`` (NULL first), then ``ties``.

    Turns are ranked within blocks of turn numbers, so that a very long conversation is spread over many tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block")
    blocked = turns.select("*", block)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = blocked.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select("conv_id", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), *ties))
    ranked = blocked.withColumn("within", within).join(sizes, ["conv_id", "block"])
    return ranked.select(*turns.columns, (F.col("before") + F.col("within") - 1).cast("int").alias("place"))


def _sharded(conv_ids: DataFrame) -> DataFrame:
    """Every conversation with its shard; shards hold runs of ids and are numbered in their order."""
    ordered = conv_ids.distinct().repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    return stored(ordered.select("conv_id", F.shiftright(F.monotonically_increasing_id(), SHARD_BITS).alias("shard")), "trie-shards")


def _with_segments(turns: DataFrame) -> DataFrame:
    """Add ``segment`` and ``before``, the key of the node at which the segment starts."""
    turns = turns.withColumn("segment", F.floor(F.coalesce("place", F.lit(0)) / SEGMENT).cast("int"))
    whole = F.md5(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda t: t["digest"]), ""))
    long = turns.where(F.col("length") > SEGMENT).groupBy("conv_id", "segment").agg(whole.alias("whole"))
    hashes = F.transform(F.sort_array(F.collect_list(F.struct("segment", "whole"))), lambda s: s["whole"])
    keys = F.aggregate("hashes", F.array(F.lit(ROOT)), lambda done, h: F.concat(done, F.array(F.md5(F.concat(F.element_at(done, -1), h)))))
    starts = long.groupBy("conv_id").agg(hashes.alias("hashes")).select("conv_id", F.posexplode(keys).alias("segment", "before"))
    return turns.join(starts, ["conv_id", "segment"], "left").withColumn("before", F.coalesce("before", F.lit(ROOT)))


class _Bitmaps:
    """Conversations of one shard over one segment; bit i stands for the i-th least conversation."""

    def __init__(self, rows: pa.Table, segment: int) -> None:
        columns = {name: rows.column(name).to_pylist() for name in ("conv_id", "segment", "place", "length", "digest", "bytes", "before")}
        self.ids = sorted(set(columns["conv_id"]))
        index = {conv: i for i, conv in enumerate(self.ids)}
        self.first = columns["segment"][0] * segment
        self.end = self.first + segment
        self.turns: dict[tuple[int, int], tuple[str, int]] = {}
        self.postings: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        self.starts: dict[str, int] = defaultdict(int)
        for conv, place, length, digest, size, before in zip(*(columns[c] for c in ("conv_id", "place", "length", "digest", "bytes", "before"))):
            i = index[conv]
            self.starts[before] |= 1 << i
            self.lengths[length] |= 1 << i
            if place is not None:
                self.turns[i, place] = digest, size
                self.postings[place, digest] |= 1 << i

    def nodes(self) -> Iterator[tuple[str, str | None, int, int, int]]:
        """Key, parent's key, depth, members as a bitmap, and bytes of the last text of every node that a turn here leads to."""
        if self.first == 0:
            yield ROOT, None, 0, self.starts[ROOT], 0
        stack = [(before, before, hashlib.md5(), self.first, members) for before, members in self.starts.items()]
        while stack:
            before, parent, path, place, members = stack.pop()
            left = members & ~self.lengths.get(place, 0) if place < self.end else 0
            while left:
                digest, size = self.turns[(left & -left).bit_length() - 1, place]
                child = left & self.postings[place, digest]
                left ^= child
                longer = path.copy()
                longer.update(digest.encode())
                key = hashlib.md5((before + longer.hexdigest()).encode()).hexdigest()
                yield key, parent, place + 1, child, size
                stack.append((before, key, longer, place + 1, child))

    def listed(self, members: int) -> list[int]:
        found = []
        while members:
            found.append(self.ids[(members & -members).bit_length() - 1])
            members &= members - 1
        return found


def _walk(rows: pa.Table, segment: int) -> pa.Table:
    maps, shard = _Bitmaps(rows, segment), rows.column("shard")[0].as_py()
    found = [
        (key, parent, depth, members.bit_count(), maps.ids[(members & -members).bit_length() - 1], size, shard, maps.listed(members & maps.lengths.get(depth, 0)))
        for key, parent, depth, members, size in maps.nodes()
    ]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    names = ["key", "parent", "depth", "members", "conv_id", "bytes", "shard", "ends"]
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 8, kinds)], names)


def _walk_owned(rows: pa.Table, segment: int) -> pa.Table:
    """For every node, the leaves and the savings that its members own."""
    maps = _Bitmaps(rows, segment)
    saved = dict(zip(rows.column("conv_id").to_pylist(), rows.column("saved").to_pylist()))
    leaf = dict(zip(rows.column("conv_id").to_pylist(), rows.column("leaf").to_pylist()))
    leaves = sum(1 << i for i, conv in enumerate(maps.ids) if leaf[conv])
    savers = sum(1 << i for i, conv in enumerate(maps.ids) if saved[conv])
    found = [(key, (members & leaves).bit_count(), sum(saved[c] for c in maps.listed(members & savers))) for key, _, _, members, _ in maps.nodes()]
    kinds = [pa.string(), pa.int64(), pa.int64()]
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 3, kinds)], ["key", "leaves", "saved"])


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined end lists of each key; rows come by key and shard, and one list is in memory at a time."""
    key, digest = None, None
    result = lambda: pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for now, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if now != key:
                if digest:
                    yield result()
                key, digest = now, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
    if digest:
        yield result()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, the root included.

    ``turns`` has ``conv_id`` (long), ``turn`` (the order, NULL first), ``role`` and
    ``text``, of which NULL means empty. Equal turn numbers are ordered by role, then
    by content; repeated rows are turns of their own. ``conversations`` may name further ``conv_id`` that
    have no turns. Rows without ``conv_id`` are left out. A node is told by its least member ``conv_id`` and its
    ``depth``. ``n_convs`` counts the conversations that begin with its turns,
    ``n_children`` its children, ``n_leaves`` the childless nodes below it or itself,
    and ``saved_bytes`` the text that storing each shared turn once saves there and
    below. ``ends_sha256`` hashes the comma-joined ids of the conversations that end
    there. No conversations give no nodes.
    """
    segment = SEGMENT
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.md5(role), text))
    thin = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    thin = stored(ranked_turns(thin, "role", "digest").drop("turn", "role"), "trie-turns")
    lengths = thin.groupBy("conv_id").agg(F.count("*").cast("int").alias("length"))
    conv_ids = thin.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    shards = _sharded(conv_ids).join(lengths, "conv_id", "left").withColumn("length", F.coalesce("length", F.lit(0)))
    placed = stored(_with_segments(shards.join(thin, "conv_id", "left")), "trie-turns")

    parts = stored(placed.groupBy("shard", "segment").applyInArrow(lambda rows: _walk(rows, segment), NODES), "trie-parts")
    nodes = parts.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("members").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("bytes").alias("bytes")
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    saving = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn("saving", saving)
    nodes = stored(nodes, "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saving").alias("saved"), F.bool_or(F.col("n_children") == 0).alias("leaf"))
    owners = placed.join(owned, "conv_id", "left").withColumns({"saved": F.coalesce("saved", F.lit(0)), "leaf": F.coalesce("leaf", F.lit(False))})
    below = owners.groupBy("shard", "segment").applyInArrow(lambda rows: _walk_owned(rows, segment), OWNED).groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    ends = parts.where(F.size("ends") > 0).select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    ends = ends.mapInArrow(_end_hashes, "key string, ends_sha256 string")
    above = F.sum("saving").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("above", F.coalesce(above, F.lit(0)))
        .join(below, "key").join(ends, "key", "left").join(parents, "parent", "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("saved") - F.col("above")).alias("saved_bytes"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )

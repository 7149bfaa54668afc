"""Remove long byte strings that occur more than once, in any document.

Every string of the given length is tied to an anchor inside it: the k-gram
with the least hash, so that equal strings have equal anchors at equal places.
Strings next to each other mostly share an anchor and travel together as one
piece of text. Anchors that occur once are dropped. Pieces with equal anchors
form a collection, aligned at the anchor, for which the Burrows-Wheeler
transform and the common prefixes are built column by column, from right to
left: each round puts one symbol of every piece in front of its suffix, which
sorts the suffixes anew and lengthens or cuts the common prefixes. Where a
prefix reaches the length, the string is repeated. The columns lie in a
temporary file that is read once in order, so a task holds a few numbers for
each piece.

As equal strings stand in one column, suffixes of different columns need no
comparison, and a round costs time in proportion to the pieces, not to all
suffixes so far.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored, text_key

#: Bytes of the k-gram that serves as anchor; shorter if the strings are short.
ANCHOR = 128
#: Start places that are hashed at a time; a power of two, as places share a number with the hash.
SPAN = 1 << 20
#: Bits of the bitmap of repeated anchors (32 MB), whatever their number.
BITMAP_BITS = 1 << 28
#: Pieces in a collection, unless one anchor has more.
COLLECTION = 1 << 14

_LETTERS = np.random.default_rng(2).integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Anchors:
    """Finds the pieces of texts: runs of string starts that share an anchor."""

    def __init__(self, length: int) -> None:
        self.length, self.gram = length, min(ANCHOR, (length + 1) // 2)
        self.window = length - self.gram + 1
        self.up = _powers(_BASE, SPAN + length)
        self.down = _powers(pow(_BASE, -1, 1 << 64), SPAN + length)

    def _least(self, marked: np.ndarray) -> np.ndarray:
        """The least number in each window."""
        count, width = len(marked) - self.window + 1, self.window
        padded = np.concatenate((marked, np.full(-len(marked) % width, np.iinfo(np.uint64).max, dtype=np.uint64))).reshape(-1, width)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])

    def _span(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, first start, last start, anchor place and anchor hash of every piece in some bytes."""
        if len(data) < self.length:
            return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * self.up[: len(data)], out=sums[1:])
        grams = (sums[self.gram :] - sums[: -self.gram]) * self.down[: len(data) - self.gram + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        low = np.uint64(2 * SPAN - 1)
        places = (self._least((grams & ~low) | np.arange(len(grams), dtype=np.uint64)) & low).astype(np.int64)
        starts = np.arange(len(places))
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(places)]
        inside = starts + self.length <= ends[text]
        starts, places, text = starts[inside], places[inside], text[inside]
        first = np.flatnonzero(np.concatenate(([True], (places[1:] != places[:-1]) | (text[1:] != text[:-1])))[: len(starts)])
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        return text[first], starts[first], starts[last], places[first], grams[places[first]].view(np.int64)

    def pieces(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Like ``_span``, for consecutive texts, with the bytes that the places refer to.

        A long text is taken in parts that overlap by a string's length.
        """
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SPAN, side="right")) - 1)
            begin, stop = offsets[at], offsets[end]
            for part in range(begin, max(begin + 1, stop), SPAN):
                some = data[part : min(stop, part + SPAN + self.length - 1)]
                ends = np.minimum(offsets[at + 1 : end + 1] - part, len(some))
                text, first, last, place, gram = self._span(some, ends)
                yield text + at, first, last, place, gram, some, part - offsets[text + at]
            at = end


def repeated_ranges(
    pieces: list[bytes], leads: np.ndarray, copies: np.ndarray, groups: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of what repeated strings cover in each piece; end 0 for nothing.

    Pieces are sorted by group; ``leads`` tells how far into a piece its anchor lies.
    """
    count, reach = len(pieces), length - gram
    low = reach - leads
    high = low + np.array([len(p) for p in pieces]) - length
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, dtype=np.uint8, mode="w+", shape=(reach + length, count))
        for i in range(0, count, 4096):
            rows = np.zeros((min(4096, count - i), reach + length), dtype=np.uint8)
            for row, piece, column in zip(rows, pieces[i : i + 4096], low[i : i + 4096]):
                row[column : column + len(piece)] = np.frombuffer(piece, dtype=np.uint8)
            columns[:, i : i + 4096] = rows.T
        return _column_rounds(columns, low, high, copies, groups, length)


def _column_rounds(
    columns: np.ndarray, low: np.ndarray, high: np.ndarray, copies: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    count = columns.shape[1]
    order, common = np.arange(count), np.zeros(count + 1, dtype=np.int32)
    grouped = groups[1:] == groups[:-1]
    first, end = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        moved = moved[np.argsort(groups[moved], kind="stable")]
        order, symbols = order[moved], symbols[moved]
        same = np.flatnonzero(grouped & (symbols[1:] == symbols[:-1]))
        left, right = moved[same], moved[same + 1]
        least = common[right]
        apart = np.flatnonzero(right != left + 1)
        if len(apart):
            ranges = np.stack((left[apart] + 1, right[apart] + 1), axis=1).ravel()
            least[apart] = np.minimum.reduceat(common, ranges)[::2]
        common = np.zeros(count + 1, dtype=np.int32)
        common[same + 1] = least + 1
        if column < len(columns) - length + 1:
            block = np.cumsum(common[:count] < length) - 1
            valid = (low[order] <= column) & (column <= high[order])
            held = np.bincount(block, weights=copies[order] * valid)
            found = order[valid & (held[block] > 1)]
            end[found] = np.maximum(end[found], column + length - low[found])
            first[found] = column - low[found]
    return first, end


def _collections(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of pieces that arrive sorted by route; equal routes stay together."""

    def solved(table: pa.Table) -> pa.RecordBatch:
        route, piece, lead, copies = (table.column(c).to_numpy() for c in ("route", "piece", "lead", "copies"))
        order = np.lexsort((piece, route))
        new = np.concatenate(([True], piece[order][1:] != piece[order][:-1]))
        heads = order[new]
        total = np.add.reduceat(copies[order], np.flatnonzero(new))
        _, group, sizes = np.unique(route[heads], return_inverse=True, return_counts=True)
        held = np.bincount(group, weights=total)[group]
        heads, total, group = heads[held > 1], total[held > 1], group[held > 1]
        texts = table.column("text").combine_chunks().take(pa.array(heads)).to_pylist()
        whole = np.array([t is None for t in texts], dtype=bool)  # single strings, counted by hash
        first, end = np.zeros(len(heads), dtype=np.int64), np.where(whole, length, 0)
        rest = np.flatnonzero(~whole)
        if len(rest):
            _, ranks = np.unique(group[rest], return_inverse=True)
            first[rest], end[rest] = repeated_ranges([texts[i] for i in rest], lead[heads[rest]], total[rest], ranks.astype(np.uint16), length, gram)
        kept = end > 0
        return pa.RecordBatch.from_arrays([pa.array(piece[heads[kept]]), pa.array(first[kept]), pa.array(end[kept])], names=["piece", "first", "end"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            route = batch.column(0).to_numpy()
            room = max(1, COLLECTION - size)
            if size >= COLLECTION and route[0] != waiting[-1].column(0)[-1].as_py():
                yield solved(pa.Table.from_batches(waiting))
                waiting, size = [], 0
                continue
            take = min(room, len(route))
            take = int(np.searchsorted(route, route[take - 1], side="right"))
            waiting.append(batch.slice(0, take))
            size += take
            batch = batch.slice(take)
    if waiting:
        yield solved(pa.Table.from_batches(waiting))


def _repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length)
        for batch in batches:
            for found in finder.pieces(batch.column(0)):
                anchor, n = np.unique(found[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int64)), pa.array(n)], names=["anchor", "n"])

    counts = texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return stored(counts.where("n > 1"), "repeated-anchors")


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """Which anchors repeat, by their low bits; the driver gets one number for each 64 bits at most."""
    place = F.pmod("anchor", F.lit(BITMAP_BITS))
    parts = anchors.select(place.alias("place")).groupBy(F.expr("place div 64").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    )
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    for row in parts.toLocalIterator():
        bitmap[row["part"]] = row["bits"]
    return bitmap.view(np.uint64)


PIECE = "id struct<id:long,content:long>, at array<long>, route long, piece long, lead int, copies long, text binary"


def _pieces(docs: DataFrame, length: int, repeated: Broadcast, hot: Broadcast) -> DataFrame:
    """Every piece with a repeated anchor. In each batch, one row of equal pieces has the text and their count.

    Pieces with a hot anchor are cut into single strings, which are dealt by their own hash and need no text.
    """
    key = pa.struct([("id", pa.int64()), ("content", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length)
        for batch in batches:
            for text, first, last, place, anchor, data, shift in finder.pieces(batch.column(1)):
                low = anchor & (BITMAP_BITS - 1)
                kept = np.flatnonzero((repeated.value[low >> 6] >> (low & 63).astype(np.uint64)) & np.uint64(1))
                single = np.isin(anchor[kept], hot.value)
                spans = [(i, a, b) for i, a, b in zip(kept[~single], first[kept[~single]], last[kept[~single]])]
                spans += [(i, s, s) for i in kept[single] for s in range(first[i], last[i] + 1)]
                if not spans:
                    continue
                index, a, b = (np.array(x) for x in zip(*spans))
                raw = data.tobytes()
                lead = place[index] - a
                bytes_ = [raw[x : y + length] for x, y in zip(a.tolist(), b.tolist())]
                piece = np.array([xxhash.xxh3_64_intdigest(t, int(n)) for t, n in zip(bytes_, lead)], dtype=np.uint64).view(np.int64)
                alone = np.arange(len(index)) >= len(kept) - single.sum()
                order = np.lexsort((piece, text[index]))  # places of one piece in one text go into one row
                new = np.diff(piece[order], prepend=0) != 0
                new |= np.diff(text[index][order], prepend=-1) != 0
                places = pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(new), len(order)), pa.int32()), pa.array((a + shift[index])[order]))
                rows = order[new]
                _, head, which = np.unique(piece[rows], return_index=True, return_inverse=True)
                count = np.zeros(len(rows), dtype=np.int64)
                count[head] = np.bincount(which, weights=np.diff(np.append(np.flatnonzero(new), len(order))))
                texts = [bytes_[i] if n and not alone[i] else None for i, n in zip(rows, count)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[index[rows]])).cast(key), places, pa.array(np.where(alone, piece, anchor[index])[rows]),
                    pa.array(piece[rows]), pa.array(lead[rows].astype(np.int32)), pa.array(count), pa.array(texts, pa.binary()),
                ], names=["id", "at", "route", "piece", "lead", "copies", "text"])

    return docs.mapInArrow(cut, PIECE)


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, and how much went in how many runs."""
    rows = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        data, parts, at, runs = (text or "").encode(), [], 0, 0
        for span in sorted(found or [], key=lambda s: s["first"]):
            if span["first"] > at or not runs:
                parts.append(data[at : span["first"]])
                runs += 1
            at = max(at, span["end"])
        parts.append(data[at:])
        kept = b"".join(parts)
        rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_strings(docs: DataFrame, length: int = 400, hot_anchor: int = 200_000) -> DataFrame:
    """What is left of every text without the strings of ``length`` bytes that start at two places or more.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining UTF-8 bytes, which may start or end inside a character.
    Strings are judged on the input and may overlap; matches never cross texts.
    NULL texts are empty. ``doc_id`` is a long; rows equal in id and text are
    copies of each other like any other two. Anchors that occur more than
    ``hot_anchor`` times are resolved string by string in many tasks.
    """
    spark = docs.sparkSession
    keyed = docs.select(text_key(F.col("doc_id").cast("long"), F.col("text")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    anchors = _repeated_anchors(keyed.select("text"), length)
    repeated = spark.sparkContext.broadcast(_bitmap(anchors))
    hot = spark.sparkContext.broadcast(np.array([r["anchor"] for r in anchors.where(F.col("n") > hot_anchor).select("anchor").toLocalIterator()], dtype=np.int64))
    pieces = stored(_pieces(keyed, length, repeated, hot), "text-pieces")
    gram = Anchors(length).gram
    ranges = (
        pieces.where("copies > 0").select("route", "piece", "lead", "copies", "text").repartition("route").sortWithinPartitions("route")
        .mapInArrow(lambda batches: _collections(batches, length, gram), "piece long, first long, end long")
    )
    ranges = stored(ranges, "repeated-ranges")
    spans = (
        pieces.select("id", "at", "piece").join(ranges, "piece")
        .select("id", F.transform("at", lambda at: F.struct((at + F.col("first")).alias("first"), (at + F.col("end")).alias("end"))).alias("spans"))
        .groupBy("id").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )
    left = F.arrow_udf(_kept, "n_bytes long, n_removed long, n_spans long, kept binary")(F.col("text"), F.col("spans"))
    return keyed.join(spans.hint("merge"), "id", "left").select(F.col("id.id").alias("doc_id"), left.alias("left")).select("doc_id", "left.*")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    left = remove_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

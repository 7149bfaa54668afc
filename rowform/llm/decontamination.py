"""Find benchmark passages in documents by a prefix-filtered set join.

Every item is cut into windows, and each window is a set of word shingles. A
document that contains a window contains its rarest shingle, so that one
shingle is the only prefix the join needs. Documents are first reduced to the
runs of words covered by shingles of the benchmark, looked up in a bitmap of
fixed size. Rarity is counted over these runs in all documents. Runs meet
windows on the prefix shingle, are bounded by position and length, and are then
compared with the window word by word. Equal runs are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored, text_key

#: Words in a window, and at most in a shingle.
WINDOW, SHINGLE = 13, 3
#: Bits of the benchmark's shingle bitmap (8 MB), whatever the benchmark's size.
BITMAP_BITS = 1 << 26
#: Bytes of text that are cut into words at a time.
CHUNK = 1 << 21

_ODD = np.random.default_rng(1).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_bytes() -> np.ndarray:
    """Each byte in lower case, 0 for those that part words: all ASCII but digits and letters."""
    table = np.zeros(256, dtype=np.uint8)
    for byte in range(256):
        char = bytes([byte]).lower()
        table[byte] = char[0] if byte >= 128 or char.isalnum() else 0
    return table


WORD_BYTES = _word_bytes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _chunk_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in a run of texts that end at ``ends``, and how many words each text has."""
    low = WORD_BYTES[data]
    inside = np.concatenate(([False], low > 0, [False]))
    breaks = inside[1:] != inside[:-1]
    starts, stops = np.flatnonzero(breaks & inside[1:]), np.flatnonzero(breaks & inside[:-1])
    cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # two texts meet within letters
    starts, stops = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((stops, cuts)))
    sizes = stops - starts
    letters = low[inside[1:-1]].astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    hashes = letters * _ODD[place % len(_ODD)] * (2 * (place // len(_ODD)) + 1).astype(np.uint64)
    hashes = np.add.reduceat(hashes, first) if len(first) else hashes[:0]
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return _mixed(hashes + sizes.astype(np.uint64)), counts


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, with each text's word count, some megabytes at a time.

    A text longer than a chunk comes alone, cut between words while it is hashed.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, side="right")) - 1)
        chunk = data[offsets[at] : offsets[end]]
        if len(chunk) <= CHUNK:
            yield _chunk_words(chunk, offsets[at + 1 : end + 1] - offsets[at])
        else:
            parts, start = [], 0
            while start < len(chunk):
                stop = start + CHUNK
                while stop < len(chunk) and not (gaps := np.flatnonzero(WORD_BYTES[chunk[start:stop]] == 0)).size:
                    stop += CHUNK
                stop = start + int(gaps[-1]) + 1 if stop < len(chunk) else len(chunk)
                parts.append(_chunk_words(chunk[start:stop], np.array([stop - start]))[0])
                start = stop
            hashes = np.concatenate(parts)
            yield hashes, np.array([len(hashes)])
        at = end


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Bitmap places of the shingles starting at each word but the last ``length`` - 1."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return (_mixed(total) >> np.uint64(38)).astype(np.int64)


def _hashed_words(texts: Column) -> Column:
    """The word hashes of a text as an array; empty for NULL."""

    def hashed(column: pa.Array) -> pa.Array:
        hashes, counts = zip(*text_words(column)) if len(column) else ((), ())
        ends = np.concatenate([[0], *counts]).cumsum()
        values = np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return F.arrow_udf(hashed, "array<long>")(F.coalesce(texts, F.lit("")))


def _covered_runs(texts: Column, bitmap: Broadcast, length: int, least: int) -> Column:
    """Word count of a text, and start and words of each run of ``least`` words or more that shingles in the bitmap cover."""
    kind = pa.struct([("start", pa.int32()), ("words", pa.list_(pa.int64()))])

    def runs(column: pa.Array) -> pa.Array:
        bits = bitmap.value
        totals, found = [], []
        for hashes, counts in text_words(column):
            ends = np.cumsum(counts)
            places = _shingles(hashes, length)
            hit = np.flatnonzero((bits[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1))
            text = np.searchsorted(ends, hit, side="right")
            hit = hit[hit + length <= ends[text]] if len(hit) else hit
            text = np.searchsorted(ends, hit, side="right")
            new = np.concatenate(([True], (hit[1:] > hit[:-1] + length) | (text[1:] != text[:-1]))) if len(hit) else np.empty(0, bool)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1 if len(first) else first
            own: dict[int, list] = {}
            for a, b, t in zip(hit[first].tolist(), (hit[last] + length).tolist(), text[first].tolist()):
                if b - a >= least:
                    start = int(ends[t] - counts[t])
                    own.setdefault(t, []).append({"start": a - start, "words": hashes[a:b].view(np.int64)})
            found += [own.get(t, []) for t in range(len(counts))]
            totals += counts.tolist()
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(found, pa.list_(kind))], names=["n_words", "runs"])

    return F.arrow_udf(runs, "n_words long, runs array<struct<start:int,words:array<long>>>")(F.coalesce(texts, F.lit("")))


def _bitmap(windows: DataFrame, length: int) -> np.ndarray:
    """A bitmap of the windows' shingles; the driver gets one number for each 64 bits at most."""

    def places(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(_shingles(np.array(w, dtype=np.int64).view(np.uint64), length)) for w in column.to_pylist()], pa.list_(pa.int64()))

    bits = windows.select(F.explode(F.arrow_udf(places, "array<long>")("window")).alias("place"))
    parts = bits.groupBy(F.expr("place div 64").alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    for row in parts.toLocalIterator():
        bitmap[row["part"]] = row["bits"]
    return bitmap.view(np.uint64)


def _shingled(name: str, length: int) -> Column:
    """Hash and place of every shingle in an array of words."""
    part = lambda i: F.struct(F.xxhash64(*(F.get(name, i + k) for k in range(length))).alias("shingle"), i.alias("at"))
    return F.transform(F.sequence(F.lit(0), F.size(name) - length), part)


def _union_length(spans: Column) -> Column:
    """Number of places that sorted (start, end) spans cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda got, s: F.struct(
        (got["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], got["end"]))).alias("n"),
        F.greatest(got["end"], s["end"]).alias("end"),
    ))["n"]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark words in every document, keyed by ``key`` (its id and a hash of its text).

    A word is hit if it lies inside an occurrence of ``window`` consecutive
    words of an item; an item with fewer words counts as one window, one
    without words matches nothing. ``items`` lists the ids of the items found,
    as sorted text. NULL texts have no words, and items without an id are
    found but not listed. Rows equal in id and text get equal results.
    """
    parsed = benchmark.select(F.col("item_id").cast("string").alias("item"), _hashed_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1)), lambda i: F.slice("words", i, window))
    windows = stored(
        parsed.select("item", F.explode(cut).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark"
    )
    least = windows.agg(F.min(F.size("window"))).first()[0] or window
    length = min(SHINGLE, least)
    key = text_key(F.col("doc_id"), F.col("text")).alias("key")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(windows, length))
    scanned = stored(
        docs.select(key, _covered_runs(F.col("text"), bitmap, length, least).alias("found")).select("key", "found.*"), "covered-runs"
    )
    runs = scanned.select("key", F.explode("runs").alias("run")).select("key", "run.words")
    distinct = runs.groupBy("words").agg(F.count("*").alias("n")).withColumn("run", F.monotonically_increasing_id())
    distinct = stored(distinct, "covered-runs")
    held = distinct.select("run", "n", F.size("words").alias("size"), F.explode(_shingled("words", length)).alias("s")).select("run", "n", "size", "s.*")
    rarity = held.groupBy("shingle").agg(F.sum("n").alias("n"))
    prefixes = (
        windows.select("window", "items", F.explode(_shingled("window", length)).alias("s")).select("window", "items", "s.*")
        .join(rarity, "shingle")
        .groupBy("window").agg(F.min(F.struct("n", "shingle", "at")).alias("prefix"), F.first("items").alias("items"), F.count("*").alias("present"))
        .where(F.col("present") == F.size("window") - length + 1)
        .select("window", "items", "prefix.shingle", F.col("prefix.at").alias("offset"))
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("size"))
    matches = stored(
        held.join(prefixes, "shingle").where(fits).select("run", start.alias("start"), "window", "items")
        .join(distinct.select("run", "words").hint("merge"), "run").where(F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window"))
        .groupBy("run").agg(
            F.first("words").alias("words"),
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("end")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        ).select("words", _union_length(F.col("spans")).alias("hit"), "items"),
        "benchmark-matches",
    )
    runs = scanned.select("key", F.posexplode("runs").alias("at", "run")).select("key", "at", "run.words")
    found = (
        runs.join(matches.hint("merge"), "words").groupBy("key")
        .agg(F.collect_set(F.struct("at", "hit", "items")).alias("found"))
        .select("key", F.aggregate("found.hit", F.lit(0).cast("long"), lambda n, hit: n + hit).alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten("found.items"))).alias("items"))
    )
    return scanned.join(found.hint("merge"), "key", "left").select(
        "key", F.col("key.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without those that consist of benchmark windows to a twentieth or more."""
    bad = benchmark_hits(docs, benchmark, window).where("contaminated").select("key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), text_key(F.col("doc_id"), F.col("text")).alias("key"))
    return keyed.join(bad.hint("merge"), "key", "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )

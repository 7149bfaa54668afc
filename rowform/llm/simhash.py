"""Near-duplicate texts by SimHash fingerprints, found through a covering code.

The 64 bits are halved. Fingerprints that differ in up to three bits differ in
one at most within some half, so each half needs to find pairs at distance one
only. The anchors of a half are the words of the perfect Hamming code on 31
bits: every half fingerprint has an anchor within distance 1 (the covering
radius), and a neighbour of it is within 2 of that anchor. Each distinct
fingerprint goes to every anchor within radius plus threshold, 16 at most a
half, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored, text_key
from rowform.llm.components import component_roots

#: Bits of each byte value, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: For each bit of the syndrome, the code positions (1 to 31) that count towards it.
PARITIES = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]
#: Groups up to this size are compared pair by pair, larger ones through shared one-bit neighbours.
PAIRWISE = 256


def fingerprint(text: str | None, length: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 for no words."""
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(length, len(tokens)) - 1
    hash_ = xxhash.xxh64_intdigest
    hashes = np.array([hash_(joined[a:b], seed) for a, b in zip(starts[: len(tokens) - reach].tolist(), ends[reach:].tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += (np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, length: int) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, length)).astype("int64"), "long")(text)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, index into ``prints``) within the code's radius plus one, for both halves."""
    found, owners = [], []
    index = np.arange(len(prints))
    for half in (0, 1):
        bits = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = sum((np.bitwise_count(bits & mask).astype(np.int64) & 1) << j for j, mask in enumerate(PARITIES))
        flips = [np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)]
        chosen = [index]
        for p in range(1, 32):
            other = p ^ syndrome
            rows = index[(other > p) & (syndrome > 0)]
            flips.append((1 << (p - 1)) | (1 << (other[rows] - 1)))
            chosen.append(rows)
        rows = np.concatenate(chosen)
        found.append((bits[rows] ^ np.concatenate(flips)) | half << 32)
        owners.append(rows)
    return np.concatenate(found), np.concatenate(owners)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index reachable from each of ``size`` items through the links a-b."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _close_pairs(anchor: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs at one anchor that differ in ``most`` bits or fewer, in groups up to ``PAIRWISE``."""
    prints = prints.view(np.uint64)  # bits of signed numbers are counted in their absolute value
    first, second, step = [], [], 1
    at = np.arange(len(anchor))
    while len(at := at[at + step < len(anchor)]) and len(at := at[anchor[at + step] == anchor[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
        first.append(near)
        second.append(near + step)
        step += 1
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *first]), np.concatenate([none, *second])


def _by_neighbours(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between prints of one large group: both are, or are one bit from, the same number. Distinct prints have none at 0 bits."""
    if most == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    flips = np.concatenate(([0], 1 << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    near = (prints.view(np.uint64)[:, None] ^ flips).ravel()
    exact = np.tile(np.arange(65) == 0, len(prints))
    owner = np.repeat(np.arange(len(prints)), 65)
    order = np.lexsort((~exact, near))
    near, exact, owner = near[order], exact[order], owner[order]
    head = np.maximum.accumulate(np.where(np.concatenate(([True], near[1:] != near[:-1])), np.arange(len(near)), 0))
    linked = (head != np.arange(len(near))) & ((most == 2) | exact[head])
    return owner[head[linked]], owner[linked]


def _compare(anchor: np.ndarray, prints: np.ndarray, most: int) -> pa.RecordBatch:
    """Link every print to the least one it reaches within its anchor."""
    _, starts, sizes = np.unique(anchor, return_index=True, return_counts=True)
    small = np.repeat(sizes <= PAIRWISE, sizes)
    kept = np.flatnonzero(small)
    a, b = _close_pairs(anchor[kept], prints[kept], most)
    a, b = [kept[a]], [kept[b]]
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        one, two = _by_neighbours(prints[start : start + size], most)
        a.append(start + one)
        b.append(start + two)
    root = _roots(len(prints), np.concatenate(a), np.concatenate(b))
    moved = root != np.arange(len(root))
    links = np.unique(np.stack([prints[moved], prints[root[moved]]]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])


def similar_prints(prints: DataFrame, most: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``most`` bits; ``prints`` has distinct ``print`` values."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            anchor, owner = anchors(values)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[owner])], names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:  # sorted by anchor; the last anchor's rows wait for the next batch
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            if not rows.shape[1]:
                continue
            cut = np.searchsorted(rows[0], rows[0, -1])
            if held and (cut or held[0][0, 0] != rows[0, 0]):
                done = np.concatenate([*held, rows[:, :cut]], axis=1)
                yield _compare(done[0], done[1], most)
                held = []
            elif cut:
                yield _compare(rows[0, :cut], rows[1, :cut], most)
            held.append(rows[:, cut:])
        if held:
            done = np.concatenate(held, axis=1)
            yield _compare(done[0], done[1], most)

    spreading = prints.select("print").mapInArrow(spread, "anchor long, print long")
    return spreading.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 3, most: int = 2) -> DataFrame:
    """Fingerprint and group of every document, keyed by ``key`` (its id and a hash of its text).

    ``length`` is the words in a shingle and ``most`` (0 to 2) the bits in which
    linked fingerprints may differ. ``component_id`` is the least ``doc_id``
    reachable over links. NULL and empty texts have fingerprint 0 and link like
    any other. Equal fingerprints are compared once, however many documents share them.
    """
    if not 0 <= most <= 2:
        raise ValueError("most must be 0, 1 or 2")
    printed = stored(
        docs.select("doc_id", text_key(F.col("doc_id"), F.col("text")).alias("key"), fingerprints(F.col("text"), length).alias("print")),
        "fingerprints",
    )
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = component_roots(similar_prints(distinct, most))
    linked = distinct.join(roots.withColumnRenamed("a", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = stored(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "fingerprints")
    classes = stored(linked.join(least, "root").select("print", "component_id"), "fingerprints")
    return printed.join(classes, "print").select("key", "doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, length: int = 3, most: int = 2) -> DataFrame:
    """One document of each group, that with the least id, with all its columns; repeated rows count once.

    Documents without an id stay only if no other of their group has one.
    """
    groups = near_duplicates(docs, length, most)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), text_key(F.col("doc_id"), F.col("text")).alias("key"))
    return keyed.join(first.hint("merge"), "key").groupBy("key").agg(F.first("doc").alias("doc")).select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), length=3, most=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

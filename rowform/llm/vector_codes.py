"""Compressed codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so that every run and
every split of the data gives the same codes. Between rounds each part keeps its
entry and its exact distance. If that entry did not move, only entries that did
can be nearer, and the part is compared with those alone; parts whose entry moved
are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored

#: Components beyond this many steps are cut off, so that all distances are exact in 64 bits.
MOST = 1 << 27
#: Copies of each label's total, so that a very common label is joined in many tasks.
SALTS = 16

STATE = "vec_id long, label string, parts array<int>, codes array<int>, distances array<long>"
SUMS = "part int, entry int, n long, sums array<long>"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for each row; the lower index wins ties."""
    distances = np.zeros((len(parts), len(entries)), np.int64)
    for at in range(parts.shape[1]):
        distances += (parts[:, at, None] - entries[None, :, at]) ** 2
    best = distances.argmin(1)
    return best, distances[np.arange(len(parts)), best]


def reassign(
    parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, from the codes and exact distances before the entries in ``moved`` (a mask) changed."""
    codes, distances = codes.copy(), distances.copy()
    again = moved[codes]
    if again.any():
        codes[again], distances[again] = nearest(parts[again], entries)
    active = np.flatnonzero(moved)
    if len(active) and not again.all():
        still = np.flatnonzero(~again)
        best, distance = nearest(parts[still], entries[active])
        best = active[best]
        nearer = (distance < distances[still]) | (distance == distances[still]) & (best < codes[still])
        codes[still[nearer]], distances[still[nearer]] = best[nearer], distance[nearer]
    return codes, distances


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _assigner(codebooks: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assigns every part of every vector; ``moved`` marks changed entries, None asks for a first, full search."""
    n_parts, _, size = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("parts"), n_parts * size).reshape(-1, n_parts, size)
            codes = np.zeros((len(vectors), n_parts), np.int64)
            distances = np.zeros_like(codes)
            if moved is not None:
                codes, distances = _matrix(batch.column("codes"), n_parts), _matrix(batch.column("distances"), n_parts)
            for p in range(n_parts):
                if moved is None:
                    codes[:, p], distances[:, p] = nearest(vectors[:, p], codebooks[p])
                else:
                    codes[:, p], distances[:, p] = reassign(vectors[:, p], codes[:, p], distances[:, p], codebooks[p], moved[p])
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("parts"), _lists(codes, pa.int32()), _lists(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "parts", "codes", "distances"])

    return assign


def _summer(n_parts: int, n_entries: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and component sums of the parts at each entry, one row per entry and task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((n_parts, n_entries), np.int64), np.zeros((n_parts, n_entries, size), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("parts"), n_parts * size).reshape(-1, n_parts, size)
            codes = _matrix(batch.column("codes"), n_parts)
            for p in range(n_parts):
                counts[p] += np.bincount(codes[:, p], minlength=n_entries)
                np.add.at(sums[p], codes[:, p], vectors[:, p])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), _lists(sums[part, entry], pa.int64())],
            ["part", "entry", "n", "sums"],
        )

    return add


def _updated(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each used entry replaced by the mean of its parts, rounded down. The driver gets one row per entry."""
    n_parts, n_entries, size = codebooks.shape
    sums = state.select("parts", "codes").mapInArrow(_summer(n_parts, n_entries, size), SUMS)
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size)))
    new = codebooks.copy()
    for row in totals.collect():
        new[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return new


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes and squared error of every vector, and the codebooks (part, entry, component).

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``. Components are counted in steps of ``1 / steps``, rounded down. The
    first codebooks are the parts of the vectors with the least ids. Vectors that
    are NULL, empty or hold NULL or non-finite components are left out, as are
    those whose length is not the most common one; lengths that ``parts`` does not
    divide are filled up with zeros. Repeated rows keep a code each; of equal ids
    the smaller vector comes first. An empty table gives no rows and no codebooks.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    kept = vectors.where(x.isNotNull() & (F.size(x) > 0) & finite)
    steps_of = lambda v: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(v.cast("double") * steps))).cast("int")
    kept = kept.select("vec_id", F.col("label").cast("string").alias("label"), F.transform(x, steps_of).alias("parts"))
    length = kept.agg(F.mode(F.size("parts"), deterministic=True)).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], STATE).select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    size = -(-length // parts)
    padding = F.array_repeat(F.lit(0), parts * size - length)
    kept = stored(kept.where(F.size("parts") == length).withColumn("parts", F.concat("parts", padding)), "vector-parts")
    first = [row["parts"] for row in kept.orderBy("vec_id", "parts").select("parts").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, size).transpose(1, 0, 2)
    state = stored(kept.mapInArrow(_assigner(codebooks, None), STATE), "vector-codes")
    for _ in range(rounds):
        new = _updated(state, codebooks)
        moved = (new != codebooks).any(2)
        codebooks = new
        state = stored(state.mapInArrow(_assigner(codebooks, moved), STATE), "vector-codes")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return state.select("vec_id", "label", "codes", error.alias("error")), codebooks


def codebook_text(codebooks: np.ndarray) -> str:
    """All components by part, entry and place, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of every usable embedding, with its error and the error of its label's vectors together."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = hashlib.sha256(codebook_text(codebooks).encode()).hexdigest()
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = stored(labels.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "label-errors")
    same = F.col("v.label").eqNullSafe(F.col("l.label")) & (F.pmod(F.xxhash64("v.vec_id"), F.lit(SALTS)) == F.col("l.salt"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.alias("v").join(labels.alias("l"), same).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

"""Sink tables: Parquet folders and JDBC tables that the jobs load.

Relational databases reject struct, map and most array columns, which is why
payloads are flattened first. ``require_flat`` checks that before a write.
Parquet folder tables stand in for a database table where no database is at
hand; they support the write patterns loads need:

* ``replace_partitions``: dynamic partition overwrite, so a rerun replaces
  the partitions it writes and never appends twice;
* ``rewrite_partitions``: replace partitions with rows that come in part from
  the table itself, so that no stop can lose them;
* ``append_batch``: each batch has a folder of its own, which a retry of the
  batch replaces. What a batch costs depends on the batch, not on the table;
* rows that change by key: append the newest row per key of every batch
  (``latest``) and read the newest of all (``read_latest``). Deletions stay as
  marked rows, so a replayed older record cannot bring a deleted key back.
  ``compact`` writes the newest rows to a new table once batches pile up;
* ``insert_new``: add records whose coordinates the table lacks.

Tables are read with a known schema, so a table without rows reads as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.operators.offsets import BUCKET, offset_bitmaps, without_held
from rowform.sources.records import COORDINATES
from rowform.sources.workspace import exists, join, mark, subfolders

BATCH = "_batch"
RANGE = "_range"
#: Buckets of offsets whose bitmaps lie in one folder: 32 million offsets of one partition number.
BUCKETS = 1024
#: Batch number of compacted rows; stream batches count from 0.
COMPACTED = -1


def require_flat(df: DataFrame, allow: Sequence[str] = ()) -> DataFrame:
    """Fail like a relational table would on struct, map or nested array columns."""
    for f in df.schema.fields:
        if f.name in allow:
            continue
        t = f.dataType
        nested_array = isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.StructType, T.MapType, T.ArrayType))
        if isinstance(t, (T.StructType, T.MapType)) or nested_array:
            raise TypeError(f"column {f.name!r} of type {t.simpleString()} cannot be stored in a relational table")
    return df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``; with a ``schema``, a table never written reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def rewrite_partitions(df: DataFrame, path: str, key: str, held: DataFrame) -> None:
    """Make ``df``, which may read the table, the whole content of its own partitions and those that ``held`` lists.

    The rows are written to a folder beside the table before any partition is
    touched. If a stop cuts the replacement short, ``finish_rewrites`` repeats it
    from there. Folders marked ``done`` are no longer needed.
    """
    folder = join(_rewrites(path), uuid.uuid4().hex)
    write_parquet(held.select(key).distinct(), join(folder, "held"))
    write_parquet(df, join(folder, "rows"))
    mark(df.sparkSession, join(folder, "ready"))
    finish_rewrites(df.sparkSession, path, key, df.schema)


def finish_rewrites(spark: SparkSession, path: str, key: str, schema: T.StructType) -> None:
    """Complete rewrites of the table's partitions that were ready but not done. Call it before reading the rows to keep."""
    for name in subfolders(spark, _rewrites(path)):
        folder = join(_rewrites(path), name)
        if exists(spark, join(folder, "done")) or not exists(spark, join(folder, "ready")):
            continue
        rows = read_parquet(spark, join(folder, "rows"), schema)
        held = read_parquet(spark, join(folder, "held"), T.StructType([schema[key]]))
        # A partition without new rows is not overwritten with the others. The driver gets one value for each.
        for (value,) in held.join(rows.select(key).distinct(), key, "left_anti").collect():
            write_parquet(rows.limit(0).drop(key), join(path, f"{key}={value}"))
        replace_partitions(rows, path, [key])
        mark(spark, join(folder, "done"))


def _rewrites(path: str) -> str:
    return path.rstrip("/") + "_rewrites"


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Idempotent append of one batch: a retried batch replaces its own folder, and nothing else."""
    write_parquet(df, join(path, f"{BATCH}={int(batch_id)}"), partition_by=partition_by)


def with_batch(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    """Columns of a table of batches: the rows' own, then the partition columns."""
    return T.StructType([*schema.fields, *extra, T.StructField(BATCH, T.IntegerType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that ``append_batch`` wrote, in the columns of ``schema``."""
    return read_parquet(spark, path, with_batch(schema)).select(*schema.fieldNames())


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` per key.

    ``max_by`` aggregates partially before the shuffle, so a key with a
    large share of the rows reaches the reducer as one row per task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    out = df.groupBy(*keys).agg(picked.alias("_latest"))
    return out.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in others]).select(*df.columns)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                order_by: Sequence[str], deleted: str) -> DataFrame:
    """The newest row per key over all batches; keys whose newest row is marked ``deleted`` have none."""
    return latest(read_batches(spark, path, schema), keys, order_by).where(~F.col(deleted)).drop(deleted)


def compact(spark: SparkSession, path: str, new_path: str, schema: T.StructType, keys: Sequence[str],
            order_by: Sequence[str]) -> None:
    """Write the newest row per key, deletion markers included, to a table at ``new_path``.

    Later batches, and replays of earlier ones, go on in the new table; the old one stays as it is.
    """
    append_batch(latest(read_batches(spark, path, schema), keys, order_by), new_path, COMPACTED)


def _offset_range(bucket: Column) -> Column:
    return F.concat_ws("-", "partition", F.floor(bucket / BUCKETS))


def held_offsets(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Bitmaps of the offsets that other batches of the table hold, from the ranges of offsets that ``batch`` touches.

    The ranges are folders, and the driver gets one name for each that the batch touches.
    """
    schema = offset_bitmaps(batch.limit(0)).schema
    index = path.rstrip("/") + "_offsets"
    if not exists(spark, index):
        return spark.createDataFrame([], schema)
    ranges = [r[0] for r in batch.select(_offset_range(F.bitmap_bucket_number("offset"))).distinct().collect()]
    held = read_parquet(spark, index, with_batch(schema, T.StructField(RANGE, T.StringType())))
    return held.where(F.col(RANGE).isin(ranges) & (F.col(BATCH) != batch_id)).select(*schema.fieldNames())


def new_records(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """One row for each (topic, partition, offset) of the batch that no other batch of the table holds."""
    return without_held(batch, held_offsets(spark, path, batch, batch_id)).dropDuplicates(list(COORDINATES))


def insert_new(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    """Add the records whose (topic, partition, offset) no other batch of the table holds; copies count once.

    Next to the table lies an index of the offsets it holds, one bit a record. A batch
    reads the part of it for its own ranges of offsets, never the table.
    """
    append_batch(new_records(spark, path, batch, batch_id), path, batch_id)
    written = read_parquet(spark, join(path, f"{BATCH}={int(batch_id)}"), batch.schema)
    bitmaps = offset_bitmaps(written).withColumn(RANGE, _offset_range(F.col(BUCKET)))
    append_batch(bitmaps, path.rstrip("/") + "_offsets", batch_id, [RANGE])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Write flat rows to a relational table over JDBC.

    For a stream, call it from ``foreachBatch``; JDBC appends are
    at-least-once, so a retried batch can repeat rows unless the table has a
    key that rejects them.
    """
    require_flat(df, allow=[f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)])
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function that appends each micro-batch to a JDBC table.

    Appends are at-least-once: a replayed batch is written again unless the
    table's key rejects the copies.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        write_jdbc(batch, url, table, "append", properties)

    return write

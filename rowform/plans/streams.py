"""Streaming loads of the topic tables: the batch loads, run as restartable streams.

Every job streams its table with ``availableNow`` into a sink table under a
fresh run folder and returns the sink table read back. ``runs`` starts the
same query again from its checkpoint that many times in all, as a restarted
job would; a later run finds nothing new and changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.operators.flatten import flatten_value
from rowform.operators.rows import flat_envelope_rows
from rowform.plans.loads import profile_updates, read_profiles, topic_rows
from rowform.sources import tables
from rowform.sources.records import COORDINATES, read_stream, read_table, table_path
from rowform.sources.workspace import join, run_folder
from rowform.streaming.runner import run_batches, run_to_files



def _stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    path = table_path(data_dir, name)
    return read_stream(spark, path, schema or spark.read.parquet(path).schema)


def stream_value_to_table(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Orders topic streamed into the typed relaxed table through the exactly-once file sink."""
    folder = run_folder(spark, "stream_value_to_table")
    path, checkpoint = join(folder, "orders"), join(folder, "checkpoint")
    for _ in range(runs):
        run_to_files(topic_rows(_stream(spark, data_dir, "order_records")), path, checkpoint)
    return spark.read.parquet(path)


def stream_telemetry_rows(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Telemetry streamed through the value step (default dialect) into a Parquet table."""
    folder = run_folder(spark, "stream_telemetry_rows")
    path, checkpoint = join(folder, "telemetry"), join(folder, "checkpoint")
    for _ in range(runs):
        run_to_files(flat_envelope_rows(_stream(spark, data_dir, "device_readings")), path, checkpoint)
    return spark.read.parquet(path)


def stream_raw_passthrough(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Schemaless topics streamed into a table unchanged."""
    folder = run_folder(spark, "stream_raw_passthrough")
    path, checkpoint = join(folder, "raw"), join(folder, "checkpoint")
    for _ in range(runs):
        rows = flatten_value(_stream(spark, data_dir, "raw_messages"))
        run_to_files(rows.select("topic", "partition", "offset", "timestamp", "key", "value"), path, checkpoint)
    return spark.read.parquet(path)


def table_name(topic: F.Column) -> F.Column:
    """Sink table of a topic: its name with every dot replaced by an underscore."""
    return F.regexp_replace(topic, r"\.", "_")


def stream_multi_topic_routing(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Orders streamed into one table per topic.

    One job writes a batch to all tables, however many topics it holds. Each table has a
    folder per batch, which a retry of the batch replaces.
    """
    folder = run_folder(spark, "stream_multi_topic_routing")
    root, checkpoint = join(folder, "tables"), join(folder, "checkpoint")

    def route(batch: DataFrame, batch_id: int) -> None:
        rows = topic_rows(batch).withColumns({"dest_table": table_name(F.col("topic")), tables.BATCH: F.lit(batch_id)})
        tables.replace_partitions(rows, root, ["dest_table", tables.BATCH])

    for _ in range(runs):
        run_batches(_stream(spark, data_dir, "order_records"), route, checkpoint)
    return read_routed(spark, root, topic_rows(read_table(spark, data_dir, "order_records")).schema)


def read_routed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all topic tables below ``root``, each with its table's name."""
    routed = tables.with_batch(schema, T.StructField("dest_table", T.StringType()))
    return tables.read_parquet(spark, root, routed).select("dest_table", *schema.names)


def stream_profile_upsert(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Profile changes streamed into the profile table with upserts and deletes by offset."""
    folder = run_folder(spark, "stream_profile_upsert")
    path, checkpoint = join(folder, "profiles"), join(folder, "checkpoint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(profile_updates(batch), path, batch_id)

    for _ in range(runs):
        run_batches(_stream(spark, data_dir, "profile_changes"), merge, checkpoint)
    return read_profiles(spark, path, profile_updates(read_table(spark, data_dir, "profile_changes")).schema)


def stream_coordinate_dedupe_sink(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Orders streamed into the coordinate-keyed table; replayed batches add nothing."""
    folder = run_folder(spark, "stream_coordinate_dedupe_sink")
    path, checkpoint = join(folder, "orders"), join(folder, "checkpoint")

    def insert(batch: DataFrame, batch_id: int) -> None:
        tables.insert_new(spark, path, topic_rows(batch), batch_id)

    for _ in range(runs):
        run_batches(_stream(spark, data_dir, "order_records"), insert, checkpoint)
    return tables.read_batches(spark, path, topic_rows(read_table(spark, data_dir, "order_records")).schema)


SESSION_GAP_HOURS = 24
SESSIONS = "device_id string, session_start timestamp, session_end timestamp, readings long, _gone boolean"


def merged_spans(spans: DataFrame, gap_hours: int) -> DataFrame:
    """Spans of each device joined where the next one starts at most ``gap_hours`` after all before it ended."""
    in_order = Window.partitionBy("device_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(ended) > gap_hours * 3_600_000_000
    numbered = spans.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_session", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("readings").alias("readings")).drop("_session")


def read_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Sessions after all batches, or after those before the given one; joined ones are gone."""
    schema = tables.with_batch(T.StructType.fromDDL(SESSIONS))
    rows = tables.read_parquet(spark, path, schema)
    rows = rows if before is None else rows.where(F.col(tables.BATCH) < before)
    return tables.latest(rows, ["device_id", "session_start"], [tables.BATCH]).where("NOT _gone").drop("_gone", tables.BATCH)


def follow_sessions(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the session table up to date with one batch of telemetry records.

    Redelivered records are left out by their coordinates. The readings of an hour become
    one span before spans are ordered, so a device with very many readings has at most
    24 rows a day there. A batch repeated after a stop starts from the table as it was before.
    """
    readings, path = join(folder, "readings"), join(folder, "sessions")
    rows = batch.where("value IS NOT NULL AND timestamp IS NOT NULL AND key.device_id IS NOT NULL")
    rows = rows.select(*COORDINATES, F.col("key.device_id").alias("device_id"), "timestamp")
    tables.insert_new(spark, readings, rows, batch_id)
    fresh = tables.read_parquet(spark, join(readings, f"{tables.BATCH}={batch_id}"), rows.schema)
    hour = F.floor(F.unix_micros("timestamp") / 3_600_000_000)
    spans = fresh.groupBy("device_id", hour.alias("_hour")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("readings")).drop("_hour")
    held = read_sessions(spark, path, batch_id).join(spans.select("device_id").distinct(), "device_id", "left_semi")
    merged = merged_spans(held.unionByName(spans), SESSION_GAP_HOURS)
    gone = held.join(merged, ["device_id", "session_start"], "left_anti")
    changes = merged.withColumn("_gone", F.lit(False)).unionByName(gone.withColumn("_gone", F.lit(True)))
    tables.append_batch(changes, path, batch_id)


def stream_device_sessions(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Telemetry streamed into a table of the spans in which each device reported at least once a day."""
    folder = run_folder(spark, "stream_device_sessions")
    for _ in range(runs):
        run_batches(_stream(spark, data_dir, "device_readings"), lambda batch, n: follow_sessions(spark, folder, batch, n), join(folder, "checkpoint"))
    return read_sessions(spark, join(folder, "sessions"))


DEVICE_SESSIONS_SQL = """
WITH readings AS (
    SELECT DISTINCT topic, "partition", "offset", key.device_id AS device_id, "timestamp" AS ts FROM device_readings
    WHERE value IS NOT NULL AND "timestamp" IS NOT NULL AND key.device_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) > INTERVAL 24 HOUR, true) AS apart FROM readings
), numbered AS (
    SELECT *, sum(apart::INT) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings FROM numbered GROUP BY device_id, session
"""


def widen(a: T.StructType, b: T.StructType) -> T.StructType:
    """Fields of ``a`` in order, then the fields only ``b`` has; the value structs merged alike."""
    fields = []
    for f in a.fields:
        if f.name == "value" and f.name in b.fieldNames() and isinstance(f.dataType, T.StructType):
            fields.append(T.StructField("value", widen(f.dataType, b["value"].dataType), f.nullable))
        else:
            fields.append(f)
    fields += [f for f in b.fields if f.name not in a.fieldNames()]
    return T.StructType(fields)


def _rows_under(batch: DataFrame, own: T.StructType, version: int) -> DataFrame:
    """Flatten records under their own value schema, read through a wider one."""
    own_value = own["value"].dataType
    value = F.col("value")
    narrowed = F.when(value.isNull(), F.lit(None)).otherwise(
        F.struct(*[value.getField(f.name).alias(f.name) for f in own_value.fields]))
    return topic_rows(batch.withColumn("value", narrowed)).withColumn("schema_version", F.lit(version))


def sink_schema(spark: SparkSession, record_schema: T.StructType) -> T.StructType:
    """Columns of the flattened table for records of ``record_schema``, with the schema version."""
    flat = topic_rows(spark.createDataFrame([], record_schema)).schema
    return T.StructType([T.StructField("schema_version", T.IntegerType()), *flat.fields])


def _align(rows: DataFrame, target: T.StructType) -> DataFrame:
    have = set(rows.columns)
    return rows.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in target.fields])


def stream_schema_change_restart(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Orders streamed across a value schema change: stop, widen the sink, restart, carry on.

    The stream reads both record tables with the running schema. A batch with
    records of a table whose schema the running one does not cover stops the
    query before the batch commits; the sink table is widened and the query
    restarts from its checkpoint with the wider schema, so that batch runs
    again. Each record is flattened under its own table's schema, and fields
    its schema lacks stay SQL NULL.
    """
    folder = run_folder(spark, "stream_schema_change_restart")
    path, checkpoint = join(folder, "orders"), join(folder, "checkpoint")
    schemas = {name: spark.read.parquet(table_path(data_dir, name)).schema for name in ("order_records", "order_records_v2")}
    running = schemas["order_records"]
    wanted = running

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal wanted
        present = [name for (name,) in batch.select("_table").distinct().collect()]  # two tables at most
        wanted = reduce(widen, [schemas[name] for name in present], running)
        if wanted != running:
            raise RuntimeError("value schema changed; widen the sink and restart")
        parts = [_rows_under(batch.where(F.col("_table") == name), schema, version)
                 for version, (name, schema) in enumerate(schemas.items(), 1) if name in present]
        if parts:
            rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
            tables.append_batch(_align(rows, sink_schema(spark, running)), path, batch_id)

    source_table = F.regexp_extract("_metadata.file_path", r"/([^/]+)\.parquet(/[^/]*)?$", 1)
    for _ in range(runs):
        while True:
            stream = read_stream(spark, table_path(data_dir, "order_records{,_v2}"), running)
            try:
                run_batches(stream.withColumn("_table", source_table), write, checkpoint)
                break
            except Exception:
                if wanted == running:
                    raise
                running = wanted  # the stopped batch committed nothing and runs again
    return tables.read_batches(spark, path, sink_schema(spark, running))

"""Record tables: message envelopes read with their declared schemas.

A record table holds what a sink receives from a keyed topic: the envelope
(``topic``, ``partition``, ``offset``, ``timestamp``) and a ``key`` and a
``value`` payload. Each payload is a struct with a declared schema, or text
when the topic carries no schema. The schema stored with the Parquet files is
the declared one, so batch reads take it from the files and streaming reads
pass it explicitly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.hints import DEFAULT, LOGICAL_TYPE, Hints

COORDINATES = ("topic", "partition", "offset")


@dataclass(frozen=True)
class TopicFamily:
    """Topics that share one record table and one registered schema subject."""

    prefix: str
    table: str
    subject: str | None

    def matches(self, topic: str) -> bool:
        return topic == self.prefix or topic.startswith(self.prefix + ".")


# Which record table holds the records of a topic, and under which schema
# subject its payload schemas are registered (None: records without schema).
TOPIC_FAMILIES = (
    TopicFamily("shop.orders", "order_records", "shop.orders"),
    TopicFamily("crm.profiles", "profile_changes", "crm.profiles"),
    TopicFamily("iot.telemetry", "device_readings", "iot.telemetry"),
    TopicFamily("legacy", "raw_messages", None),
)

RECORD_TABLES = ("order_records", "order_records_v2", "profile_changes", "device_readings", "raw_messages")


def family_of(topic: str) -> TopicFamily | None:
    for family in TOPIC_FAMILIES:
        if family.matches(topic):
            return family
    return None


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.DateType, T.LongType,
                T.FloatType, T.DoubleType, T.TimestampType, T.TimestampNTZType)


def narrowed(schema: T.StructType, columns: tuple[str, ...]) -> T.StructType:
    """``schema`` with each named struct column cut down to one narrow member.

    Parquet rebuilds a struct's nulls from the definition levels of any
    member it reads, so ``IS NULL`` on the cut-down struct is exact while the
    scan reads one small column instead of the whole payload.
    """
    fields = []
    for f in schema.fields:
        t = f.dataType
        if f.name in columns and isinstance(t, T.StructType) and t.fields:
            members = [m for m in t.fields if isinstance(m.dataType, _FIXED_WIDTH)] or \
                      [m for m in t.fields if not isinstance(m.dataType, (T.StructType, T.ArrayType, T.MapType))]
            if members:
                t = T.StructType([members[0]])
        fields.append(T.StructField(f.name, t, f.nullable, f.metadata))
    return T.StructType(fields)


def read_for_null_checks(spark: SparkSession, data_dir: str, name: str,
                         columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """A record table whose named payloads can only be tested for NULL, read cheaply."""
    path = table_path(data_dir, name)
    return spark.read.schema(narrowed(spark.read.parquet(path).schema, columns)).parquet(path)


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts for one file or a folder.

    A file stream source lists a folder or a glob; a single file is turned
    into a glob that matches only that file.
    """
    if os.path.isdir(path):
        return path
    head, dot, tail = path.rpartition(".")
    return f"{head}[.]{tail}" if dot else path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def registry_hints(
    registry: DataFrame,
    subject: str,
    version: int = 1,
    tags: bool = True,
    defaults: bool = False,
) -> Hints:
    """Field hints of one registered payload schema.

    ``registry`` has one row per field (``subject``, ``version``,
    ``field_path``, ``logical_type``, ``default_json``). Only the rows of one
    schema are read, so what reaches the driver is bounded by that schema's
    width, not by the data.
    """
    rows = (
        registry.where((F.col("subject") == subject) & (F.col("version") == version))
        .select("field_path", "logical_type", "default_json")
        .collect()
    )
    by_path: dict[str, dict[str, str]] = {}
    for row in rows:
        hint: dict[str, str] = {}
        if tags and row["logical_type"]:
            hint[LOGICAL_TYPE] = row["logical_type"]
        if defaults and row["default_json"] is not None:
            hint[DEFAULT] = row["default_json"]
        if hint:
            by_path[row["field_path"]] = hint
    return Hints(by_path)


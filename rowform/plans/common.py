"""Shared steps of the jobs: reading a topic table and picking output columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.encode import json_column
from rowform.functions.hints import Hints
from rowform.operators.flatten import Names, payload_columns
from rowform.sources.records import COORDINATES, read_table, registry_hints


def subject_hints(spark: SparkSession, data_dir: str, subject: str, version: int = 1,
                  defaults: bool = False) -> Hints:
    """Logical-type tags (and, if asked, defaults) of a registered payload schema."""
    return registry_hints(read_table(spark, data_dir, "schema_fields"), subject, version, tags=True, defaults=defaults)


def value_fields(
    df: DataFrame,
    fields: Sequence[str],
    dialect: str,
    include: Names = None,
    exclude: Names = None,
    wrapper: str | None = None,
    hints: Hints | None = None,
    leading: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Flatten the value side, then keep ``leading`` columns and the named value fields."""
    return df.select(*leading, *payload_columns(df, "value", dialect, include, exclude, wrapper, hints, fields))


def field_text(df: DataFrame, name: str, dialect: str, wrapper: str | None = None,
               hints: Hints | None = None, payload: str = "value") -> Column:
    """One payload field as text in a dialect; NULL when the payload is null."""
    struct_type = df.schema[payload].dataType
    assert isinstance(struct_type, T.StructType)
    field = struct_type[name]
    text = json_column(F.col(payload).getField(name), field, dialect, wrapper, hints or Hints(), name)
    return F.when(F.col(payload).isNotNull(), text)


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_records")


def device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_readings")


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_changes")

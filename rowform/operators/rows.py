"""Row shapes shared by the loads: an envelope plus the payload fields as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.temporal import MS_PER_DAY, epoch_micros

ENVELOPE = ("topic", "partition", "offset", "timestamp")


def envelope_rows(df: DataFrame, key_prefix: str = "key_", value: str = "value",
                  envelope: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """Envelope columns, the key's fields prefixed, then the value's fields in order.

    A null key or a tombstone leaves the fields of that side NULL. Columns
    not named here, such as message headers, are not carried.
    """
    schema = df.schema
    cols: list[Column] = [F.col(c) for c in envelope]
    key_type = schema["key"].dataType if "key" in schema.fieldNames() else None
    if isinstance(key_type, T.StructType):
        cols += [F.col("key").getField(f.name).alias(key_prefix + f.name) for f in key_type.fields]
    elif key_type is not None:
        cols.append(F.col("key"))
    value_type = schema[value].dataType
    if isinstance(value_type, T.StructType):
        cols += [F.col(value).getField(f.name).alias(f.name) for f in value_type.fields]
    else:
        cols.append(F.col(value))
    return df.select(*cols)


def flat_envelope_rows(df: DataFrame, dialect: str = "relaxed", include=None, exclude=None,
                       wrapper: str | None = None, hints=None, key_prefix: str = "key_",
                       envelope: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``envelope_rows`` of the value-flattened records, projected field by field."""
    from rowform.operators.flatten import payload_columns

    key_type = df.schema["key"].dataType if "key" in df.schema.fieldNames() else None
    cols: list[Column] = [F.col(c) for c in envelope]
    if isinstance(key_type, T.StructType):
        cols += [F.col("key").getField(f.name).alias(key_prefix + f.name) for f in key_type.fields]
    elif key_type is not None:
        cols.append(F.col("key"))
    if isinstance(df.schema["value"].dataType, T.StructType):
        cols += payload_columns(df, "value", dialect, include, exclude, wrapper, hints)
    else:
        cols.append(F.col("value"))
    return df.select(*cols)


def utc_date(ts: Column, dtype: T.DataType = T.TimestampType()) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    us = epoch_micros(ts, dtype)
    per_day = MS_PER_DAY * 1000
    return F.date_from_unix_date(F.call_function("div", us - F.pmod(us, F.lit(per_day)), F.lit(per_day)).cast("int"))

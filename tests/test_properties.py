"""Properties over generated schemas: the text parses back to the input values."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import struct
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.decode import from_extended_json
from rowform.functions.encode import json_column

UTC = dt.timezone.utc

LEAVES = {
    "boolean": (T.BooleanType(), st.booleans()),
    "int": (T.IntegerType(), st.integers(-(2**31), 2**31 - 1)),
    "long": (T.LongType(), st.integers(-(2**63), 2**63 - 1)),
    "float": (T.FloatType(), st.floats(width=32, allow_nan=False, allow_infinity=False)),
    "double": (T.DoubleType(), st.floats(allow_nan=False, allow_infinity=False)),
    "string": (T.StringType(), st.text(max_size=30)),
    "binary": (T.BinaryType(), st.binary(max_size=80)),
    "decimal": (T.DecimalType(12, 3), st.decimals(min_value=-10**8, max_value=10**8, places=3,
                                                  allow_nan=False, allow_infinity=False)),
    "date": (T.DateType(), st.dates(dt.date(1900, 1, 1), dt.date(2200, 1, 1))),
    "timestamp": (T.TimestampType(), st.datetimes(dt.datetime(1950, 1, 1), dt.datetime(2100, 1, 1),
                                                  timezones=st.just(UTC))),
}


def leaf():
    return st.sampled_from(sorted(LEAVES)).map(lambda k: (LEAVES[k][0], LEAVES[k][1]))


def nested(children):
    arrays = children.map(lambda c: (T.ArrayType(c[0]), st.lists(st.none() | c[1], max_size=4)))
    maps = children.map(lambda c: (T.MapType(T.StringType(), c[0]),
                                   st.dictionaries(st.text(max_size=8), st.none() | c[1], max_size=3)))
    structs = st.lists(children, min_size=1, max_size=3).map(lambda cs: (
        T.StructType([T.StructField(f"f{i}", c[0]) for i, c in enumerate(cs)]),
        st.tuples(*[st.none() | c[1] for c in cs])))
    return arrays | maps | structs


TYPES = st.recursive(leaf(), nested, max_leaves=4)


def _ms(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def _iso(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def same_plain(value, text_value, dtype) -> bool:
    """Whether a parsed plain JSON value stands for ``value`` of ``dtype``."""
    if value is None:
        return text_value is None
    if isinstance(dtype, T.FloatType):
        return struct.pack("f", text_value) == struct.pack("f", value)
    if isinstance(dtype, T.DoubleType):
        return float(text_value) == value and math.copysign(1, float(text_value)) == math.copysign(1, value)
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(text_value)) == value
    if isinstance(dtype, T.BinaryType):
        return base64.b64decode(text_value) == value
    if isinstance(dtype, T.DateType):
        return text_value == value.isoformat()
    if isinstance(dtype, T.TimestampType):
        parsed = dt.datetime.fromisoformat(text_value.replace("Z", "+00:00"))
        return _ms(parsed) == _ms(value)
    if isinstance(dtype, T.ArrayType):
        return len(value) == len(text_value) and all(
            same_plain(v, t, dtype.elementType) for v, t in zip(value, text_value))
    if isinstance(dtype, T.MapType):
        return set(value) == set(text_value) and all(same_plain(value[k], text_value[k], dtype.valueType) for k in value)
    if isinstance(dtype, T.StructType):
        return list(text_value) == dtype.fieldNames() and all(
            same_plain(v, text_value[f.name], f.dataType) for v, f in zip(value, dtype.fields))
    return text_value == value


def same_relaxed(value, text_value, dtype) -> bool:
    """Whether a parsed relaxed document value stands for ``value`` of ``dtype``."""
    if value is None:
        return text_value is None
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(text_value) == float(value)
    if isinstance(dtype, T.DecimalType):
        return Decimal(text_value["$numberDecimal"]) == value
    if isinstance(dtype, T.BinaryType):
        return base64.b64decode(text_value["$binary"]["base64"]) == value and text_value["$binary"]["subType"] == "00"
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        ts = dt.datetime(value.year, value.month, value.day, tzinfo=UTC) if isinstance(dtype, T.DateType) else value
        d = text_value["$date"]
        ms = int(d["$numberLong"]) if isinstance(d, dict) else _ms(dt.datetime.fromisoformat(d.replace("Z", "+00:00")))
        return ms == _ms(ts)
    if isinstance(dtype, T.ArrayType):
        return len(value) == len(text_value) and all(
            same_relaxed(v, t, dtype.elementType) for v, t in zip(value, text_value))
    if isinstance(dtype, T.MapType):
        return set(value) == set(text_value) and all(
            same_relaxed(value[k], text_value[k], dtype.valueType) for k in value)
    if isinstance(dtype, T.StructType):
        return list(text_value) == dtype.fieldNames() and all(
            same_relaxed(v, text_value[f.name], f.dataType) for v, f in zip(value, dtype.fields))
    return text_value == value


@st.composite
def typed_rows(draw):
    dtype, values = draw(TYPES)
    rows = draw(st.lists(st.none() | values, min_size=1, max_size=8))
    return dtype, rows


def frame(spark, dtype, rows):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", dtype)])
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], schema), schema["v"]


PROPERTY_SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@PROPERTY_SETTINGS
@given(typed_rows())
def test_plain_and_relaxed_text_parse_back_to_the_input(spark, case):
    dtype, rows = case
    df, field = frame(spark, dtype, rows)
    out = df.select("id", json_column(F.col("v"), field, "plain").alias("plain"),
                    json_column(F.col("v"), field, "relaxed").alias("relaxed")).orderBy("id").collect()
    for value, row in zip(rows, out):
        assert same_plain(value, json.loads(row["plain"]), dtype), (dtype, value, row["plain"])
        doc = json.loads(row["relaxed"])
        assert list(doc) == ["v"] and same_relaxed(value, doc["v"], dtype), (dtype, value, row["relaxed"])


def floored(value, dtype):
    """The input as extended text holds it: timestamps floored to the millisecond."""
    if value is None:
        return None
    if isinstance(dtype, T.TimestampType):
        return value.replace(microsecond=value.microsecond - value.microsecond % 1000)
    if isinstance(dtype, T.ArrayType):
        return [floored(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.MapType):
        return {k: floored(v, dtype.valueType) for k, v in value.items()}
    if isinstance(dtype, T.StructType):
        return tuple(floored(v, f.dataType) for v, f in zip(value, dtype.fields))
    return value


@PROPERTY_SETTINGS
@given(typed_rows())
def test_extended_text_decodes_to_the_input(spark, case):
    dtype, rows = case
    if "map<" in dtype.simpleString() and "map<string" not in dtype.simpleString():
        return
    df, field = frame(spark, dtype, rows)
    text = json_column(F.col("v"), field, "extended")
    expected = spark.createDataFrame([(i, floored(r, dtype)) for i, r in enumerate(rows)],
                                     T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", dtype)]))
    back = df.select("id", from_extended_json(text, dtype, "v").alias("back")).join(expected, "id").orderBy("id").collect()
    for row in back:
        assert row["back"] == row["v"], (dtype, row["v"], row["back"])

"""Read extended-mode typed JSON back into Spark's typed columns.

Extended mode tags every value whose type JSON cannot carry, so the original
value can be rebuilt exactly: ``{"$numberLong": "42"}`` is a 64-bit integer,
``{"$numberDouble": "-0.0"}`` a double with its sign, ``{"$numberDecimal":
"4.20"}`` a decimal at its scale. Decoding is a ``from_json`` with a schema
that mirrors the tagged form, followed by casts back to the original types;
both run natively.

Relaxed mode leaves numbers bare, so their width comes from the given type.
With ``relaxed`` set, the same functions read that mode, dates and times apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.hints import Hints, is_time_millis, join_path
from rowform.functions.temporal import ntz_from_micros


def _tag(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType())])


def tagged_type(dtype: T.DataType, hints: Hints, path: str, relaxed: bool = False) -> T.DataType:
    """The JSON shape of a value of ``dtype`` in extended or relaxed mode."""
    if is_time_millis(dtype, hints.get(path)) or isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if relaxed:
            raise TypeError(f"field {path!r}: dates and times can only be read back from extended mode")
        return T.StructType([T.StructField("$date", _tag("$numberLong"))])
    if relaxed and isinstance(dtype, T.IntegralType):
        return dtype
    if relaxed and isinstance(dtype, T.FractionalType) and not isinstance(dtype, T.DecimalType):
        return T.StringType()  # a bare number, or a tagged one if it is not finite
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return _tag("$numberInt")
    if isinstance(dtype, T.LongType):
        return _tag("$numberLong")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _tag("$numberDouble")
    if isinstance(dtype, T.DecimalType):
        return _tag("$numberDecimal")
    if isinstance(dtype, T.BinaryType):
        return T.StructType([T.StructField("$binary", T.StructType([
            T.StructField("base64", T.StringType()), T.StructField("subType", T.StringType())]))])
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, tagged_type(f.dataType, hints, join_path(path, f.name), relaxed))
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(tagged_type(dtype.elementType, hints, path, relaxed))
    if isinstance(dtype, T.MapType):
        if not isinstance(dtype.keyType, T.StringType):
            raise TypeError(f"field {path!r}: only string-keyed maps can be read back")
        return T.MapType(T.StringType(), tagged_type(dtype.valueType, hints, path, relaxed))
    return dtype


def untag(c: Column, dtype: T.DataType, hints: Hints, path: str, relaxed: bool = False) -> Column:
    """Turn a parsed tagged value back into a value of ``dtype``."""
    if relaxed and isinstance(dtype, T.IntegralType):
        return c
    if relaxed and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.regexp_extract(c, r"-?(Infinity|[0-9][0-9.eE+-]*)|NaN", 0).cast("double").cast(dtype)
    if is_time_millis(dtype, hints.get(path)):
        return c.getField("$date").getField("$numberLong").cast("int")
    if isinstance(dtype, T.DateType):
        ms = c.getField("$date").getField("$numberLong").cast("long")
        return F.date_from_unix_date(F.call_function("div", ms - F.pmod(ms, F.lit(86_400_000)), F.lit(86_400_000)).cast("int"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ms = c.getField("$date").getField("$numberLong").cast("long")
        return F.timestamp_millis(ms) if isinstance(dtype, T.TimestampType) else ntz_from_micros(ms * 1000)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.getField("$numberInt").cast(dtype)
    if isinstance(dtype, T.LongType):
        return c.getField("$numberLong").cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.getField("$numberDouble").cast("double").cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return c.getField("$numberDecimal").cast(dtype)
    if isinstance(dtype, T.BinaryType):
        return F.unbase64(c.getField("$binary").getField("base64"))
    if isinstance(dtype, T.StructType):
        members = [untag(c.getField(f.name), f.dataType, hints, join_path(path, f.name), relaxed).alias(f.name)
                   for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        if _same(dtype.elementType, hints, path, relaxed):
            return c
        return F.transform(c, lambda x: untag(x, dtype.elementType, hints, path, relaxed))
    if isinstance(dtype, T.MapType):
        if _same(dtype.valueType, hints, path, relaxed):
            return c
        return F.transform_values(c, lambda _k, v: untag(v, dtype.valueType, hints, path, relaxed))
    return c


def _same(dtype: T.DataType, hints: Hints, path: str, relaxed: bool) -> bool:
    return tagged_type(dtype, hints, path, relaxed) == dtype


def parse_typed(text: Column, dtype: T.DataType, name: str, hints: Hints | None = None,
                path: str | None = None, relaxed: bool = False) -> Column:
    """The tagged value of the one-member typed document ``{"<name>": ...}``."""
    hints = hints or Hints()
    path = name if path is None else path
    shape = T.StructType([T.StructField(name, tagged_type(dtype, hints, path, relaxed))])
    return F.from_json(text, shape, {"mode": "FAILFAST"}).getField(name)


def from_parsed(parsed: Column, dtype: T.DataType, name: str, hints: Hints | None = None,
                path: str | None = None, relaxed: bool = False) -> Column:
    """A parsed tagged value back as a value of ``dtype``."""
    hints = hints or Hints()
    return untag(parsed, dtype, hints, name if path is None else path, relaxed).cast(dtype)


def from_extended_json(text: Column, dtype: T.DataType, name: str, hints: Hints | None = None,
                       path: str | None = None) -> Column:
    """Value of the one-member extended document ``{"<name>": ...}`` in ``text``.

    The result has type ``dtype``. A null text gives NULL. When a projection
    uses the result several times, select ``parse_typed`` first and
    ``from_parsed`` on top of it, so the text is parsed once per row.
    """
    return from_parsed(parse_typed(text, dtype, name, hints, path), dtype, name, hints, path)

"""Plain JSON: compact, untyped text, as a relational column would store it.

Spark's ``to_json`` already writes most values the way the plain dialect
needs them: decimals exactly (Java ``BigDecimal`` text), floats as the
shortest text that reads back, bytes as unbroken padded base64, integer map
keys as digits. Only a few leaves differ, so a value is first *prepared*:

* timestamps become ISO-8601 UTC instants at millisecond precision;
* ``time-millis`` integers become ISO local times;
* map keys that ``to_json`` would print as raw numbers or object ids
  (dates, timestamps, bytes) become their plain text;
* declared defaults replace nulls.

The prepared value then goes through a single ``to_json`` call, which keeps
the work inside one native JSON generator per row. Subtrees that need no
preparation are passed through untouched, so a struct of plain scalars costs
exactly one ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.hints import Hints, is_time_millis, join_path, with_defaults
from rowform.functions.temporal import epoch_micros, epoch_millis, iso_instant, time_of_day

JSON_OPTIONS = {"ignoreNullFields": "false"}

NESTED_TYPES = (T.StructType, T.ArrayType, T.MapType)


def strip_brackets(text: Column) -> Column:
    """The scalar inside a one-element JSON array such as ``["a"]`` or ``[42]``.

    A JSON scalar never starts or ends with a bracket, so trimming bracket
    characters from both ends is exact.
    """
    return F.btrim(text, F.lit("[]"))


def scalar_json(c: Column) -> Column:
    """JSON text of one scalar as ``to_json`` writes it inside an array.

    A null gives ``null``; strings are quoted and escaped; bytes are quoted
    base64; numbers are bare.
    """
    return strip_brackets(F.to_json(F.array(c), JSON_OPTIONS))


def needs_preparing(dtype: T.DataType, hints: Hints, path: str) -> bool:
    """Whether ``to_json`` would write some leaf under ``path`` wrongly."""
    hint = hints.get(path)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return True
    if is_time_millis(dtype, hint):
        return True
    if "default" in hint and not isinstance(dtype, NESTED_TYPES):
        return True
    if isinstance(dtype, T.StructType):
        return any(needs_preparing(f.dataType, hints, join_path(path, f.name)) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return needs_preparing(dtype.elementType, hints, path)
    if isinstance(dtype, T.MapType):
        return _key_needs_text(dtype.keyType) or needs_preparing(dtype.valueType, hints, path)
    return False


def _key_needs_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType))


def check_map_key(dtype: T.DataType, path: str) -> None:
    if isinstance(dtype, NESTED_TYPES):
        raise TypeError(f"field {path!r}: a map key of type {dtype.simpleString()} has no JSON member name")


def plain_key_text(k: Column, dtype: T.DataType) -> Column:
    """The member name of a map key: the key's plain text, unquoted."""
    if isinstance(dtype, T.StringType):
        return k
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_instant(epoch_millis(k, dtype))
    if isinstance(dtype, T.DateType):
        return k.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.btrim(scalar_json(k), F.lit('"'))
    return k.cast("string")


def _text_keyed(m: Column, dtype: T.DataType) -> Column:
    """The map with member names for keys. Instants within one millisecond are told apart by their microseconds."""
    if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.transform_keys(m, lambda k, _v: plain_key_text(k, dtype))
    names = F.transform(F.map_keys(m), lambda k: plain_key_text(k, dtype))
    fine = lambda k: F.concat(F.rtrim(iso_instant(epoch_millis(k, dtype), always_fraction=True), F.lit("Z")),
                              F.format_string("%03dZ", F.pmod(epoch_micros(k, dtype), F.lit(1000))))
    shared = lambda name: F.size(F.filter(names, lambda other: other == name)) > 1
    return F.transform_keys(m, lambda k, _v: F.when(shared(plain_key_text(k, dtype)), fine(k)).otherwise(plain_key_text(k, dtype)))


def prepare(c: Column, dtype: T.DataType, hints: Hints, path: str) -> Column:
    """Rewrite a value so that ``to_json`` writes it as plain JSON."""
    if not needs_preparing(dtype, hints, path):
        return c
    hint = hints.get(path)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_instant(epoch_millis(c, dtype))
    if is_time_millis(dtype, hint):
        return time_of_day(c)
    if isinstance(dtype, T.StructType):
        members = [
            prepare(c.getField(f.name), f.dataType, hints, join_path(path, f.name)).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: prepare(x, dtype.elementType, hints, path))
    if isinstance(dtype, T.MapType):
        check_map_key(dtype.keyType, path)
        m = c
        if _key_needs_text(dtype.keyType):
            m = _text_keyed(m, dtype.keyType)
        if needs_preparing(dtype.valueType, hints, path):
            m = F.transform_values(m, lambda _k, v: prepare(v, dtype.valueType, hints, path))
        return m
    return c


def plain_json(c: Column, dtype: T.DataType, hints: Hints | None = None, path: str = "") -> Column:
    """Plain JSON text of a column of any supported type; never SQL NULL.

    Declared defaults are applied first. A null value gives the text ``null``.
    """
    hints = hints or Hints()
    _check_supported(dtype, path)
    value = prepare(with_defaults(c, dtype, hints, path), dtype, hints, path)
    if isinstance(dtype, NESTED_TYPES):
        return F.coalesce(F.to_json(value, JSON_OPTIONS), F.lit("null"))
    if isinstance(dtype, T.DecimalType) and dtype.scale <= 6:
        # Up to six fraction digits the exact text needs no exponent: a cast gives it.
        return F.coalesce(value.cast("string"), F.lit("null"))
    return scalar_json(value)


def _check_supported(dtype: T.DataType, path: str) -> None:
    if isinstance(dtype, (T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)):
        raise TypeError(f"field {path!r}: an interval of type {dtype.simpleString()} cannot be encoded")
    if isinstance(dtype, T.StructType):
        seen: dict[str, str] = {}
        for f in dtype.fields:
            folded = f.name.lower()
            if folded in seen and seen[folded] != f.name:
                raise TypeError(f"field {path!r}: members {seen[folded]!r} and {f.name!r} differ only by case")
            seen[folded] = f.name
            _check_supported(f.dataType, join_path(path, f.name))
    elif isinstance(dtype, T.ArrayType):
        _check_supported(dtype.elementType, path)
    elif isinstance(dtype, T.MapType):
        check_map_key(dtype.keyType, path)
        _check_supported(dtype.valueType, path)

"""Typed JSON: the type-preserving dialect, in relaxed, extended or shell mode.

The text follows the Extended JSON conventions of document stores: a value
is wrapped in a one-member document, separators are ``": "`` and ``", "``,
and types that plain JSON cannot carry are tagged (``$numberLong``,
``$date``, ``$binary``, ``$numberDecimal``). Spark's ``to_json`` has no
spaced separators and no type tags, so the text is assembled with
``concat`` over the schema: one expression tree per field, built once when
the plan is made. Strings are escaped by ``to_json``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.hints import Hints, is_time_millis, join_path, with_defaults
from rowform.functions.plain import check_map_key, plain_key_text, scalar_json, strip_brackets
from rowform.functions.temporal import epoch_millis, iso_instant

MODES = ("relaxed", "extended", "shell")

# Int32 range: shell mode writes a 64-bit value as NumberLong(N) inside it and
# as NumberLong("N") outside it.
INT32_MIN = -2_147_483_648
INT32_MAX = 2_147_483_647

# Relaxed mode writes a $date as an ISO string from 1970-01-01T00:00:00Z
# through the last millisecond of year 9999, and as $numberLong otherwise.
RELAXED_DATE_MIN_MS = 0
RELAXED_DATE_MAX_MS = 253_402_300_799_999

# Shell mode writes ISODate("...") between these epoch milliseconds and
# new Date(ms) outside them.
SHELL_DATE_MIN_MS = -59_014_396_800_000
SHELL_DATE_MAX_MS = 253_399_536_000_000

# A typed decimal holds at most this many significant digits.
DECIMAL128_DIGITS = 34



def _null_text() -> Column:
    return F.lit("null")


def json_string_literal(text: str) -> str:
    """A Python string as a JSON string literal, non-ASCII kept as is."""
    return json.dumps(text, ensure_ascii=False)


def _lit(text: str) -> Column:
    return F.lit(text)


def _tagged(tag: str, inner: Column) -> Column:
    return F.concat(_lit('{"' + tag + '": "'), inner, _lit('"}'))


def date_text(ms: Column, mode: str) -> Column:
    """Text of an instant given as epoch milliseconds."""
    as_long = _tagged("$numberLong", ms.cast("string"))
    if mode == "extended":
        return F.concat(_lit('{"$date": '), as_long, _lit("}"))
    if mode == "shell":
        return (
            F.when(
                ms.between(SHELL_DATE_MIN_MS, SHELL_DATE_MAX_MS),
                F.concat(_lit('ISODate("'), iso_instant(ms, always_fraction=True), _lit('")')),
            ).otherwise(F.concat(_lit("new Date("), ms.cast("string"), _lit(")")))
        )
    return F.when(
        ms.between(RELAXED_DATE_MIN_MS, RELAXED_DATE_MAX_MS),
        F.concat(_lit('{"$date": "'), iso_instant(ms), _lit('"}')),
    ).otherwise(F.concat(_lit('{"$date": '), as_long, _lit("}")))


def double_text(d: Column, mode: str) -> Column:
    """Text of a double; NaN and infinities are tagged except in shell mode."""
    text = d.cast("string")
    if mode == "extended":
        return _tagged("$numberDouble", text)
    if mode == "shell":
        return text
    non_finite = F.isnan(d) | (d == F.lit(float("inf"))) | (d == F.lit(float("-inf")))
    return F.when(non_finite, _tagged("$numberDouble", text)).otherwise(text)


def decimal_digits(d: Column) -> Column:
    """Digits of the unscaled integer of a decimal, without sign or leading zeros."""
    raw = F.regexp_replace(F.abs(d).cast("string"), r"\.", "")
    stripped = F.regexp_replace(raw, "^0+", "")
    return F.when(stripped == "", _lit("0")).otherwise(stripped)


def decimal_fits(d: Column, dtype: T.DecimalType) -> Column:
    """Whether a typed decimal can hold the value exactly (null counts as fitting).

    The unscaled integer, after trailing zeros are removed, must have at most
    34 digits.
    """
    if dtype.precision <= DECIMAL128_DIGITS:
        return F.lit(True)
    significant = F.regexp_replace(decimal_digits(d), "0+$", "")
    return d.isNull() | (F.length(significant) <= DECIMAL128_DIGITS)


def _bigdecimal_text(negative: Column, digits: Column, scale: Column) -> Column:
    """Java ``BigDecimal`` text of sign, unscaled digits and scale."""
    n = F.length(digits)
    adjusted = n - 1 - scale
    plain_int = digits
    point_inside = F.concat(
        F.call_function("substr", digits, F.lit(1), n - scale), _lit("."),
        F.call_function("substr", digits, n - scale + 1, scale),
    )
    leading = F.concat(_lit("0."), F.call_function("repeat", _lit("0"), scale - n), digits)
    plain = F.when(scale == 0, plain_int).when(n > scale, point_inside).otherwise(leading)
    mantissa = F.when(
        n > 1, F.concat(F.call_function("substr", digits, F.lit(1), F.lit(1)), _lit("."),
                        F.call_function("substr", digits, F.lit(2), n - 1))
    ).otherwise(digits)
    exponent = F.concat(_lit("E"), F.when(adjusted > 0, _lit("+")).otherwise(_lit("")), adjusted.cast("string"))
    body = F.when((scale >= 0) & (adjusted >= -6), plain).otherwise(F.concat(mantissa, exponent))
    return F.concat(F.when(negative, _lit("-")).otherwise(_lit("")), body)


def decimal_text(d: Column, dtype: T.DecimalType, path: str) -> Column:
    """Decimal text as a typed decimal prints it.

    Up to 34 digits this is the plain text at the column's scale. Beyond, the
    value is kept only if trailing zeros can be dropped to reach 34 digits,
    which lowers the scale by as many digits. Any other value stops the job with
    an error that names the field; ``decimal_fits`` finds such rows beforehand.
    """
    if dtype.scale <= 6:
        # With at most six fraction digits the exponent form never applies,
        # so the plain text is the exact text.
        exact = d.cast("string")
    else:
        exact = strip_brackets(F.to_json(F.array(d)))
    if dtype.precision <= DECIMAL128_DIGITS:
        return exact
    digits = decimal_digits(d)
    extra = F.greatest(F.length(digits) - DECIMAL128_DIGITS, F.lit(0))
    kept = F.call_function("substr", digits, F.lit(1), F.length(digits) - extra)
    dropped = F.call_function("substr", digits, F.length(digits) - extra + 1, extra)
    clamped = _bigdecimal_text(d < 0, kept, F.lit(dtype.scale) - extra)
    return (
        F.when(extra == 0, exact)
        .when(F.regexp_replace(dropped, "0", "") == "", clamped)
        .when(d.isNotNull(), F.raise_error(F.concat(
            _lit(f"field '{path}': more than {DECIMAL128_DIGITS} significant digits in "), d.cast("string"))).cast("string"))
    )


def json_string(c: Column) -> Column:
    """A string as a JSON string literal (escaped by ``to_json``), ``null`` for NULL."""
    return scalar_json(c)


def typed_value(c: Column, dtype: T.DataType, mode: str, hints: Hints, path: str) -> Column:
    """Text of one value in the typed dialect, ``null`` for a null value."""
    hint = hints.get(path)
    if isinstance(dtype, T.NullType):
        return _null_text()
    if isinstance(dtype, T.BooleanType):
        text = c.cast("string")
    elif is_time_millis(dtype, hint):
        text = date_text(c.cast("long"), mode)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        text = _tagged("$numberInt", c.cast("string")) if mode == "extended" else c.cast("string")
    elif isinstance(dtype, T.LongType):
        digits = c.cast("string")
        if mode == "extended":
            text = _tagged("$numberLong", digits)
        elif mode == "shell":
            text = F.when(
                c.between(INT32_MIN, INT32_MAX), F.concat(_lit("NumberLong("), digits, _lit(")"))
            ).otherwise(F.concat(_lit('NumberLong("'), digits, _lit('")')))
        else:
            text = digits
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = double_text(c.cast("double"), mode)
    elif isinstance(dtype, T.DecimalType):
        inner = decimal_text(c, dtype, path)
        if mode == "shell":
            text = F.concat(_lit('NumberDecimal("'), inner, _lit('")'))
        else:
            text = _tagged("$numberDecimal", inner)
        return F.when(c.isNull(), _null_text()).otherwise(text)
    elif isinstance(dtype, T.StringType):
        return json_string(c)
    elif isinstance(dtype, T.BinaryType):
        quoted = scalar_json(c)
        if mode == "shell":
            text = F.concat(_lit("new BinData(0, "), quoted, _lit(")"))
        else:
            text = F.concat(_lit('{"$binary": {"base64": '), quoted, _lit(', "subType": "00"}}'))
        return F.when(c.isNull(), _null_text()).otherwise(text)
    elif isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = date_text(epoch_millis(c, dtype), mode)
    elif isinstance(dtype, T.StructType):
        return _struct_text(c, dtype, mode, hints, path)
    elif isinstance(dtype, T.ArrayType):
        return _array_text(c, dtype, mode, hints, path)
    elif isinstance(dtype, T.MapType):
        return _map_text(c, dtype, mode, hints, path)
    else:
        raise TypeError(f"field {path!r}: type {dtype.simpleString()} cannot be encoded")
    return F.coalesce(text, _null_text())


def _struct_text(c: Column, dtype: T.StructType, mode: str, hints: Hints, path: str) -> Column:
    parts: list[Column] = [_lit("{")]
    for i, f in enumerate(dtype.fields):
        prefix = (", " if i else "") + json_string_literal(f.name) + ": "
        parts.append(_lit(prefix))
        parts.append(typed_value(c.getField(f.name), f.dataType, mode, hints, join_path(path, f.name)))
    parts.append(_lit("}"))
    return F.when(c.isNull(), _null_text()).otherwise(F.concat(*parts))


def _joined(items: Column, opening: str, closing: str) -> Column:
    return F.concat(_lit(opening), F.array_join(items, ", "), _lit(closing))


def _bare_elements(element: T.DataType, mode: str, hints: Hints, path: str) -> bool:
    """Whether array elements print as their plain text cast, so no per-element lambda is needed."""
    if is_time_millis(element, hints.get(path)):
        return False
    if isinstance(element, (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType)):
        return mode != "extended" or isinstance(element, T.BooleanType)
    return isinstance(element, T.LongType) and mode == "relaxed"


def _array_text(c: Column, dtype: T.ArrayType, mode: str, hints: Hints, path: str) -> Column:
    if _bare_elements(dtype.elementType, mode, hints, path):
        body = F.concat(_lit("["), F.array_join(c.cast("array<string>"), ", ", "null"), _lit("]"))
        return F.when(c.isNull(), _null_text()).otherwise(body)
    items = F.transform(c, lambda x: typed_value(x, dtype.elementType, mode, hints, path))
    return F.when(c.isNull(), _null_text()).otherwise(_joined(items, "[", "]"))


def _map_text(c: Column, dtype: T.MapType, mode: str, hints: Hints, path: str) -> Column:
    check_map_key(dtype.keyType, path)

    def member(e: Column) -> Column:
        name = json_string(plain_key_text(e.getField("key"), dtype.keyType).cast("string"))
        return F.concat(name, _lit(": "), typed_value(e.getField("value"), dtype.valueType, mode, hints, path))

    items = F.transform(F.map_entries(c), member)
    return F.when(c.isNull(), _null_text()).otherwise(_joined(items, "{", "}"))


def typed_json(
    c: Column,
    dtype: T.DataType,
    name: str,
    mode: str = "relaxed",
    wrapper: str | None = None,
    hints: Hints | None = None,
    path: str = "",
) -> Column:
    """Typed JSON document ``{"<wrapper or name>": <value>}`` of a column.

    Declared defaults are applied first. A null value gives ``{"f": null}``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown typed mode {mode!r}; expected one of {MODES}")
    hints = hints or Hints()
    key = wrapper if wrapper else name
    value = with_defaults(c, dtype, hints, path)
    body = typed_value(value, dtype, mode, hints, path)
    return F.concat(_lit("{" + json_string_literal(key) + ": "), body, _lit("}"))

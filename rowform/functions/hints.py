"""Field hints: logical types and declared defaults that a Spark type cannot hold.

A registered payload schema can say that an ``INT`` field is a time of day
(``time-millis``) or that a field has a default value. Spark has no type for
either, so the library keeps them as field metadata:

* ``logicalType``: the logical type name, e.g. ``"time-millis"``;
* ``default``: the declared default as JSON text, e.g. ``"\\"EUR\\""``.

Hints are looked up by dotted field path relative to the payload, such as
``lines.qty``; a hint on an array or map field applies to its elements or
values. They can sit on the nested ``StructField`` itself or, for a whole
payload, in the payload column's metadata under ``FIELD_HINTS_KEY`` as a
mapping from path to hint.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.temporal import ntz_from_micros

FIELD_HINTS_KEY = "rowform.fieldHints"
LOGICAL_TYPE = "logicalType"
DEFAULT = "default"
TIME_MILLIS = "time-millis"
MICROS = ("timestamp-micros", "local-timestamp-micros")


class Hints:
    """Hints for the fields below one payload, keyed by dotted path."""

    def __init__(self, by_path: Mapping[str, Mapping[str, Any]] | None = None):
        self._by_path = {k: dict(v) for k, v in (by_path or {}).items()}

    @classmethod
    def of_field(cls, field: T.StructField) -> "Hints":
        """Hints of a payload field: its stored mapping plus nested field metadata.

        For a struct payload the paths are relative to the struct; the
        field's own metadata is not a hint of its members.
        """
        stored = field.metadata.get(FIELD_HINTS_KEY) if field.metadata else None
        found: dict[str, dict[str, Any]] = {}
        _collect(field.dataType, "", found)
        for path, hint in (stored or {}).items():
            found.setdefault(path, {}).update(hint)
        return cls(found)

    @classmethod
    def of_schema(cls, schema: T.StructType, stored: Mapping[str, Mapping[str, Any]] | None = None) -> "Hints":
        """Hints of a whole-row payload: top-level and nested field metadata."""
        found: dict[str, dict[str, Any]] = {}
        _collect(schema, "", found)
        for path, hint in (stored or {}).items():
            found.setdefault(path, {}).update(hint)
        return cls(found)

    def get(self, path: str) -> dict[str, Any]:
        return dict(self._by_path.get(path, {}))

    def under(self, prefix: str) -> "Hints":
        """The same hints with every path moved below ``prefix``."""
        return Hints({join_path(prefix, k): v for k, v in self._by_path.items()})

    def merged(self, other: "Hints") -> "Hints":
        combined = {k: dict(v) for k, v in self._by_path.items()}
        for k, v in other._by_path.items():
            combined.setdefault(k, {}).update(v)
        return Hints(combined)

    def has_defaults_below(self, path: str) -> bool:
        """Whether a member below ``path`` (not ``path`` itself) has a default."""
        return any(DEFAULT in v and k.startswith(path + "." if path else "") for k, v in self._by_path.items())

    def without(self, names: Collection[str]) -> "Hints":
        """The hints of all fields but the top-level ones in ``names`` and their members."""
        return Hints({k: v for k, v in self._by_path.items() if k.split(".")[0] not in names})

    def tags(self) -> "Hints":
        """Only the logical types, without defaults."""
        return Hints({k: {LOGICAL_TYPE: v[LOGICAL_TYPE]} for k, v in self._by_path.items() if LOGICAL_TYPE in v})

    def as_metadata(self) -> dict[str, Any]:
        return {FIELD_HINTS_KEY: self._by_path}

    def __bool__(self) -> bool:
        return bool(self._by_path)


def join_path(path: str, name: str) -> str:
    """Dotted path of member ``name`` under ``path`` (empty at the top)."""
    return f"{path}.{name}" if path else name


def _collect(dtype: T.DataType, prefix: str, out: dict[str, dict[str, Any]]) -> None:
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            if f.metadata:
                picked = {k: f.metadata[k] for k in (LOGICAL_TYPE, DEFAULT) if k in f.metadata}
                if picked:
                    out.setdefault(path, {}).update(picked)
            _collect(f.dataType, path, out)
    elif isinstance(dtype, T.ArrayType):
        _collect(dtype.elementType, prefix, out)
    elif isinstance(dtype, T.MapType):
        _collect(dtype.valueType, prefix, out)


def is_time_millis(dtype: T.DataType, hint: Mapping[str, Any]) -> bool:
    return isinstance(dtype, T.IntegerType) and hint.get(LOGICAL_TYPE) == TIME_MILLIS


def _literal(value: Any, dtype: T.DataType, hints: Hints, path: str) -> Column:
    """A default as schemas declare it in JSON, as a value of ``dtype``.

    Dates count days and timestamps milli- or microseconds from 1970. Each character of
    a default for bytes is one byte; a decimal's bytes are its unscaled integer.
    """
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        members = [_literal(value.get(f.name), f.dataType, hints, join_path(path, f.name)).alias(f.name) for f in dtype.fields]
        return F.struct(*members)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType, hints, path) for v in value]).cast(dtype)
    if isinstance(dtype, T.MapType):
        entries = [c for k, v in value.items() for c in (F.lit(k).cast(dtype.keyType), _literal(v, dtype.valueType, hints, path))]
        return F.create_map(*entries).cast(dtype)
    if isinstance(dtype, T.BinaryType):
        return F.lit(value.encode("latin-1"))
    if isinstance(dtype, T.DecimalType) and isinstance(value, str):
        unscaled = int.from_bytes(value.encode("latin-1"), "big", signed=True)
        return F.lit(Decimal(f"{unscaled}E-{dtype.scale}")).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, int):
        return F.date_from_unix_date(F.lit(value))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) and isinstance(value, int):
        micros = F.lit(value if hints.get(path).get(LOGICAL_TYPE) in MICROS else value * 1000).cast("long")
        return F.timestamp_micros(micros) if isinstance(dtype, T.TimestampType) else ntz_from_micros(micros)
    return F.lit(value).cast(dtype)


def default_literal(dtype: T.DataType, hints: Hints, path: str) -> Column | None:
    """The declared default of the field at ``path`` as a typed literal, or None."""
    text = hints.get(path).get(DEFAULT)
    value = json.loads(text) if isinstance(text, str) else text
    return None if value is None else _literal(value, dtype, hints, path)


def with_defaults(c: Column, dtype: T.DataType, hints: Hints, path: str) -> Column:
    """Replace nulls by declared defaults at ``path`` and below it.

    A null struct, array or map with no default of its own stays null; so do
    null elements and null map values. Unchanged subtrees are returned as they are.
    """
    value = _with_member_defaults(c, dtype, hints, path)
    literal = default_literal(dtype, hints, path)
    return value if literal is None else F.coalesce(value, literal)


def _with_member_defaults(c: Column, dtype: T.DataType, hints: Hints, path: str) -> Column:
    if not hints.has_defaults_below(path):
        return c
    if isinstance(dtype, T.StructType):
        members = [with_defaults(c.getField(f.name), f.dataType, hints, join_path(path, f.name)).alias(f.name) for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _with_member_defaults(x, dtype.elementType, hints, path))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: _with_member_defaults(v, dtype.valueType, hints, path))
    return c

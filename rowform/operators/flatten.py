"""Record to row: replace nested payload fields by JSON text.

A payload is either a whole DataFrame row or one struct column of it, such as
the ``key`` or ``value`` of a message envelope. The chosen fields are the
nested ones (struct, array, map) plus ``include`` minus ``exclude``; names
match exactly, case included, and only at the top level of the payload.
Chosen fields become non-null strings in the chosen dialect; every other
field keeps its value, type and position.

The transform is one projection derived from the schema when the plan is
built: no shuffle, no state, no Python at run time. It works unchanged on
batch and streaming DataFrames. A null payload (a tombstone) stays null, and a
payload column that is not a struct (text, bytes or a variant: a schemaless
payload) passes through untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.encode import DEFAULT_DIALECT, check_dialect, json_column
from rowform.functions.hints import Hints, with_defaults

NESTED_TYPES = (T.StructType, T.ArrayType, T.MapType)
SCHEMALESS_TYPES = (T.StringType, T.BinaryType, T.VariantType)
OUTPUT_SCHEMA_METADATA = {"schema.name": "outputSchema", "schema.version": 1}

Names = str | Iterable[str] | None


def split_names(names: Names) -> list[str]:
    """Field names from a comma list or an iterable.

    A comma list is split as it is written: items are not trimmed, so
    ``"a, b"`` names ``a`` and ``" b"``. Empty items are dropped and later
    repeats are ignored.
    """
    if names is None:
        return []
    items = names.split(",") if isinstance(names, str) else list(names)
    seen: list[str] = []
    for item in items:
        if item and item not in seen:
            seen.append(item)
    return seen


def chosen_fields(schema: T.StructType, include: Names = None, exclude: Names = None) -> list[str]:
    """Names of the fields to encode, in schema order: (nested ∪ include) − exclude."""
    inc = set(split_names(include))
    exc = set(split_names(exclude))
    return [
        f.name
        for f in schema.fields
        if (isinstance(f.dataType, NESTED_TYPES) or f.name in inc) and f.name not in exc
    ]


def output_schema(schema: T.StructType, include: Names = None, exclude: Names = None) -> T.StructType:
    """The payload schema after the transform: chosen fields become required strings."""
    chosen = set(chosen_fields(schema, include, exclude))
    return T.StructType(
        [
            T.StructField(f.name, T.StringType(), False) if f.name in chosen else f
            for f in schema.fields
        ]
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def encode_fields(
    payload: Column | None,
    schema: T.StructType,
    hints: Hints,
    dialect: str,
    include: Names,
    exclude: Names,
    wrapper: str | None,
) -> dict[str, Column]:
    """Replacement column per field that changes: encoded text or a default."""
    chosen = set(chosen_fields(schema, include, exclude))
    out: dict[str, Column] = {}
    for f in schema.fields:
        c = F.col(_quoted(f.name)) if payload is None else payload.getField(f.name)
        if f.name in chosen:
            out[f.name] = json_column(c, f, dialect, wrapper, hints, f.name)
        else:
            with_default = with_defaults(c, f.dataType, hints, f.name)
            if with_default is not c:
                out[f.name] = with_default
    return out


def flatten(
    df: DataFrame,
    dialect: str = DEFAULT_DIALECT,
    include: Names = None,
    exclude: Names = None,
    wrapper: str | None = None,
    hints: Hints | None = None,
) -> DataFrame:
    """Flatten a whole table: the row is the payload.

    One row in, one row out, columns in the same order. Nothing is exploded.
    """
    check_dialect(dialect)
    hints = hints or Hints.of_schema(df.schema)
    changed = encode_fields(None, df.schema, hints, dialect, include, exclude, wrapper)
    return df.select(
        *[changed[f.name].alias(f.name) if f.name in changed else F.col(_quoted(f.name)) for f in df.schema.fields]
    )


def flatten_column(
    df: DataFrame,
    column: str,
    dialect: str = DEFAULT_DIALECT,
    include: Names = None,
    exclude: Names = None,
    wrapper: str | None = None,
    hints: Hints | None = None,
) -> DataFrame:
    """Flatten the struct payload held in ``column``; other columns are unchanged."""
    check_dialect(dialect)
    field = df.schema[column]
    if isinstance(field.dataType, SCHEMALESS_TYPES):
        return df
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(
            f"payload {column!r} must be a struct, or text, bytes or a variant without a schema; "
            f"got {field.dataType.simpleString()}"
        )
    hints = hints or Hints.of_field(field)
    payload = F.col(_quoted(column))
    changed = encode_fields(payload, field.dataType, hints, dialect, include, exclude, wrapper)
    rebuilt = payload
    for name, value in changed.items():
        rebuilt = rebuilt.withField(_quoted(name), value)
    # Fields that were not encoded keep their hints for later steps; defaults are applied by now.
    later = hints.without(chosen_fields(field.dataType, include, exclude)).tags()
    metadata = OUTPUT_SCHEMA_METADATA | (later.as_metadata() if later else {})
    return df.select(
        *[
            rebuilt.alias(column, metadata=metadata) if f.name == column else F.col(_quoted(f.name))
            for f in df.schema.fields
        ]
    )


def payload_columns(
    df: DataFrame,
    column: str,
    dialect: str = DEFAULT_DIALECT,
    include: Names = None,
    exclude: Names = None,
    wrapper: str | None = None,
    hints: Hints | None = None,
    names: Iterable[str] | None = None,
    prefix: str = "",
) -> list[Column]:
    """The payload's fields as top-level columns, flattened as ``flatten_column`` would.

    Selecting these columns gives the same values as flattening the payload
    and then selecting its fields, but each column reads only the leaves it
    needs, so nested column pruning reaches the scan even when several
    fields are selected. All columns are NULL for a null payload. ``names``
    picks fields, in that order; by default all, in schema order.
    """
    check_dialect(dialect)
    field = df.schema[column]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"payload {column!r} must be a struct; got {field.dataType.simpleString()}")
    hints = hints or Hints.of_field(field)
    payload = F.col(_quoted(column))
    changed = encode_fields(payload, field.dataType, hints, dialect, include, exclude, wrapper)
    picked = list(names) if names is not None else field.dataType.fieldNames()
    out = []
    for name in picked:
        value = changed.get(name)
        c = payload.getField(name) if value is None else F.when(payload.isNotNull(), value)
        out.append(c.alias(prefix + name))
    return out


def flatten_value(df: DataFrame, dialect: str = DEFAULT_DIALECT, include: Names = None,
                  exclude: Names = None, wrapper: str | None = None, column: str = "value",
                  hints: Hints | None = None) -> DataFrame:
    """Flatten the value payload of an envelope; key and coordinates are unchanged."""
    return flatten_column(df, column, dialect, include, exclude, wrapper, hints)


def flatten_key(df: DataFrame, dialect: str = DEFAULT_DIALECT, include: Names = None,
                exclude: Names = None, wrapper: str | None = None, column: str = "key",
                hints: Hints | None = None) -> DataFrame:
    """Flatten the key payload of an envelope; value and coordinates are unchanged."""
    return flatten_column(df, column, dialect, include, exclude, wrapper, hints)

"""One entry point for every JSON dialect of a field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T

from rowform.functions.hints import Hints
from rowform.functions.plain import plain_json
from rowform.functions.typed import MODES, typed_json

DIALECTS = ("plain",) + MODES
DEFAULT_DIALECT = "relaxed"


def check_dialect(dialect: str) -> str:
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")
    return dialect


def json_column(
    c: Column,
    field: T.StructField,
    dialect: str = DEFAULT_DIALECT,
    wrapper: str | None = None,
    hints: Hints | None = None,
    path: str | None = None,
) -> Column:
    """JSON text of column ``c`` described by ``field`` (name, type, metadata).

    ``plain`` writes compact untyped JSON; ``relaxed``, ``extended`` and
    ``shell`` write a one-member typed document named ``wrapper`` or, when it
    is empty, the field's own name. A null value is encoded too, never
    returned as SQL NULL; the caller decides what a null *payload* gives.
    """
    check_dialect(dialect)
    if hints is None:
        hints = Hints.of_schema(T.StructType([field]))
    path = field.name if path is None else path
    if dialect == "plain":
        return plain_json(c, field.dataType, hints, path)
    return typed_json(c, field.dataType, field.name, dialect, wrapper, hints, path)

"""Payloads without a declared schema: what JSON they hold, and whether they fit a schema.

Spark's own JSON functions convert values that nearly fit and skip what is broken, so
texts are read here by a strict parser, in Arrow batches.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Distinct paths that a task counts before it hands them on.
MOST_PATHS = 100_000


class Fraction(str):
    """A number written with a fraction or an exponent."""


def _refused(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _whole(digits: str) -> int:
    return int(digits) if len(digits) < 40 else 1 << 130  # far beyond any column type


def parse_json(text: str) -> Any:
    """The value of a text that is one JSON value as a whole; ``ValueError`` for any other, and for nesting too deep to read."""
    try:
        return json.loads(text, parse_int=_whole, parse_float=Fraction, parse_constant=_refused)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def json_type(value: Any) -> str:
    if value is None:
        return "null"
    for kind, name in ((bool, "boolean"), (int, "integer"), (Fraction, "decimal"), (str, "string"), (dict, "object")):
        if isinstance(value, kind):
            return name
    return "array"


def paths(text: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value in a payload; ``invalid`` at the top if it is not JSON."""
    try:
        waiting = [("$", parse_json(text))]
    except ValueError:
        return {("$", "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, json_type(value)))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(path + "[*]", element) for element in value]
    return found


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of payloads by topic, path and JSON type, for ``mapInArrow`` over ``topic`` and ``value``."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows) if rows else [()] * 4
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["topic", "path", "json_type", "payloads"])

    for batch in batches:
        for topic, value in zip(batch.column("topic").to_pylist(), batch.column("value").to_pylist()):
            counts.update((topic, path.encode(errors="replace").decode(), kind) for path, kind in paths(value))
            if len(counts) > MOST_PATHS:
                yield counted()
                counts.clear()
    yield counted()


_TYPES = {"string": (str, pa.string()), "bigint": (int, pa.int64()), "boolean": (bool, pa.bool_())}


def fitted(text: str | None, fields: Mapping[str, str]) -> dict[str, Any]:
    """The declared members of a payload, or in ``problem`` why it does not fit. A NULL payload fits and has none."""
    try:
        value = parse_json(text) if text is not None else {}
    except ValueError:
        return {"problem": "not JSON"}
    if not isinstance(value, dict):
        return {"problem": f"{json_type(value)} instead of an object"}
    for name, kind in fields.items():
        member = value.get(name)
        right = type(member) is _TYPES[kind][0] and (kind != "bigint" or -(1 << 63) <= member < 1 << 63)
        if member is not None and not right:
            return {"problem": f"{name} is no {kind}"}
    # Half of a surrogate pair is valid JSON, but no text.
    return {name: v.encode(errors="replace").decode() if isinstance(v := value.get(name), str) else v for name in fields}


def fit_payload(payload: Column, fields: Mapping[str, str]) -> Column:
    """``fitted`` as a column: a struct of the declared fields (``string``, ``bigint`` or ``boolean``) and ``problem``."""
    kind = pa.struct([*((name, _TYPES[t][1]) for name, t in fields.items()), ("problem", pa.string())])
    schema = T.StructType.fromDDL(", ".join(f"{name} {t}" for name, t in fields.items()) + ", problem string")
    return F.arrow_udf(lambda texts: pa.array([fitted(t, fields) for t in texts.to_pylist()], kind), schema)(payload)

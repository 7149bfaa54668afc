"""Nested records to flat rows on Spark: JSON text for struct, array and map fields."""

from rowform.functions.decode import from_extended_json
from rowform.functions.encode import DIALECTS, json_column
from rowform.functions.hints import Hints
from rowform.operators.flatten import chosen_fields, flatten, flatten_column, flatten_key, flatten_value, output_schema

__all__ = [
    "DIALECTS",
    "Hints",
    "chosen_fields",
    "flatten",
    "flatten_column",
    "flatten_key",
    "flatten_value",
    "from_extended_json",
    "json_column",
    "output_schema",
]

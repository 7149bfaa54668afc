"""Jobs that encode payload fields of the topic tables in one dialect each.

Each job reads one record table, applies the record-to-row transform to the
value side with the settings its docstring names, and returns the record
coordinates with the encoded fields. Tombstones (null values) give NULL
texts. All of them are a single projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.functions.decode import from_parsed, parse_typed
from rowform.operators.flatten import flatten, flatten_key, flatten_value, payload_columns
from rowform.operators.rows import flat_envelope_rows
from rowform.plans.common import (
    device_readings, field_text, order_records, profile_changes, subject_hints, value_fields,
)
from rowform.sources.records import COORDINATES, read_table

ORDERS_NESTED = ["lines", "shipping", "attributes", "tags"]


# Plain dialect -------------------------------------------------------------

def plain_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order scalars (integers, floats, booleans, strings) as bare plain JSON."""
    fields = ["order_id", "priority", "line_count", "weight_kg", "discount_rate", "is_gift", "status", "note"]
    return value_fields(order_records(spark, data_dir), fields, "plain", include=",".join(fields))


def plain_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order signatures as quoted, unbroken, padded base64."""
    return value_fields(order_records(spark, data_dir), ["signature"], "plain", include="signature")


def plain_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping addresses as plain JSON objects with every member, nulls included."""
    return value_fields(order_records(spark, data_dir), ["shipping"], "plain")


def plain_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and tags as plain JSON arrays, null elements kept in place."""
    return value_fields(order_records(spark, data_dir), ["lines", "tags"], "plain")


def plain_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry channel counts (integer keys) and calibration (map of maps) as plain objects."""
    return value_fields(device_readings(spark, data_dir), ["channel_counts", "calibration"], "plain")


def plain_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile birth dates as quoted ISO dates."""
    return value_fields(profile_changes(spark, data_dir), ["birth_date"], "plain", include="birth_date")


def plain_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry local times (time-millis in the registry) as quoted ISO local times."""
    hints = subject_hints(spark, data_dir, "iot.telemetry-value")
    return value_fields(device_readings(spark, data_dir), ["local_time_ms"], "plain",
                        include="local_time_ms", hints=hints)


def plain_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry reading times as quoted UTC instants at millisecond precision."""
    return value_fields(device_readings(spark, data_dir), ["reading_time"], "plain", include="reading_time")


def plain_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile balances, DECIMAL(38,10), as exact unquoted numbers."""
    return value_fields(profile_changes(spark, data_dir), ["credit_balance"], "plain", include="credit_balance")


def plain_nonfinite_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry floats with NaN and infinities, scalar and inside maps and arrays, as plain JSON.

    Plain JSON has no literal for them, so they are written as the quoted
    strings ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
    """
    fields = ["temperature_c", "humidity_pct", "metrics", "samples"]
    return value_fields(device_readings(spark, data_dir), fields, "plain", include="temperature_c,humidity_pct")


# Whole rows, field choice and nulls -----------------------------------------

def flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level nested column of the orders table as plain JSON text."""
    hints = subject_hints(spark, data_dir, "shop.orders-value").under("value")
    return flatten(order_records(spark, data_dir), "plain", hints=hints)


def include_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested order fields plus four included scalars as typed relaxed documents."""
    fields = ["priority", "is_gift", "total", "placed_at", *ORDERS_NESTED]
    return value_fields(order_records(spark, data_dir), fields, "relaxed", include="priority,is_gift,total,placed_at")


def exclude_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded nested fields keep their types; exclusion wins over inclusion."""
    fields = ["priority", "lines", "shipping", "attributes", "tags"]
    return value_fields(order_records(spark, data_dir), fields, "plain",
                        include="tags,priority", exclude="lines,attributes,tags")


def scalar_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry values with nested fields as relaxed text and every other field untouched."""
    df = device_readings(spark, data_dir)
    return df.select(*COORDINATES, *payload_columns(df, "value", "relaxed", exclude="channel_counts,daily_uptime"))


def tombstone_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records with deletions kept as null values, distinct from values of nulls."""
    df = profile_changes(spark, data_dir)
    return df.select(
        *COORDINATES,
        F.col("key.user_id").alias("key_user_id"),
        F.col("value").isNull().alias("tombstone"),
        *payload_columns(df, "value", "plain", names=["email", "preferences", "addresses", "phone_numbers"]),
    )


def null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null shipping and tags fields, and nulls inside them, in plain and typed relaxed text."""
    df = order_records(spark, data_dir)
    return df.select(
        *COORDINATES,
        field_text(df, "shipping", "plain").alias("shipping_plain"),
        field_text(df, "shipping", "relaxed").alias("shipping_relaxed"),
        field_text(df, "tags", "plain").alias("tags_plain"),
        field_text(df, "tags", "relaxed").alias("tags_relaxed"),
    )


def schema_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered defaults fill null fields, copied or encoded, at any depth."""
    hints = subject_hints(spark, data_dir, "shop.orders-value", defaults=True)
    return value_fields(order_records(spark, data_dir), ["status", "currency", "is_gift", "lines", "shipping"],
                        "plain", hints=hints)


def second_pass_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same relaxed step, including ``priority``, applied twice in a chain."""
    once = flatten_value(order_records(spark, data_dir), "relaxed", include="priority")
    return once.select(*COORDINATES, *payload_columns(once, "value", "relaxed", include="priority",
                                                      names=["priority", "lines"]))


# Typed dialect --------------------------------------------------------------

def typed_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested order fields as relaxed one-member documents (the default dialect)."""
    return value_fields(order_records(spark, data_dir), ORDERS_NESTED, "relaxed")


def typed_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fields in extended mode, every number tagged with its type."""
    fields = ["priority", "order_id", "discount_rate", "placed_at", "lines"]
    return value_fields(order_records(spark, data_dir), fields, "extended",
                        include="priority,order_id,discount_rate,placed_at")


def typed_shell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry fields in shell mode, with NumberLong, ISODate and BinData constructors."""
    fields = ["seq", "temperature_c", "reading_time", "firmware_blob", "location"]
    return value_fields(device_readings(spark, data_dir), fields, "shell",
                        include="seq,temperature_c,reading_time,firmware_blob", exclude="channel_counts,daily_uptime")


def typed_wrapper_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested order fields wrapped under the one member name ``value``."""
    return value_fields(order_records(spark, data_dir), ORDERS_NESTED, "relaxed", wrapper="value")


def typed_logical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates, times of day, timestamps, decimals and bytes kept typed in relaxed mode."""
    hints = subject_hints(spark, data_dir, "shop.orders-value")
    fields = ["ship_date", "pickup_time_ms", "placed_at", "total", "signature"]
    return value_fields(order_records(spark, data_dir), fields, "relaxed", include=",".join(fields), hints=hints)


def typed_int64_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry sequence counters around the 32-bit limit in the three typed modes."""
    df = device_readings(spark, data_dir)
    return df.select(
        *COORDINATES,
        *[field_text(df, "seq", mode).alias(f"seq_{mode}") for mode in ("relaxed", "extended", "shell")],
    )


def typed_out_of_range_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times in relaxed mode; before 1970 they fall back to a millisecond count."""
    return value_fields(device_readings(spark, data_dir), ["reading_time"], "relaxed", include="reading_time")


def typed_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware blobs in the three typed modes."""
    df = device_readings(spark, data_dir)
    return df.select(
        *COORDINATES,
        *[field_text(df, "firmware_blob", mode).alias(f"blob_{mode}") for mode in ("relaxed", "extended", "shell")],
    )


def typed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile preferences, a string-keyed map of structs, in extended mode."""
    return value_fields(profile_changes(spark, data_dir), ["preferences"], "extended")


def extended_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode nested order fields in extended mode and read them back to their types."""
    df = order_records(spark, data_dir)
    value_type = df.schema["value"].dataType
    encoded = df.select(*COORDINATES, *payload_columns(df, "value", "extended", names=ORDERS_NESTED))
    parsed = encoded.select(
        *COORDINATES, *[parse_typed(F.col(f), value_type[f].dataType, f).alias(f) for f in ORDERS_NESTED])
    return parsed.select(
        *COORDINATES, *[from_parsed(F.col(f), value_type[f].dataType, f).alias(f) for f in ORDERS_NESTED])


# Reference SQL (DuckDB, tables registered as views under their names). The
# millisecond and clock arithmetic is spelled out here independently of the
# Spark expressions it checks.

_MS = "((epoch_us({ts}) - (((epoch_us({ts}) % 1000) + 1000) % 1000)) // 1000)"
_ISO = (
    "strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S')"
    " || CASE WHEN ((({ms}) % 1000) + 1000) % 1000 <> 0"
    " THEN '.' || lpad(((((({ms}) % 1000) + 1000) % 1000))::VARCHAR, 3, '0') ELSE '' END || 'Z'"
)


def _iso_sql(ts: str) -> str:
    return _ISO.format(ms=_MS.format(ts=ts))


SEQ_IN_TYPED_MODES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.seq IS NULL THEN '{"seq": null}'
            ELSE '{"seq": ' || value.seq::VARCHAR || '}' END AS seq_relaxed,
       CASE WHEN value IS NULL THEN NULL WHEN value.seq IS NULL THEN '{"seq": null}'
            ELSE '{"seq": {"$numberLong": "' || value.seq::VARCHAR || '"}}' END AS seq_extended,
       CASE WHEN value IS NULL THEN NULL WHEN value.seq IS NULL THEN '{"seq": null}'
            WHEN value.seq BETWEEN -2147483648 AND 2147483647 THEN '{"seq": NumberLong(' || value.seq::VARCHAR || ')}'
            ELSE '{"seq": NumberLong("' || value.seq::VARCHAR || '")}' END AS seq_shell
FROM device_readings
"""

BLOB_IN_TYPED_MODES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.firmware_blob IS NULL THEN '{"firmware_blob": null}'
            ELSE '{"firmware_blob": {"$binary": {"base64": "' || base64(value.firmware_blob) || '", "subType": "00"}}}'
       END AS blob_relaxed,
       CASE WHEN value IS NULL THEN NULL WHEN value.firmware_blob IS NULL THEN '{"firmware_blob": null}'
            ELSE '{"firmware_blob": {"$binary": {"base64": "' || base64(value.firmware_blob) || '", "subType": "00"}}}'
       END AS blob_extended,
       CASE WHEN value IS NULL THEN NULL WHEN value.firmware_blob IS NULL THEN '{"firmware_blob": null}'
            ELSE '{"firmware_blob": new BinData(0, "' || base64(value.firmware_blob) || '")}' END AS blob_shell
FROM device_readings
"""

SIGNATURE_AS_PLAIN_BASE64_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.signature IS NULL THEN 'null'
            ELSE '"' || base64(value.signature) || '"' END AS signature
FROM order_records
"""

BIRTH_DATE_AS_PLAIN_TEXT_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.birth_date IS NULL THEN 'null'
            ELSE '"' || strftime(value.birth_date, '%Y-%m-%d') || '"' END AS birth_date
FROM profile_changes
"""

LOCAL_TIME_AS_PLAIN_TEXT_SQL = """
WITH t AS (
    SELECT topic, "partition", "offset", value IS NULL AS tomb,
           ((value.local_time_ms::BIGINT % 86400000) + 86400000) % 86400000 AS m
    FROM device_readings
)
SELECT topic, "partition", "offset",
       CASE WHEN tomb THEN NULL WHEN m IS NULL THEN 'null'
            ELSE '"' || lpad((m // 3600000)::VARCHAR, 2, '0') || ':' || lpad(((m // 60000) % 60)::VARCHAR, 2, '0')
                 || CASE WHEN m % 60000 <> 0 THEN ':' || lpad(((m // 1000) % 60)::VARCHAR, 2, '0') ELSE '' END
                 || CASE WHEN m % 1000 <> 0 THEN '.' || lpad((m % 1000)::VARCHAR, 3, '0') ELSE '' END || '"'
       END AS local_time_ms
FROM t
"""

READING_TIME_AS_PLAIN_TEXT_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.reading_time IS NULL THEN 'null'
            ELSE '"' || {_iso_sql("value.reading_time")} || '"' END AS reading_time
FROM device_readings
"""

READING_TIME_AS_RELAXED_DATE_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.reading_time IS NULL THEN '{{"reading_time": null}}'
            WHEN {_MS.format(ts="value.reading_time")} BETWEEN 0 AND 253402300799999
            THEN '{{"reading_time": {{"$date": "' || {_iso_sql("value.reading_time")} || '"}}}}'
            ELSE '{{"reading_time": {{"$date": {{"$numberLong": "' || {_MS.format(ts="value.reading_time")}::VARCHAR || '"}}}}}}'
       END AS reading_time
FROM device_readings
"""

SHIPPING_AS_PLAIN_JSON_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.shipping)::VARCHAR, 'null') END AS shipping
FROM order_records
"""

TELEMETRY_MAPS_AS_PLAIN_JSON_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.channel_counts)::VARCHAR, 'null') END
           AS channel_counts,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.calibration)::VARCHAR, 'null') END
           AS calibration
FROM device_readings
"""

PROFILE_TOMBSTONES_AND_PLAIN_FIELDS_SQL = """
SELECT topic, "partition", "offset", key.user_id AS key_user_id, value IS NULL AS tombstone, value.email AS email,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.preferences)::VARCHAR, 'null') END
           AS preferences,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.addresses)::VARCHAR, 'null') END AS addresses,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(to_json(value.phone_numbers)::VARCHAR, 'null') END
           AS phone_numbers
FROM profile_changes
"""


# Whole envelopes ---------------------------------------------------------------

def telemetry_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry records with the value side flattened in the default dialect; key fields copied."""
    return flat_envelope_rows(device_readings(spark, data_dir))


def profile_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records with the key side flattened (``user_id`` included) and the value untouched.

    Only the envelope and the key text are returned; a step on the key
    leaves the value as it was, which ``key_and_value_chain`` shows for a
    chain of both sides.
    """
    keyed = flatten_key(profile_changes(spark, data_dir), "relaxed", include="user_id")
    return keyed.select("topic", "partition", "offset", "timestamp", F.col("key.user_id").alias("key_user_id"),
                        F.col("value").isNull().alias("tombstone"))


def raw_passthrough_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemaless records through the value step: text payloads come back untouched."""
    df = read_table(spark, data_dir, "raw_messages")
    return flatten_value(df).select("topic", "partition", "offset", "timestamp", "key", "value")


def _json_text_sql(expr: str) -> str:
    return f"coalesce(to_json({expr})::VARCHAR, 'null')"


def _string_map_relaxed_sql(m: str) -> str:
    member = "to_json(e.key)::VARCHAR || ': ' || " + _json_text_sql("e.value")
    return (f"CASE WHEN {m} IS NULL THEN 'null' ELSE '{{' || "
            f"array_to_string(list_transform(map_entries({m}), lambda e: {member}), ', ') || '}}' END")


def _line_relaxed_sql(line: str) -> str:
    price = (f"CASE WHEN {line}.unit_price IS NULL THEN 'null' "
             f"ELSE '{{\"$numberDecimal\": \"' || {line}.unit_price::VARCHAR || '\"}}' END")
    return (f"CASE WHEN {line} IS NULL THEN 'null' ELSE '{{\"sku\": ' || {_json_text_sql(line + '.sku')}"
            f" || ', \"qty\": ' || coalesce({line}.qty::VARCHAR, 'null')"
            f" || ', \"unit_price\": ' || {price}"
            f" || ', \"options\": ' || {_string_map_relaxed_sql(line + '.options')} || '}}' END")


def _list_relaxed_sql(items: str, element) -> str:
    return (f"CASE WHEN {items} IS NULL THEN 'null' ELSE '[' || "
            f"array_to_string(list_transform({items}, lambda x: {element('x')}), ', ') || ']' END")


def _shipping_relaxed_sql(s: str) -> str:
    members = " || ', ' || ".join(
        f"'\"{f}\": ' || {_json_text_sql(s + '.' + f)}" for f in ("recipient", "street", "city", "postcode", "country"))
    geo = (f"CASE WHEN {s}.geo IS NULL THEN 'null' ELSE '{{\"lat\": ' || coalesce({s}.geo.lat::VARCHAR, 'null')"
           f" || ', \"lon\": ' || coalesce({s}.geo.lon::VARCHAR, 'null') || '}}' END")
    return f"CASE WHEN {s} IS NULL THEN 'null' ELSE '{{' || {members} || ', \"geo\": ' || {geo} || '}}' END"


def _order_documents_sql(wrapper: str | None) -> str:
    bodies = {
        "lines": _list_relaxed_sql("value.lines", _line_relaxed_sql),
        "shipping": _shipping_relaxed_sql("value.shipping"),
        "attributes": _string_map_relaxed_sql("value.attributes"),
        "tags": _list_relaxed_sql("value.tags", _json_text_sql),
    }
    parts = [f"CASE WHEN value IS NULL THEN NULL ELSE '{{\"{wrapper or name}\": ' || {body} || '}}' END AS {name}"
             for name, body in bodies.items()]
    return 'SELECT topic, "partition", "offset",\n       ' + ",\n       ".join(parts) + "\nFROM order_records"


ORDER_NESTED_FIELDS_AS_RELAXED_DOCUMENTS_SQL = _order_documents_sql(None)
ORDER_NESTED_FIELDS_UNDER_ONE_WRAPPER_SQL = _order_documents_sql("value")


def _line_plain_sql(line: str) -> str:
    return (f"CASE WHEN {line} IS NULL THEN 'null' ELSE '{{\"sku\":' || {_json_text_sql(line + '.sku')}"
            f" || ',\"qty\":' || coalesce({line}.qty::VARCHAR, 'null')"
            f" || ',\"unit_price\":' || coalesce({line}.unit_price::VARCHAR, 'null')"
            f" || ',\"options\":' || {_json_text_sql(line + '.options')} || '}}' END")


def _null_or(body: str) -> str:
    return f"CASE WHEN value IS NULL THEN NULL ELSE {body} END"


ORDER_LINES_AND_TAGS_AS_PLAIN_JSON_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("CASE WHEN value.lines IS NULL THEN 'null' ELSE '[' || array_to_string(list_transform(value.lines, lambda x: " + _line_plain_sql("x") + "), ',') || ']' END")} AS lines,
       {_null_or(_json_text_sql("value.tags"))} AS tags
FROM order_records
"""

ORDER_NULL_FIELDS_PLAIN_AND_RELAXED_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or(_json_text_sql("value.shipping"))} AS shipping_plain,
       {_null_or("'{\"shipping\": ' || " + _shipping_relaxed_sql("value.shipping") + " || '}'")} AS shipping_relaxed,
       {_null_or(_json_text_sql("value.tags"))} AS tags_plain,
       {_null_or("'{\"tags\": ' || " + _list_relaxed_sql("value.tags", _json_text_sql) + " || '}'")} AS tags_relaxed
FROM order_records
"""

_PLACED_AT_MS = _MS.format(ts="value.placed_at")

ORDER_INCLUDED_SCALARS_AS_RELAXED_DOCUMENTS_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("'{\"priority\": ' || coalesce(value.priority::VARCHAR, 'null') || '}'")} AS priority,
       {_null_or("'{\"is_gift\": ' || coalesce(value.is_gift::VARCHAR, 'null') || '}'")} AS is_gift,
       {_null_or("'{\"total\": ' || CASE WHEN value.total IS NULL THEN 'null' ELSE '{\"$numberDecimal\": \"' || value.total::VARCHAR || '\"}' END || '}'")} AS total,
       {_null_or("'{\"placed_at\": ' || CASE WHEN value.placed_at IS NULL THEN 'null' WHEN " + _PLACED_AT_MS + " BETWEEN 0 AND 253402300799999 THEN '{\"$date\": \"' || " + _iso_sql("value.placed_at") + " || '\"}' ELSE '{\"$date\": {\"$numberLong\": \"' || (" + _PLACED_AT_MS + ")::VARCHAR || '\"}}' END || '}'")} AS placed_at,
       {_null_or("'{\"lines\": ' || " + _list_relaxed_sql("value.lines", _line_relaxed_sql) + " || '}'")} AS lines,
       {_null_or("'{\"shipping\": ' || " + _shipping_relaxed_sql("value.shipping") + " || '}'")} AS shipping,
       {_null_or("'{\"attributes\": ' || " + _string_map_relaxed_sql("value.attributes") + " || '}'")} AS attributes,
       {_null_or("'{\"tags\": ' || " + _list_relaxed_sql("value.tags", _json_text_sql) + " || '}'")} AS tags
FROM order_records
"""


def _decimal_text_sql(d: str, scale: int) -> str:
    """SQL for the exact decimal text: plain digits at the scale, or d.dddE-n when the
    adjusted exponent is below -6."""
    digits = f"coalesce(nullif(ltrim(replace(abs({d})::VARCHAR, '.', ''), '0'), ''), '0')"
    adjusted = f"(length({digits}) - 1 - {scale})"
    sign = f"CASE WHEN {d} < 0 THEN '-' ELSE '' END"
    scientific = (f"substr({digits}, 1, 1) || CASE WHEN length({digits}) > 1 THEN '.' || substr({digits}, 2) ELSE '' END"
                  f" || 'E' || {adjusted}::VARCHAR")
    return f"({sign} || CASE WHEN {adjusted} >= -6 THEN abs({d})::VARCHAR ELSE {scientific} END)"


BALANCE_AS_PLAIN_DECIMAL_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN value.credit_balance IS NULL THEN 'null'
            ELSE {_decimal_text_sql("value.credit_balance", 10)} END AS credit_balance
FROM profile_changes
"""


def _relaxed_date_sql(ms: str) -> str:
    iso = _ISO.format(ms=ms)
    return (f"CASE WHEN ({ms}) BETWEEN 0 AND 253402300799999 THEN '{{\"$date\": \"' || {iso} || '\"}}' "
            f"ELSE '{{\"$date\": {{\"$numberLong\": \"' || ({ms})::VARCHAR || '\"}}}}' END")


def _doc_sql(name: str, field: str, body: str) -> str:
    return (f"CASE WHEN value IS NULL THEN NULL ELSE '{{\"{name}\": ' || "
            f"CASE WHEN {field} IS NULL THEN 'null' ELSE {body} END || '}}' END AS {name}")


ORDER_LOGICAL_TYPES_AS_RELAXED_DOCUMENTS_SQL = f"""
SELECT topic, "partition", "offset",
       {_doc_sql("ship_date", "value.ship_date", _relaxed_date_sql("(value.ship_date - DATE '1970-01-01')::BIGINT * 86400000"))},
       {_doc_sql("pickup_time_ms", "value.pickup_time_ms", _relaxed_date_sql("value.pickup_time_ms::BIGINT"))},
       {_doc_sql("placed_at", "value.placed_at", _relaxed_date_sql(_MS.format(ts="value.placed_at")))},
       {_doc_sql("total", "value.total", "'{\"$numberDecimal\": \"' || value.total::VARCHAR || '\"}'")},
       {_doc_sql("signature", "value.signature", "'{\"$binary\": {\"base64\": \"' || base64(value.signature) || '\", \"subType\": \"00\"}}'")}
FROM order_records
"""

_PREFERENCE_EXTENDED = (
    "CASE WHEN e.value IS NULL THEN 'null' ELSE '{\"enabled\": ' || coalesce(e.value.enabled::VARCHAR, 'null')"
    " || ', \"level\": ' || CASE WHEN e.value.level IS NULL THEN 'null'"
    " ELSE '{\"$numberInt\": \"' || e.value.level::VARCHAR || '\"}' END || '}' END"
)

PREFERENCES_AS_EXTENDED_DOCUMENT_SQL = f"""
SELECT topic, "partition", "offset",
       {_doc_sql("preferences", "value.preferences",
                 "'{' || array_to_string(list_transform(map_entries(value.preferences), lambda e: "
                 "to_json(e.key)::VARCHAR || ': ' || " + _PREFERENCE_EXTENDED + "), ', ') || '}'")}
FROM profile_changes
"""

ORDER_EXCLUSIONS_KEEP_NESTED_TYPES_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("coalesce(value.priority::VARCHAR, 'null')")} AS priority,
       value.lines AS lines,
       {_null_or(_json_text_sql("value.shipping"))} AS shipping,
       value.attributes AS attributes,
       value.tags AS tags
FROM order_records
"""

ORDER_PRIORITY_ENCODED_TWICE_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("'{\"priority\": ' || to_json('{\"priority\": ' || coalesce(value.priority::VARCHAR, 'null') || '}')::VARCHAR || '}'")} AS priority,
       {_null_or("'{\"lines\": ' || " + _list_relaxed_sql("value.lines", _line_relaxed_sql) + " || '}'")} AS lines
FROM order_records
"""


def _line_with_default_qty_sql(line: str) -> str:
    return _line_plain_sql(line).replace(f"coalesce({line}.qty::VARCHAR, 'null')", f"coalesce({line}.qty, 1)::VARCHAR")


ORDERS_WITH_REGISTERED_DEFAULTS_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("coalesce(value.status, 'CREATED')")} AS status,
       {_null_or("coalesce(value.currency, 'EUR')")} AS currency,
       {_null_or("coalesce(value.is_gift, false)")} AS is_gift,
       {_null_or("CASE WHEN value.lines IS NULL THEN 'null' ELSE '[' || array_to_string(list_transform(value.lines, lambda x: " + _line_with_default_qty_sql("x") + "), ',') || ']' END")} AS lines,
       {_null_or("CASE WHEN value.shipping IS NULL THEN 'null' ELSE to_json({'recipient': value.shipping.recipient, 'street': value.shipping.street, 'city': value.shipping.city, 'postcode': value.shipping.postcode, 'country': coalesce(value.shipping.country, 'ZZ'), 'geo': value.shipping.geo})::VARCHAR END")} AS shipping
FROM order_records
"""

ORDER_NESTED_FIELDS_AS_STORED_SQL = """
SELECT topic, "partition", "offset", value.lines AS lines, value.shipping AS shipping,
       value.attributes AS attributes, value.tags AS tags
FROM order_records
"""

PROFILE_KEYS_AS_RELAXED_DOCUMENTS_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN key IS NULL THEN NULL ELSE '{"user_id": ' || coalesce(key.user_id::VARCHAR, 'null') || '}' END
           AS key_user_id,
       value IS NULL AS tombstone
FROM profile_changes
"""


def _java_number_sql(v: str, float32: bool = False) -> str:
    """SQL for a double's (or a float's) text as the JVM prints it.

    DuckDB prints the same shortest digits; they are re-laid out: plain
    notation for 1e-3 <= |v| < 1e7, else one digit, a point, the rest and
    ``E`` with the exponent. NaN and infinities are spelled out.
    """
    text = f"abs({v})::{'FLOAT' if float32 else 'DOUBLE'}::VARCHAR"
    parsed = (
        "CASE WHEN contains(t, 'e') THEN {'d': rtrim(replace(split_part(t, 'e', 1), '.', ''), '0'), "
        "'e': split_part(t, 'e', 2)::INT} "
        "WHEN split_part(t, '.', 1) <> '0' THEN {'d': rtrim(split_part(t, '.', 1) || split_part(t, '.', 2), '0'), "
        "'e': length(split_part(t, '.', 1)) - 1} "
        "ELSE {'d': rtrim(ltrim(split_part(t, '.', 2), '0'), '0'), "
        "'e': -(length(split_part(t, '.', 2)) - length(ltrim(split_part(t, '.', 2), '0')) + 1)} END"
    )
    rendered = (
        "CASE WHEN p.e BETWEEN 0 AND 6 THEN rpad(substr(p.d, 1, p.e + 1), (p.e + 1)::INTEGER, '0') || '.' || "
        "coalesce(nullif(substr(p.d, p.e + 2), ''), '0') "
        "WHEN p.e BETWEEN -3 AND -1 THEN '0.' || repeat('0', (-p.e - 1)::INTEGER) || p.d "
        "ELSE substr(p.d, 1, 1) || '.' || coalesce(nullif(substr(p.d, 2), ''), '0') || 'E' || p.e::VARCHAR END"
    )
    body = f"list_transform([list_transform([{text}], lambda t: {parsed})[1]], lambda p: {rendered})[1]"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN 'NaN' "
            f"WHEN isinf({v}) THEN CASE WHEN {v} > 0 THEN 'Infinity' ELSE '-Infinity' END "
            f"WHEN {v} = 0 THEN CASE WHEN {v}::VARCHAR LIKE '-%' THEN '-0.0' ELSE '0.0' END "
            f"ELSE CASE WHEN {v} < 0 THEN '-' ELSE '' END || {body} END")


def _plain_number_sql(v: str, float32: bool = False) -> str:
    j = _java_number_sql(v, float32)
    return f"CASE WHEN {v} IS NULL THEN 'null' WHEN isnan({v}) OR isinf({v}) THEN '\"' || {j} || '\"' ELSE {j} END"


ORDER_SCALARS_AS_PLAIN_JSON_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or("coalesce(value.order_id::VARCHAR, 'null')")} AS order_id,
       {_null_or("coalesce(value.priority::VARCHAR, 'null')")} AS priority,
       {_null_or("coalesce(value.line_count::VARCHAR, 'null')")} AS line_count,
       {_null_or(_plain_number_sql("value.weight_kg", True))} AS weight_kg,
       {_null_or(_plain_number_sql("value.discount_rate"))} AS discount_rate,
       {_null_or("coalesce(value.is_gift::VARCHAR, 'null')")} AS is_gift,
       {_null_or(_json_text_sql("value.status"))} AS status,
       {_null_or(_json_text_sql("value.note"))} AS note
FROM order_records
"""


def _line_extended_sql(line: str) -> str:
    return _line_relaxed_sql(line).replace(
        f"coalesce({line}.qty::VARCHAR, 'null')",
        f"CASE WHEN {line}.qty IS NULL THEN 'null' ELSE '{{\"$numberInt\": \"' || {line}.qty::VARCHAR || '\"}}' END")


def _tagged_sql(tag: str, v: str) -> str:
    return f"'{{\"{tag}\": \"' || {v} || '\"}}'"


ORDER_FIELDS_IN_EXTENDED_MODE_SQL = f"""
SELECT topic, "partition", "offset",
       {_doc_sql("priority", "value.priority", _tagged_sql("$numberInt", "value.priority::VARCHAR"))},
       {_doc_sql("order_id", "value.order_id", _tagged_sql("$numberLong", "value.order_id::VARCHAR"))},
       {_doc_sql("discount_rate", "value.discount_rate", _tagged_sql("$numberDouble", _java_number_sql("value.discount_rate")))},
       {_doc_sql("placed_at", "value.placed_at", "'{\"$date\": ' || " + _tagged_sql("$numberLong", "(" + _MS.format(ts="value.placed_at") + ")::VARCHAR") + " || '}'")},
       {_doc_sql("lines", "value.lines", "'[' || array_to_string(list_transform(value.lines, lambda x: " + _line_extended_sql("x") + "), ', ') || ']'")}
FROM order_records
"""


def _relaxed_double_sql(v: str) -> str:
    j = _java_number_sql(v)
    return (f"CASE WHEN {v} IS NULL THEN 'null' WHEN isnan({v}) OR isinf({v}) "
            f"THEN '{{\"$numberDouble\": \"' || {j} || '\"}}' ELSE {j} END")


def _shell_double_sql(v: str) -> str:
    return f"coalesce({_java_number_sql(v)}, 'null')"


def _location_sql(number) -> str:
    loc = "value.location"
    return (f"'{{\"lat\": ' || {number(loc + '.lat')} || ', \"lon\": ' || {number(loc + '.lon')}"
            f" || ', \"alt_m\": ' || {number(loc + '.alt_m::DOUBLE')} || '}}'")


_SHELL_MS = _MS.format(ts="value.reading_time")
_SHELL_ISO = _ISO.format(ms=_SHELL_MS).replace(
    "CASE WHEN ((({ms}) % 1000) + 1000) % 1000 <> 0".format(ms=_SHELL_MS), "CASE WHEN true")

TELEMETRY_FIELDS_IN_SHELL_MODE_SQL = f"""
SELECT topic, "partition", "offset",
       {_doc_sql("seq", "value.seq", "CASE WHEN value.seq BETWEEN -2147483648 AND 2147483647 THEN 'NumberLong(' || value.seq::VARCHAR || ')' ELSE 'NumberLong(\"' || value.seq::VARCHAR || '\")' END")},
       {_doc_sql("temperature_c", "value.temperature_c", _shell_double_sql("value.temperature_c::DOUBLE"))},
       {_doc_sql("reading_time", "value.reading_time", "CASE WHEN " + _SHELL_MS + " BETWEEN -59014396800000 AND 253399536000000 THEN 'ISODate(\"' || " + _SHELL_ISO + " || '\")' ELSE 'new Date(' || (" + _SHELL_MS + ")::VARCHAR || ')' END")},
       {_doc_sql("firmware_blob", "value.firmware_blob", "'new BinData(0, \"' || base64(value.firmware_blob) || '\")'")},
       {_doc_sql("location", "value.location", _location_sql(_shell_double_sql))}
FROM device_readings
"""


def _map_sql(m: str, key_text, value_text, sep: str, colon: str, var: str = "e") -> str:
    member = f"to_json({key_text(var + '.key')})::VARCHAR || '{colon}' || " + value_text(var + ".value")
    return (f"CASE WHEN {m} IS NULL THEN 'null' ELSE '{{' || "
            f"array_to_string(list_transform(map_entries({m}), lambda {var}: {member}), '{sep}') || '}}' END")


def _array_sql(a: str, element, sep: str) -> str:
    return (f"CASE WHEN {a} IS NULL THEN 'null' ELSE '[' || "
            f"array_to_string(list_transform({a}, lambda x: {element('x')}), '{sep}') || ']' END")


def _telemetry_texts(dialect: str) -> dict[str, str]:
    """Text of each nested telemetry value field in the plain or relaxed dialect."""
    if dialect == "plain":
        sep, colon = ",", ":"
        dbl = _plain_number_sql

        def flt(x: str) -> str:
            return _plain_number_sql(x, True)

        def loc(_n) -> str:
            parts = (f"'{{\"lat\":' || {_plain_number_sql('value.location.lat')} || ',\"lon\":' || "
                     f"{_plain_number_sql('value.location.lon')} || ',\"alt_m\":' || "
                     f"{_plain_number_sql('value.location.alt_m', True)} || '}}'")
            return f"CASE WHEN value.location IS NULL THEN 'null' ELSE {parts} END"
    else:
        sep, colon = ", ", ": "
        dbl = _relaxed_double_sql

        def flt(x: str) -> str:
            return _relaxed_double_sql(x + "::DOUBLE")

        def loc(n) -> str:
            return "CASE WHEN value.location IS NULL THEN 'null' ELSE " + _location_sql(n) + " END"
    return {
        "metrics": _map_sql("value.metrics", lambda k: k, dbl, sep, colon),
        "samples": _array_sql("value.samples", flt, sep),
        "channel_counts": _map_sql("value.channel_counts", lambda k: f"{k}::VARCHAR",
                                   lambda v: f"coalesce({v}::VARCHAR, 'null')", sep, colon),
        "daily_uptime": _map_sql("value.daily_uptime", lambda k: f"strftime({k}, '%Y-%m-%d')",
                                 lambda v: f"coalesce({v}::VARCHAR, 'null')", sep, colon),
        "calibration": _map_sql("value.calibration", lambda k: k,
                                lambda inner: _map_sql(inner, lambda k: k, dbl, sep, colon, var="e2"),
                                sep, colon),
        "location": loc(dbl),
        "status_flags": _array_sql("value.status_flags", lambda x: f"coalesce({x}::VARCHAR, 'null')", sep),
    }


_TELEMETRY_FIELDS = ["device_id", "seq", "reading_time", "reading_day", "local_time_ms", "temperature_c",
                     "humidity_pct", "battery_mv", "rssi_dbm", "metrics", "samples", "channel_counts",
                     "daily_uptime", "calibration", "firmware_blob", "location", "status_flags"]


def _telemetry_rows_sql(dialect: str, encoded: dict[str, str], with_key: bool) -> str:
    cols = ["topic", '"partition"', '"offset"']
    if with_key:
        cols += ['"timestamp"', "key.device_id AS key_device_id", "key.site AS key_site"]
    for f in _TELEMETRY_FIELDS:
        if f in encoded:
            body = encoded[f]
            if dialect != "plain":
                body = f"'{{\"{f}\": ' || {body} || '}}'"
            cols.append(f"CASE WHEN value IS NULL THEN NULL ELSE {body} END AS {f}")
        else:
            cols.append(f"value.{f} AS {f}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM device_readings"


_RELAXED_TELEMETRY = _telemetry_texts("relaxed")
_PLAIN_TELEMETRY = _telemetry_texts("plain")

TELEMETRY_VALUES_AS_RELAXED_ROWS_SQL = _telemetry_rows_sql("relaxed", _RELAXED_TELEMETRY, with_key=True)

TELEMETRY_NESTED_AS_RELAXED_OTHERS_AS_STORED_SQL = _telemetry_rows_sql(
    "relaxed", {k: v for k, v in _RELAXED_TELEMETRY.items() if k not in ("channel_counts", "daily_uptime")},
    with_key=False)

TELEMETRY_TABLE_PLAIN_ROWS_SQL = _telemetry_rows_sql(
    "plain",
    {**{k: v for k, v in _PLAIN_TELEMETRY.items() if k != "location"},
     "temperature_c": _plain_number_sql("value.temperature_c", True),
     "firmware_blob": "CASE WHEN value.firmware_blob IS NULL THEN 'null' ELSE '\"' || base64(value.firmware_blob) || '\"' END"},
    with_key=True)


def _time_text_sql(ms: str) -> str:
    m = f"(((({ms})::BIGINT % 86400000) + 86400000) % 86400000)"
    return (f"lpad(({m} // 3600000)::VARCHAR, 2, '0') || ':' || lpad((({m} // 60000) % 60)::VARCHAR, 2, '0')"
            f" || CASE WHEN {m} % 60000 <> 0 THEN ':' || lpad((({m} // 1000) % 60)::VARCHAR, 2, '0') ELSE '' END"
            f" || CASE WHEN {m} % 1000 <> 0 THEN '.' || lpad(({m} % 1000)::VARCHAR, 3, '0') ELSE '' END")


def _quoted_or_null(v: str, text: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN 'null' ELSE '\"' || {text} || '\"' END"


def _order_value_plain_sql() -> str:
    v = "value"
    members = {
        "order_id": f"coalesce({v}.order_id::VARCHAR, 'null')",
        "account_id": _json_text_sql(f"{v}.account_id"),
        "status": _json_text_sql(f"{v}.status"),
        "currency": _json_text_sql(f"{v}.currency"),
        "total": f"coalesce({v}.total::VARCHAR, 'null')",
        "placed_at": _quoted_or_null(f"{v}.placed_at", _iso_sql(f"{v}.placed_at")),
        "ship_date": _quoted_or_null(f"{v}.ship_date", f"strftime({v}.ship_date, '%Y-%m-%d')"),
        "pickup_time_ms": _quoted_or_null(f"{v}.pickup_time_ms", _time_text_sql(f"{v}.pickup_time_ms")),
        "is_gift": f"coalesce({v}.is_gift::VARCHAR, 'null')",
        "priority": f"coalesce({v}.priority::VARCHAR, 'null')",
        "line_count": f"coalesce({v}.line_count::VARCHAR, 'null')",
        "weight_kg": _plain_number_sql(f"{v}.weight_kg", True),
        "discount_rate": _plain_number_sql(f"{v}.discount_rate"),
        "note": _json_text_sql(f"{v}.note"),
        "lines": _array_sql(f"{v}.lines", _line_plain_sql, ","),
        "shipping": _json_text_sql(f"{v}.shipping"),
        "attributes": _json_text_sql(f"{v}.attributes"),
        "tags": _json_text_sql(f"{v}.tags"),
        "signature": _quoted_or_null(f"{v}.signature", f"base64({v}.signature)"),
    }
    body = " || ',' || ".join(f"'\"{k}\":' || {t}" for k, t in members.items())
    return f"CASE WHEN value IS NULL THEN 'null' ELSE '{{' || {body} || '}}' END"


def _header_plain_sql(h: str) -> str:
    return (f"CASE WHEN {h} IS NULL THEN 'null' ELSE '{{\"key\":' || {_json_text_sql(h + '.key')} || ',\"value\":' || "
            f"{_quoted_or_null(h + '.value', 'base64(' + h + '.value)')} || '}}' END")


ORDER_TABLE_AS_PLAIN_JSON_COLUMNS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN key IS NULL THEN 'null' ELSE '{{"order_id":' || coalesce(key.order_id::VARCHAR, 'null')
            || ',"account_id":' || {_json_text_sql("key.account_id")} || '}}' END AS key,
       {_order_value_plain_sql()} AS value,
       {_array_sql("headers", _header_plain_sql, ",")} AS headers
FROM order_records
"""

TELEMETRY_NON_FINITE_FLOATS_AS_PLAIN_SQL = f"""
SELECT topic, "partition", "offset",
       {_null_or(_plain_number_sql("value.temperature_c", True))} AS temperature_c,
       {_null_or(_plain_number_sql("value.humidity_pct"))} AS humidity_pct,
       {_null_or(_PLAIN_TELEMETRY["metrics"])} AS metrics,
       {_null_or(_PLAIN_TELEMETRY["samples"])} AS samples
FROM device_readings
"""

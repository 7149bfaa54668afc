"""Views and statistics over whole topics: compaction, state as of an instant, counts, widths."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.encode import json_column
from rowform.functions.hints import Hints
from rowform.operators.compaction import latest_per_key
from rowform.operators.flatten import chosen_fields
from rowform.plans.common import subject_hints
from rowform.sources.records import RECORD_TABLES, read_for_null_checks, read_table


def log_compaction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per topic and key by offset; keys whose latest record is a tombstone are dropped."""
    df = read_for_null_checks(spark, data_dir, "order_records", ("value",)).where(F.col("key").isNotNull())
    rows = df.select("topic", "partition", "offset", "timestamp",
                     F.col("key.order_id").alias("key_order_id"), F.col("key.account_id").alias("key_account_id"),
                     F.col("value").isNull().alias("tombstone"))
    latest = latest_per_key(rows, ["topic", "key_order_id", "key_account_id"], ["offset"],
                            ["partition", "offset", "timestamp", "tombstone"])
    return latest.where(~F.col("tombstone")).select(
        "topic", "partition", "offset", "timestamp", "key_order_id", "key_account_id")


STATE_INSTANT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def profile_state(df: DataFrame, instant: dt.datetime, fields: list[str]) -> DataFrame:
    """Each user's profile record in force at ``instant``, by record time then offset.

    Only the named value fields travel through the aggregation; users whose
    record in force is a deletion are dropped.
    """
    known = df.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(instant))
                     & F.col("key").isNotNull())
    rows = known.select(F.col("key.user_id").alias("user_id"), "partition", "offset", "timestamp",
                        F.col("value").isNull().alias("_tombstone"),
                        *[F.col("value").getField(f).alias(f) for f in fields])
    latest = latest_per_key(rows, ["user_id"], ["timestamp", "offset"],
                            ["partition", "offset", "timestamp", "_tombstone", *fields])
    return latest.where(~F.col("_tombstone")).drop("_tombstone")


def profile_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as they stood at 2026-03-01T00:00:00Z, with preferences as plain JSON."""
    df = read_table(spark, data_dir, "profile_changes")
    state = profile_state(df, STATE_INSTANT, ["email", "display_name", "preferences"])
    prefs = df.schema["value"].dataType["preferences"]
    return state.select(
        "user_id", "partition", "offset", "timestamp", "email", "display_name",
        json_column(F.col("preferences"), prefs, "plain").alias("preferences"),
    )


def transform_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a value-side step does per table, topic and partition: passed, converted, counted."""
    parts = []
    for name in RECORD_TABLES:
        df = read_for_null_checks(spark, data_dir, name)
        schemaless = not isinstance(df.schema["value"].dataType, T.StructType)
        parts.append(df.select(
            F.lit(name).alias("source_table"), "topic", "partition", "offset",
            F.col("value").isNull().alias("tombstone"), F.col("key").isNull().alias("null_key"),
            F.lit(schemaless).alias("schemaless"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    live = ~F.col("tombstone")

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(cond.cast("long"))

    return rows.groupBy("source_table", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("offset").alias("distinct_records"),
        count_if(F.col("tombstone")).alias("tombstones"),
        count_if(F.col("null_key")).alias("null_keys"),
        count_if(live & F.col("schemaless")).alias("schemaless"),
        count_if(live & ~F.col("schemaless")).alias("converted"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


WIDTH_TABLES = {"order_records": "shop.orders", "profile_changes": "crm.profiles", "device_readings": "iot.telemetry"}
WIDTH_DIALECTS = ("plain", "relaxed")


def _encoded_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record, flattened column and dialect with the text's length."""
    parts = []
    for name, family in WIDTH_TABLES.items():
        df = read_table(spark, data_dir, name).where(F.col("value").isNotNull())
        value_field = df.schema["value"]
        hints = Hints.of_field(value_field).merged(subject_hints(spark, data_dir, f"{family}-value"))
        fields = chosen_fields(value_field.dataType)
        entries = []
        for f in fields:
            for dialect in WIDTH_DIALECTS:
                text = json_column(F.col("value").getField(f), value_field.dataType[f], dialect, None, hints, f)
                entries.append(F.struct(F.lit(f).alias("column"), F.lit(dialect).alias("dialect"),
                                        F.length(text).alias("chars"), F.octet_length(text).alias("bytes")))
        parts.append(df.select(F.lit(name).alias("source_table"), F.explode(F.array(*entries)).alias("e"))
                     .select("source_table", "e.*"))
    return reduce(DataFrame.unionByName, parts)


def text_column_width_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest encoded text per table, flattened column and dialect, in characters and UTF-8 bytes."""
    return _encoded_lengths(spark, data_dir).groupBy("source_table", "column", "dialect").agg(
        F.max("chars").alias("max_chars"), F.max("bytes").alias("max_bytes"), F.count(F.lit(1)).alias("texts"))


WIDTH_QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99), ("p999", 0.999))


def text_column_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of encoded text length per table, flattened column and dialect.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches, so no group is ever gathered in one place.
    """
    q = F.percentile_approx("chars", [p for _, p in WIDTH_QUANTILES], 10000)
    agg = _encoded_lengths(spark, data_dir).groupBy("source_table", "column", "dialect").agg(
        q.alias("q"), F.max("chars").alias("max_chars"), F.count(F.lit(1)).alias("texts"))
    return agg.select(
        "source_table", "column", "dialect",
        *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(WIDTH_QUANTILES)],
        "max_chars", "texts",
    )


# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_LIVE_RECORD_PER_KEY_SQL = """
SELECT topic, "partition", "offset", "timestamp", key_order_id, key_account_id
FROM (
    SELECT topic, "partition", "offset", "timestamp",
           key.order_id AS key_order_id, key.account_id AS key_account_id,
           value IS NULL AS tombstone,
           row_number() OVER (PARTITION BY topic, key.order_id, key.account_id ORDER BY "offset" DESC) AS rn
    FROM order_records
    WHERE key IS NOT NULL
)
WHERE rn = 1 AND NOT tombstone
"""

RECORD_COUNTS_BY_PARTITION_SQL = """
WITH r AS (
    SELECT 'order_records' AS source_table, topic, "partition", "offset",
           value IS NULL AS tomb, key IS NULL AS null_key, false AS no_schema FROM order_records
    UNION ALL
    SELECT 'order_records_v2', topic, "partition", "offset", value IS NULL, key IS NULL, false FROM order_records_v2
    UNION ALL
    SELECT 'profile_changes', topic, "partition", "offset", value IS NULL, key IS NULL, false FROM profile_changes
    UNION ALL
    SELECT 'device_readings', topic, "partition", "offset", value IS NULL, key IS NULL, false FROM device_readings
    UNION ALL
    SELECT 'raw_messages', topic, "partition", "offset", value IS NULL, key IS NULL, true FROM raw_messages
)
SELECT source_table, topic, "partition",
       count(*)::BIGINT AS records,
       count(DISTINCT "offset")::BIGINT AS distinct_records,
       sum(tomb::INT)::BIGINT AS tombstones,
       sum(null_key::INT)::BIGINT AS null_keys,
       sum((NOT tomb AND no_schema)::INT)::BIGINT AS schemaless,
       sum((NOT tomb AND NOT no_schema)::INT)::BIGINT AS converted,
       min("offset") AS min_offset,
       max("offset") AS max_offset
FROM r
GROUP BY source_table, topic, "partition"
"""

PROFILE_STATE_AT_INSTANT_SQL = """
SELECT user_id, "partition", "offset", "timestamp", email, display_name, preferences
FROM (
    SELECT key.user_id AS user_id, "partition", "offset", "timestamp", value IS NULL AS tombstone,
           value.email AS email, value.display_name AS display_name,
           coalesce(to_json(value.preferences)::VARCHAR, 'null') AS preferences,
           row_number() OVER (PARTITION BY key.user_id ORDER BY "timestamp" DESC, "offset" DESC) AS rn
    FROM profile_changes
    WHERE key IS NOT NULL AND "timestamp" IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
)
WHERE rn = 1 AND NOT tombstone
"""


def _text_widths_sql() -> str:
    from rowform.plans import encodings as e
    from rowform.plans import loads

    def wrap(name: str, body: str) -> str:
        return f"'{{\"{name}\": ' || {body} || '}}'"

    texts = {
        "order_records": {
            "plain": loads._plain_documents(),
            "relaxed": loads._relaxed_documents(),
        },
        "profile_changes": {
            "plain": {f: e._json_text_sql(f"value.{f}") for f in ("preferences", "addresses", "phone_numbers")},
            "relaxed": {
                "preferences": wrap("preferences", e._map_sql(
                    "value.preferences", lambda k: k,
                    lambda v: (f"CASE WHEN {v} IS NULL THEN 'null' ELSE '{{\"enabled\": ' || coalesce({v}.enabled::VARCHAR, 'null')"
                               f" || ', \"level\": ' || coalesce({v}.level::VARCHAR, 'null') || '}}' END"), ", ", ": ")),
                "addresses": wrap("addresses", e._array_sql("value.addresses", _address_relaxed_sql, ", ")),
                "phone_numbers": wrap("phone_numbers", e._array_sql("value.phone_numbers", e._json_text_sql, ", ")),
            },
        },
        "device_readings": {
            "plain": e._PLAIN_TELEMETRY,
            "relaxed": {k: wrap(k, v) for k, v in e._RELAXED_TELEMETRY.items()},
        },
    }
    parts = []
    for table, by_dialect in texts.items():
        for dialect, columns in by_dialect.items():
            for column, text in columns.items():
                parts.append(f"SELECT '{table}' AS source_table, '{column}' AS \"column\", '{dialect}' AS dialect, "
                             f"{text} AS text FROM {table} WHERE value IS NOT NULL")
    union = "\nUNION ALL\n".join(parts)
    return (f"SELECT source_table, \"column\", dialect, max(length(text)) AS max_chars, "
            f"max(strlen(text)) AS max_bytes, count(*) AS texts\nFROM (\n{union}\n)\n"
            f"GROUP BY source_table, \"column\", dialect")


def _address_relaxed_sql(a: str) -> str:
    from rowform.plans import encodings as e
    members = " || ', ' || ".join(f"'\"{f}\": ' || {e._json_text_sql(a + '.' + f)}" for f in ("kind", "line1", "city", "country"))
    return f"CASE WHEN {a} IS NULL THEN 'null' ELSE '{{' || {members} || '}}' END"


LONGEST_TEXT_PER_FLATTENED_COLUMN_SQL = _text_widths_sql()

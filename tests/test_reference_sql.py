"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from rowform.plans import encodings, loads, settings_reports, streams, structured_loads, topic_audits, topic_views
from tests.helpers import bag

CASES = {
    "log_compaction_view": (topic_views.log_compaction_view, topic_views.LATEST_LIVE_RECORD_PER_KEY_SQL),
    "transform_counts_by_topic": (topic_views.transform_counts_by_topic, topic_views.RECORD_COUNTS_BY_PARTITION_SQL),
    "sink_column_types": (settings_reports.sink_column_types, settings_reports.SINK_COLUMN_TYPES_SQL),
    "schemaless_topic_load": (loads.schemaless_topic_load, loads.SCHEMALESS_PASSTHROUGH_SQL),
    "order_items_json_export": (loads.order_items_json_export, loads.ORDER_ITEMS_PLAIN_JSON_SQL),
    "typed_int64_boundaries": (encodings.typed_int64_boundaries, encodings.SEQ_IN_TYPED_MODES_SQL),
    "typed_binary": (encodings.typed_binary, encodings.BLOB_IN_TYPED_MODES_SQL),
    "plain_binary": (encodings.plain_binary, encodings.SIGNATURE_AS_PLAIN_BASE64_SQL),
    "plain_date": (encodings.plain_date, encodings.BIRTH_DATE_AS_PLAIN_TEXT_SQL),
    "plain_time": (encodings.plain_time, encodings.LOCAL_TIME_AS_PLAIN_TEXT_SQL),
    "plain_timestamp": (encodings.plain_timestamp, encodings.READING_TIME_AS_PLAIN_TEXT_SQL),
    "typed_out_of_range_dates": (encodings.typed_out_of_range_dates, encodings.READING_TIME_AS_RELAXED_DATE_SQL),
    "plain_struct": (encodings.plain_struct, encodings.SHIPPING_AS_PLAIN_JSON_SQL),
    "topic_value_to_table": (loads.topic_value_to_table, loads.ORDERS_AS_FLAT_RELAXED_ROWS_SQL),
    "text_column_width_max": (topic_views.text_column_width_max, topic_views.LONGEST_TEXT_PER_FLATTENED_COLUMN_SQL),
    "flatten_table": (encodings.flatten_table, encodings.ORDER_TABLE_AS_PLAIN_JSON_COLUMNS_SQL),
    "plain_nonfinite_floats": (encodings.plain_nonfinite_floats, encodings.TELEMETRY_NON_FINITE_FLOATS_AS_PLAIN_SQL),
    "flatten_value": (encodings.telemetry_value_rows, encodings.TELEMETRY_VALUES_AS_RELAXED_ROWS_SQL),
    "stream_flatten": (streams.stream_telemetry_rows, encodings.TELEMETRY_VALUES_AS_RELAXED_ROWS_SQL),
    "scalar_passthrough": (encodings.scalar_passthrough, encodings.TELEMETRY_NESTED_AS_RELAXED_OTHERS_AS_STORED_SQL),
    "telemetry_to_table": (loads.telemetry_to_table, encodings.TELEMETRY_TABLE_PLAIN_ROWS_SQL),
    "plain_scalars": (encodings.plain_scalars, encodings.ORDER_SCALARS_AS_PLAIN_JSON_SQL),
    "typed_extended": (encodings.typed_extended, encodings.ORDER_FIELDS_IN_EXTENDED_MODE_SQL),
    "typed_shell": (encodings.typed_shell, encodings.TELEMETRY_FIELDS_IN_SHELL_MODE_SQL),
    "typed_logical": (encodings.typed_logical, encodings.ORDER_LOGICAL_TYPES_AS_RELAXED_DOCUMENTS_SQL),
    "typed_map": (encodings.typed_map, encodings.PREFERENCES_AS_EXTENDED_DOCUMENT_SQL),
    "exclude_fields": (encodings.exclude_fields, encodings.ORDER_EXCLUSIONS_KEEP_NESTED_TYPES_SQL),
    "second_pass_flatten": (encodings.second_pass_flatten, encodings.ORDER_PRIORITY_ENCODED_TWICE_SQL),
    "schema_defaults": (encodings.schema_defaults, encodings.ORDERS_WITH_REGISTERED_DEFAULTS_SQL),
    "extended_json_roundtrip": (encodings.extended_json_roundtrip, encodings.ORDER_NESTED_FIELDS_AS_STORED_SQL),
    "flatten_key": (encodings.profile_key_rows, encodings.PROFILE_KEYS_AS_RELAXED_DOCUMENTS_SQL),
    "topic_key_to_table": (loads.topic_key_to_table, loads.ORDER_KEYS_AS_RELAXED_DOCUMENTS_SQL),
    "csv_export": (loads.csv_export, loads.ORDERS_AS_CSV_ROWS_SQL),
    "typed_dead_letter": (loads.typed_dead_letter, loads.BALANCES_BEYOND_34_DIGITS_SQL),
    "plain_decimal": (encodings.plain_decimal, encodings.BALANCE_AS_PLAIN_DECIMAL_SQL),
    "profile_upsert_load": (loads.profile_upsert_load, loads.PROFILES_AFTER_LAST_CHANGE_SQL),
    "stream_profile_upsert": (streams.stream_profile_upsert, loads.PROFILES_AFTER_LAST_CHANGE_SQL),
    "stream_raw_passthrough": (streams.stream_raw_passthrough, loads.SCHEMALESS_PASSTHROUGH_SQL),
    "schema_version_union_load": (loads.schema_version_union_load, loads.ORDERS_OF_BOTH_SCHEMA_VERSIONS_SQL),
    "stream_schema_change_restart": (streams.stream_schema_change_restart, loads.ORDERS_OF_BOTH_SCHEMA_VERSIONS_SQL),
    "key_and_value_chain": (loads.key_and_value_chain, loads.ORDERS_EU_KEY_THEN_VALUE_STEPS_SQL),
    "stream_value_to_table": (streams.stream_value_to_table, loads.ORDERS_AS_FLAT_RELAXED_ROWS_SQL),
    "coordinate_keyed_load": (loads.coordinate_keyed_load, loads.ORDERS_ONE_ROW_PER_COORDINATE_SQL),
    "stream_coordinate_dedupe_sink": (streams.stream_coordinate_dedupe_sink, loads.ORDERS_ONE_ROW_PER_COORDINATE_SQL),
    "time_range_backfill": (loads.time_range_backfill, loads.ORDERS_IN_BACKFILL_WINDOW_SQL),
    "stream_multi_topic_routing": (streams.stream_multi_topic_routing, loads.ORDERS_ROUTED_TO_TOPIC_TABLES_SQL),
    "daily_partitioned_export": (loads.daily_partitioned_export, loads.ORDERS_BY_RECORD_DATE_PLAIN_SQL),
    "resume_from_committed_offsets": (loads.resume_from_committed_offsets, loads.ORDERS_FROM_COMMITTED_OFFSETS_SQL),
    "plain_array": (encodings.plain_array, encodings.ORDER_LINES_AND_TAGS_AS_PLAIN_JSON_SQL),
    "null_fields": (encodings.null_fields, encodings.ORDER_NULL_FIELDS_PLAIN_AND_RELAXED_SQL),
    "include_fields": (encodings.include_fields, encodings.ORDER_INCLUDED_SCALARS_AS_RELAXED_DOCUMENTS_SQL),
    "typed_relaxed": (encodings.typed_relaxed, encodings.ORDER_NESTED_FIELDS_AS_RELAXED_DOCUMENTS_SQL),
    "typed_wrapper_name": (encodings.typed_wrapper_name, encodings.ORDER_NESTED_FIELDS_UNDER_ONE_WRAPPER_SQL),
    "transform_config_validation": (settings_reports.transform_config_validation,
                                    settings_reports.RESOLVED_TRANSFORM_SETTINGS_SQL),
    "schemaless_passthrough": (encodings.raw_passthrough_rows, loads.SCHEMALESS_PASSTHROUGH_SQL),
    "relational_load": (loads.order_items_table_load, loads.ORDER_ITEMS_PLAIN_JSON_SQL),
    "plain_map": (encodings.plain_map, encodings.TELEMETRY_MAPS_AS_PLAIN_JSON_SQL),
    "tombstone_passthrough": (encodings.tombstone_passthrough, encodings.PROFILE_TOMBSTONES_AND_PLAIN_FIELDS_SQL),
    "order_child_tables_load": (structured_loads.order_child_tables_load, structured_loads.ORDER_LINES_AS_ROWS_SQL),
    "schemaless_structured_load": (structured_loads.schemaless_structured_load, structured_loads.MESSAGES_THAT_FIT_SQL),
    "profile_erasure_rewrite": (structured_loads.profile_erasure_rewrite, structured_loads.HISTORY_WITHOUT_DELETED_USERS_SQL),
    "offset_gap_report": (topic_audits.offset_gap_report, topic_audits.MISSING_OFFSET_RANGES_SQL),
    "profile_snapshot_diff": (topic_audits.profile_snapshot_diff, topic_audits.PROFILES_CHANGED_BETWEEN_INSTANTS_SQL),
    "stream_device_sessions": (streams.stream_device_sessions, streams.DEVICE_SESSIONS_SQL),
    "profile_state_as_of": (topic_views.profile_state_as_of, topic_views.PROFILE_STATE_AT_INSTANT_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, tables_root, name, scale):
    folder = os.path.join(tables_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duck(folder).execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    assert bag(got.collect()) == bag(expected.fetchall())


ZONE_SENSITIVE = ["plain_timestamp", "plain_time", "typed_logical", "typed_out_of_range_dates", "typed_shell",
                  "flatten_table", "daily_partitioned_export", "time_range_backfill", "profile_state_as_of"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_time_jobs_ignore_the_session_time_zone(spark, tables_root, name):
    folder = os.path.join(tables_root, "sf0.01")
    job, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert bag(got) == bag(duck(folder).execute(sql).fetchall())

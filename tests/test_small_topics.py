"""Jobs on a few rows, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from rowform.plans import loads, settings_reports, topic_views
from rowform.sources.records import RECORD_TABLES
from tests.helpers import bag

RECORD = "topic string, partition int, offset long, timestamp timestamp, key {key}, value {value}"
NOON = dt.datetime(2026, 5, 1, 12)


def put(spark, root: str, name: str, rows: list, ddl: str) -> None:
    spark.createDataFrame(rows, ddl).write.parquet(os.path.join(root, name + ".parquet"))


def test_compaction_keeps_the_last_live_record_of_exact_keys(spark):
    root = tempfile.mkdtemp()
    put(spark, root, "order_records", [
        ("a", 0, 1, NOON, (5, "X"), (1,)), ("a", 0, 4, None, (5, "X"), (2,)), ("a", 0, 4, None, (5, "X"), (2,)),
        ("a", 0, 2, NOON, (5, "x"), (1,)), ("a", 0, 3, NOON, (6, "X"), (1,)), ("a", 0, 5, NOON, (6, "X"), None),
        ("b", 1, 0, NOON, (6, "X"), (1,)), ("b", 1, 9, NOON, None, (1,)), ("b", 1, 3, NOON, (None, "X"), (1,)),
    ], RECORD.format(key="struct<order_id:long,account_id:string>", value="struct<order_id:long>"))
    assert bag(topic_views.log_compaction_view(spark, root).collect()) == bag([
        ("a", 0, 4, None, 5, "X"), ("a", 0, 2, NOON, 5, "x"), ("b", 1, 0, NOON, 6, "X"), ("b", 1, 3, NOON, None, "X")])


def test_counts_tell_tombstones_copies_and_schemaless_records_apart(spark):
    root = tempfile.mkdtemp()
    for name in RECORD_TABLES:
        text = name == "raw_messages"
        rows = {"order_records": [("a", 0, 1, NOON, (1,), (1,)), ("a", 0, 1, NOON, (1,), (1,)), ("a", 0, 7, NOON, None, None),
                                  ("a", 2, 3, NOON, (1,), (None,))],
                "raw_messages": [("r", 0, 0, NOON, "k", "{"), ("r", 0, 1, NOON, None, None)]}.get(name, [])
        kind = "string" if text else "struct<id:long>"
        put(spark, root, name, rows, RECORD.format(key=kind, value=kind))
    assert bag(topic_views.transform_counts_by_topic(spark, root).collect()) == bag([
        ("order_records", "a", 0, 3, 2, 1, 1, 0, 2, 1, 7), ("order_records", "a", 2, 1, 1, 0, 0, 0, 1, 3, 3),
        ("raw_messages", "r", 0, 2, 2, 1, 1, 1, 0, 0, 1)])


def test_order_items_are_sorted_with_nulls_last_and_repeats_kept(spark):
    root = tempfile.mkdtemp()
    put(spark, root, "orders", [(1, "O"), (2, "F")], "o_orderkey long, o_orderstatus string")
    put(spark, root, "lineitem", [(1, None, 8, 2.0, 9.5), (1, 2, 7, 1.0, 3.0), (1, 2, 7, 1.0, 3.0), (1, 2, 7, None, 1.0), (3, 1, 1, 1.0, 1.0)],
        "l_orderkey long, l_linenumber int, l_partkey long, l_quantity double, l_extendedprice double")
    twice = '{"l_linenumber":2,"l_partkey":7,"l_quantity":1.0,"l_extendedprice":3.0}'
    assert bag(loads.order_items_json_export(spark, root).collect()) == bag([
        (1, "O", f'[{twice},{twice},{{"l_linenumber":2,"l_partkey":7,"l_quantity":null,"l_extendedprice":1.0}},'
                 '{"l_linenumber":null,"l_partkey":8,"l_quantity":2.0,"l_extendedprice":9.5}]'),
        (2, "F", "null")])


def test_column_types_follow_logical_types_before_stored_ones(spark):
    root = tempfile.mkdtemp()
    fields = [("cost", "bytes", "decimal"), ("seen", "long", "timestamp-millis"), ("ticks", "long", "timestamp-micros"),
              ("raw", "bytes", None), ("codes", "array", None), ("rooms", "array", None), ("rooms.size", "int", None), ("hall", "record", None)]
    put(spark, root, "schema_fields", [(i, "s-value", 1, *f) for i, f in enumerate(fields)],
        "field_id long, subject string, version int, field_path string, avro_type string, logical_type string")
    got = {r.field_path: (r.sql_type_direct, r.sql_type_flattened) for r in settings_reports.sink_column_types(spark, root).collect()}
    assert got == {"cost": ("NUMERIC", "NUMERIC"), "seen": ("TIMESTAMP", "TIMESTAMP"), "ticks": ("INT8", "INT8"), "raw": ("BYTEA", "BYTEA"),
                   "codes": ("ARRAY", "TEXT"), "rooms": (None, "TEXT"), "hall": (None, "TEXT")}


def test_revenue_is_exact_and_counts_an_order_once_per_article(spark):
    from rowform.plans.stored_text import article_totals

    line = lambda sku, qty, price: f'{{"sku": {sku}, "qty": {qty}, "unit_price": {price}, "options": null}}'
    price = '{"$numberDecimal": "0.10"}'
    texts = [f'{{"lines": [{line(chr(34) + "a" + chr(34), 3, price)}, null, {line(chr(34) + "a" + chr(34), 1, price)}, {line("null", "null", price)}]}}',
             f'{{"lines": [{line(chr(34) + "a" + chr(34), 2, "null")}]}}', '{"lines": null}', '{"lines": []}', None]
    orders = spark.createDataFrame([("EUR", t) for t in texts], "currency string, lines string")
    assert bag(article_totals(orders).collect()) == bag([("EUR", "a", 2, 6, Decimal("0.40")), ("EUR", None, 1, 0, Decimal("0.00"))])


def test_telemetry_rows_hold_plain_text_and_a_struct_location(spark):
    root = tempfile.mkdtemp()
    value = "struct<device_id:string,temperature_c:float,metrics:map<string,double>,samples:array<float>,firmware_blob:binary,location:struct<lat:double,lon:double>>"
    put(spark, root, "device_readings", [
        ("t", 0, 1, NOON, ("d", "s"), ("d", 21.5, {"volt": 3.0}, [0.5, None], bytearray(b"\x01\x02"), (1.5, None))),
        ("t", 0, 2, NOON, None, (None, None, None, [], None, None)),
        ("t", 0, 3, NOON, ("d", None), None),
    ], RECORD.format(key="struct<device_id:string,site:string>", value=value))
    assert bag(loads.telemetry_to_table(spark, root).collect()) == bag([
        ("t", 0, 1, NOON, "d", "s", "d", "21.5", '{"volt":3.0}', "[0.5,null]", '"AQI="', {"lat": 1.5, "lon": None}),
        ("t", 0, 2, NOON, None, None, None, "null", "null", "[]", "null", None),
        ("t", 0, 3, NOON, "d", None, None, None, None, None, None, None)])


def test_key_step_then_value_step_take_field_lists_as_written(spark):
    root = tempfile.mkdtemp()
    put(spark, root, "order_records", [
        ("shop.orders.eu", 0, 1, NOON, (5, "X"), (Decimal("1.50"), "ring", [("a",)], ["t", None])),
        ("shop.orders.eu", 0, 2, NOON, None, (None, None, None, None)),
        ("shop.orders.eu", 0, 3, NOON, (None, "Y"), None),
        ("shop.orders.us", 0, 1, NOON, (5, "X"), None),
    ], RECORD.format(key="struct<order_id:long,account_id:string>",
                     value="struct<total:decimal(12,2),note:string,lines:array<struct<sku:string>>,tags:array<string>>"))
    assert bag(loads.key_and_value_chain(spark, root).collect()) == bag([
        ("shop.orders.eu", 0, 1, NOON, '{"order_id": 5}', "X", Decimal("1.50"), '{"note": "ring"}', [{"sku": "a"}], '{"tags": ["t", null]}'),
        ("shop.orders.eu", 0, 2, NOON, None, None, None, '{"note": null}', None, '{"tags": null}'),
        ("shop.orders.eu", 0, 3, NOON, '{"order_id": null}', "Y", None, None, None, None)])


def test_widths_count_characters_and_bytes_of_the_longest_text(spark):
    root = tempfile.mkdtemp()
    put(spark, root, "schema_fields", [], "field_id long, subject string, version int, field_path string, avro_type string, logical_type string, default_json string")
    for name in topic_views.WIDTH_TABLES:
        rows = [("a", 0, i, NOON, (1,), v) for i, v in enumerate([(["é"],), (None,), None])] if name == "order_records" else []
        put(spark, root, name, rows, RECORD.format(key="struct<id:long>", value="struct<tags:array<string>>"))
    assert bag(topic_views.text_column_width_max(spark, root).collect()) == bag([
        ("order_records", "tags", "plain", len('["é"]'), 6, 2), ("order_records", "tags", "relaxed", len('{"tags": ["é"]}'), 16, 2)])

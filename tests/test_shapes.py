"""Output shapes: the flat orders row and the jobs that share it."""

from __future__ import annotations

import pytest

from rowform.plans import loads, streams

ORDERS_ROW = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key_order_id BIGINT, key_account_id STRING, "
    "order_id BIGINT, account_id STRING, status STRING, currency STRING, total DECIMAL(12,2), placed_at TIMESTAMP, "
    "ship_date DATE, pickup_time_ms INT, is_gift BOOLEAN, priority TINYINT, line_count SMALLINT, weight_kg FLOAT, "
    "discount_rate DOUBLE, note STRING, lines STRING, shipping STRING, attributes STRING, tags STRING, signature BINARY"
)


def shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.fixture(scope="module")
def orders_row(spark):
    return shape(spark.createDataFrame([], ORDERS_ROW).schema)


def test_topic_value_to_table_shape(spark, sf0001, orders_row):
    assert shape(loads.topic_value_to_table(spark, sf0001).schema) == orders_row


@pytest.mark.parametrize("job, extra", [
    (loads.coordinate_keyed_load, []),
    (loads.time_range_backfill, []),
    (streams.stream_value_to_table, []),
    (streams.stream_coordinate_dedupe_sink, []),
    (loads.resume_from_committed_offsets, [("group_id", "string")]),
    (loads.daily_partitioned_export, [("record_date", "date")]),
    (streams.stream_multi_topic_routing, [("dest_table", "string")]),
])
def test_jobs_sharing_the_orders_row(spark, sf0001, orders_row, job, extra):
    assert shape(job(spark, sf0001).schema) == extra + orders_row


def test_schema_versions_append_new_columns(spark, sf0001, orders_row):
    got = shape(loads.schema_version_union_load(spark, sf0001).schema)
    assert got == [("schema_version", "int")] + orders_row + [("channel", "string"), ("coupons", "string")]
    assert shape(streams.stream_schema_change_restart(spark, sf0001).schema) == got

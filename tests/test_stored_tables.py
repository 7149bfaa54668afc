"""Loads that keep every balance, follow profiles through time, and read stored text back."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowform.operators.rows import flat_envelope_rows
from rowform.plans import loads, settings_reports, stored_text, streams, topic_views
from rowform.sources.records import read_table
from tests.helpers import bag


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_replay_keeps_every_record_and_balance(spark, folder):
    changes = read_table(spark, folder, "profile_changes")
    got = loads.dead_letter_replay(spark, folder).collect()
    expected = changes.select("partition", "offset", "value.credit_balance").collect()

    def balance(row):
        if row.credit_balance is None:
            return None
        value = json.loads(row.credit_balance, parse_float=Decimal, parse_int=Decimal)
        value = value["credit_balance"] if row.writer == "bson" else value
        return Decimal(value["$numberDecimal"]) if isinstance(value, dict) else value

    assert bag([(r.partition, r.offset, balance(r)) for r in got]) == bag(expected)
    rejected = loads.typed_dead_letter(spark, folder).select("partition", "offset")
    assert bag([(r.partition, r.offset) for r in got if r.writer == "mjson"]) == bag(rejected.collect())
    if rejected.count():
        with pytest.raises(Exception, match="credit_balance"):
            loads.load_with_replay(spark, changes, tempfile.mkdtemp(), None).collect()


def test_history_holds_the_state_at_every_instant(spark, folder):
    history = loads.profile_history_load(spark, folder)
    at = F.lit(topic_views.STATE_INSTANT)
    then = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    assert bag(then.select("user_id", "offset").collect()) == bag(
        topic_views.profile_state_as_of(spark, folder).select("user_id", "offset").collect())
    changes = defaultdict(set)
    for r in read_table(spark, folder, "profile_changes").select(
            "key.user_id", "timestamp", "offset", F.col("value").isNull().alias("gone")).collect():
        if r.user_id is not None and r.timestamp is not None:
            changes[r.user_id].add((r.timestamp, r.offset, r.gone))
    expected = []
    for user, rows in changes.items():
        rows = sorted(rows)
        for (start, offset, gone), (end, *_) in zip(rows, rows[1:] + [(None,)]):
            if not gone and start != end:
                expected.append((user, start, end, offset))
    assert bag(history.select("user_id", "valid_from", "valid_to", "offset").collect()) == bag(expected)


def test_migrated_text_equals_the_plain_writer(spark, folder):
    got = stored_text.sink_table_writer_migration(spark, folder)
    expected = flat_envelope_rows(read_table(spark, folder, "order_records"), "plain")
    assert got.columns == expected.columns
    assert bag(got.collect()) == bag(expected.collect())


def test_article_totals_match_brute_force(spark, folder):
    kept = {(r.topic, r.partition, r.offset) for r in topic_views.log_compaction_view(spark, folder).collect()}
    orders = read_table(spark, folder, "order_records").select("topic", "partition", "offset", "value.currency", "value.lines")
    latest = {(r.topic, r.partition, r.offset): r for r in orders.collect() if (r.topic, r.partition, r.offset) in kept}
    totals = defaultdict(lambda: [set(), 0, Decimal(0)])
    for at, row in latest.items():
        for line in row.lines or []:
            if line is not None:
                total = totals[(row.currency, line.sku)]
                total[0].add(at)
                total[1] += line.qty or 0
                total[2] += (line.qty or 0) * (line.unit_price or 0)
    expected = [(*key, len(seen), units, revenue) for key, (seen, units, revenue) in totals.items()]
    assert bag(stored_text.sku_revenue_from_text(spark, folder).collect()) == bag(expected)


def test_declared_defaults_fill_null_fields(spark, folder):
    got = loads.declared_defaults_load(spark, folder)
    live = read_table(spark, folder, "order_records").where("value IS NOT NULL")
    assert got.where("order_id IS NOT NULL AND (total IS NULL OR ship_date IS NULL OR placed_at IS NULL)").count() == 0
    for field, text in {"tags": "[]", "attributes": '{"source":"web"}', "signature": '"/w=="', "pickup_time_ms": '"12:00"'}.items():
        nulls = live.where(F.col("value").getField(field).isNull()).select("topic", "partition", "offset").distinct()
        texts = got.join(nulls, ["topic", "partition", "offset"]).select(field).distinct().collect()
        assert [r[0] for r in texts] == ([text] if nulls.count() else [])
    assert got.where("shipping LIKE '%\"geo\":null%'").count() == 0


def test_mixed_writers_share_one_row(spark, folder):
    row = loads.mixed_writer_chain(spark, folder).where("seq IS NOT NULL AND local_time_ms NOT LIKE '%null%'").first()
    assert json.loads(row.local_time_ms)["local_time_ms"]["$date"]["$numberLong"].isdigit()
    assert "$numberLong" in row.seq and "$" not in row.channel_counts and row.metrics.startswith('{"metrics": ')


def test_one_connector_reports_all_its_topics(spark, sf0001):
    root = tempfile.mkdtemp()
    for name in ("order_records", "profile_changes", "device_readings", "raw_messages", "schema_fields"):
        os.symlink(os.path.join(sf0001, name + ".parquet"), os.path.join(root, name + ".parquet"))
    configs = read_table(spark, sf0001, "transform_configs")
    topics = ["shop.orders.eu", "shop.orders.us", "crm.profiles"]
    rows = [(i, "all", t, "value", "mjson", None, None, None, None, i) for i, t in enumerate(topics, 1)]
    spark.createDataFrame(rows, configs.schema).write.parquet(os.path.join(root, "transform_configs.parquet"))
    report = settings_reports.config_driven_topic_load(spark, root)
    got = {(r.topic, r.chain_position): r["count"] for r in report.groupBy("topic", "chain_position").count().collect()}
    orders, profiles = read_table(spark, sf0001, "order_records"), read_table(spark, sf0001, "profile_changes")
    live = lambda df, topic: df.where((F.col("topic") == topic) & F.col("value").isNotNull()).count()
    assert got == {(topics[0], 1): 4 * live(orders, topics[0]), (topics[1], 2): 4 * live(orders, topics[1]),
                   (topics[2], 3): 3 * live(profiles, topics[2])}


def test_keyed_loads_accept_empty_topics_and_many_files(spark, sf0001):
    empty, split = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name in ("order_records", "profile_changes"):
        records = read_table(spark, sf0001, name)
        records.limit(0).write.parquet(os.path.join(empty, name + ".parquet"))
        records.repartition(4).write.parquet(os.path.join(split, name + ".parquet"))
    for job in (loads.coordinate_keyed_load, loads.profile_upsert_load, loads.time_range_backfill, loads.daily_partitioned_export,
                streams.stream_coordinate_dedupe_sink, streams.stream_profile_upsert, streams.stream_multi_topic_routing):
        assert job(spark, empty).count() == 0, job.__name__
    for batch, stream in ((loads.coordinate_keyed_load, streams.stream_coordinate_dedupe_sink),
                          (loads.profile_upsert_load, streams.stream_profile_upsert)):
        assert bag(stream(spark, split, runs=2).collect()) == bag(batch(spark, sf0001).collect())


def test_spans_of_equal_instants_and_days_apart(spark, sf0001):
    schema = read_table(spark, sf0001, "profile_changes").select("topic", "partition", "offset", "timestamp", "key").schema
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    times = [at(1, 1), at(1, 1), at(1, 9), at(4, 0), None]
    rows = [("t", 0, i, t, (7,)) for i, t in enumerate(times)] + [("t", 0, 2, times[2], (7,)), ("t", 0, 9, at(1, 2), None)]
    changes = spark.createDataFrame(rows, schema).withColumn("value", F.lit("x"))
    got = sorted((r.offset, r.valid_from, r.valid_to) for r in loads.state_spans(changes).collect())
    assert got == [(1, at(1, 1), at(1, 9)), (2, at(1, 9), at(4, 0)), (3, at(4, 0), None)]

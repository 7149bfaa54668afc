"""Jobs checked against brute-force versions, exact round trips and reruns."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Context, Decimal, localcontext

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.plans import encodings, loads, settings_reports, streams, topic_views
from rowform.plans.loads import backfill_window, topic_rows
from rowform.sources import tables
from rowform.sources.records import read_table
from tests.helpers import bag

UTC = dt.timezone.utc


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def scratch(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), "tests", name, uuid.uuid4().hex)


def test_profile_upsert_matches_last_record_by_offset(spark, folder):
    got = loads.profile_upsert_load(spark, folder)
    df = read_table(spark, folder, "profile_changes").where("key is not null")
    rows = df.select("key.user_id", "offset", F.col("value").isNull().alias("tomb"), "value.email").toPandas()
    last = rows.sort_values("offset").groupby("user_id").tail(1)
    live = last[~last["tomb"]]
    assert sorted(got.select("user_id").toPandas()["user_id"]) == sorted(live["user_id"])
    emails = dict(zip(live["user_id"], live["email"]))
    assert all(emails[r.user_id] == r.email for r in got.select("user_id", "email").collect())


def test_profile_batches_in_any_order_and_replayed_give_the_batch_table(spark, folder):
    path = scratch(spark, "upsert")
    changes = read_table(spark, folder, "profile_changes")
    schema = loads.profile_updates(changes).schema
    assert loads.read_profiles(spark, path, schema).count() == 0
    tables.append_batch(loads.profile_updates(changes.limit(0)), path, 0)
    assert loads.read_profiles(spark, path, schema).count() == 0
    for batch in (3, 1, 2, 1):
        tables.append_batch(loads.profile_updates(changes.where((F.col("offset") % 3) + 1 == batch)), path, batch)
    expected = bag(loads.profile_upsert_load(spark, folder).collect())
    assert bag(loads.read_profiles(spark, path, schema).collect()) == expected
    smaller = scratch(spark, "compacted")
    tables.compact(spark, path, smaller, schema, ["user_id"], ["_offset"])
    tables.append_batch(loads.profile_updates(changes.where("offset < 20")), smaller, 1)
    assert bag(loads.read_profiles(spark, smaller, schema).collect()) == expected


def test_profile_state_as_of_matches_brute_force(spark, folder):
    got = topic_views.profile_state_as_of(spark, folder).select("user_id", "offset").toPandas()
    df = read_table(spark, folder, "profile_changes").where("key is not null and timestamp is not null")
    rows = df.select("key.user_id", "offset", "timestamp", F.col("value").isNull().alias("tomb")).toPandas()
    rows = rows[rows["timestamp"] <= pd.Timestamp(topic_views.STATE_INSTANT).tz_localize(None)]
    last = rows.sort_values(["timestamp", "offset"]).groupby("user_id").tail(1)
    live = last[~last["tomb"]]
    assert dict(zip(got["user_id"], got["offset"])) == dict(zip(live["user_id"], live["offset"]))


def test_coordinate_keyed_load_collapses_copies_and_reruns(spark, folder):
    got = loads.coordinate_keyed_load(spark, folder)
    src = read_table(spark, folder, "order_records")
    assert got.count() == src.select("topic", "partition", "offset").distinct().count()
    path = scratch(spark, "coords")
    rows = topic_rows(src)
    tables.insert_new(spark, path, rows.limit(0), 0)
    tables.insert_new(spark, path, rows.where("offset < 30"), 1)
    for batch in (2, 2, 3):
        tables.insert_new(spark, path, rows, batch)
    assert bag(tables.read_batches(spark, path, rows.schema).collect()) == bag(got.collect())


def test_extended_round_trip_is_exact(spark, folder):
    got = encodings.extended_json_roundtrip(spark, folder)
    src = read_table(spark, folder, "order_records").select(
        "topic", "partition", "offset", "value.lines", "value.shipping", "value.attributes", "value.tags")
    assert got.schema == src.schema
    assert bag(got.collect()) == bag(src.collect())


def test_csv_export_round_trip_is_exact(spark, folder):
    got = loads.csv_export(spark, folder)
    expected = topic_rows(read_table(spark, folder, "order_records"), "plain", include="signature")
    assert got.schema == expected.schema
    assert bag(got.collect()) == bag(expected.collect())


def test_resume_takes_rows_at_or_after_commits(spark, folder):
    got = loads.resume_from_committed_offsets(spark, folder).select("group_id", "topic", "partition", "offset").toPandas()
    commits = read_table(spark, folder, "consumer_offsets").toPandas().drop_duplicates(["group_id", "topic", "partition"])
    records = read_table(spark, folder, "order_records").select("topic", "partition", "offset").toPandas()
    expected = []
    for (group, topic), _ in commits.groupby(["group_id", "topic"]):
        mine = commits[(commits.group_id == group) & (commits.topic == topic)]
        start = dict(zip(mine["partition"], mine["committed_offset"]))
        for r in records[records.topic == topic].itertuples():
            c = start.get(r.partition)
            if c is None or c < 0 or r.offset >= c:
                expected.append((group, topic, r.partition, r.offset))
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)


def test_resume_continues_from_the_last_commit(spark, folder):
    path = scratch(spark, "resume")
    records, commits = read_table(spark, folder, "order_records"), read_table(spark, folder, "consumer_offsets")
    early = records.where("offset % 2 = 0 OR offset < 50")
    top = {(r.topic, r.partition): r.top for r in early.groupBy("topic", "partition").agg(F.max("offset").alias("top")).collect()}
    first = loads.load_from_commits(spark, early, commits, path)
    loaded = {(r.group_id, r.topic, r.partition) for r in first.collect()}
    second = loads.load_from_commits(spark, records, commits, path).collect()
    assert all(r.offset > top[(r.topic, r.partition)] for r in second if (r.group_id, r.topic, r.partition) in loaded)
    assert loads.load_from_commits(spark, records, commits, path).count() == 0


def test_backfill_clears_days_without_new_rows(spark, folder):
    path = scratch(spark, "emptied")
    rows = topic_rows(read_table(spark, folder, "order_records"))
    tables.replace_partitions(loads.with_record_date(rows), path, ["record_date"])
    start, end = dt.datetime(2026, 2, 1, tzinfo=UTC), dt.datetime(2026, 2, 3, tzinfo=UTC)
    inside = loads.in_window(F.col("timestamp"), start, end)
    outside = rows.where(~inside | F.col("timestamp").isNull()).count()
    backfill_window(spark, rows.limit(0), path, start, end)
    table = tables.read_parquet(spark, path, schema=loads.with_record_date(rows).schema)
    assert outside < rows.count() and table.count() == outside


def test_csv_keeps_texts_that_look_like_its_null_marker(spark):
    texts = [None, "", loads.CSV_READ_NULL_MARKER, loads.CSV_MARK, loads.CSV_MARK * 2 + "x", "null"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = scratch(spark, "marked")
    loads.write_csv(rows, path)
    assert bag(loads.read_csv(spark, path, rows.schema).collect()) == bag(rows.collect())


def test_backfill_replaces_only_the_window(spark, folder):
    path = scratch(spark, "backfill")
    rows = topic_rows(read_table(spark, folder, "order_records"))
    tables.replace_partitions(loads.with_record_date(rows.withColumn("status", F.lit("OLD"))), path, ["record_date"])
    start, end = dt.datetime(2026, 2, 1, 12, tzinfo=UTC), dt.datetime(2026, 2, 8, tzinfo=UTC)
    backfill_window(spark, rows, path, start, end)
    backfill_window(spark, rows, path, start, end)
    table = tables.read_parquet(spark, path)
    inside = loads.in_window(F.col("timestamp"), start, end)
    assert table.count() == rows.count()
    assert table.where(inside & (F.col("status") == "OLD")).count() == 0
    assert table.where(~inside | F.col("timestamp").isNull()).where(F.col("status") != "OLD").count() == 0


def test_a_stopped_backfill_loses_no_rows(spark, sf0001, monkeypatch):
    path = scratch(spark, "stopped")
    rows = topic_rows(read_table(spark, sf0001, "order_records"))
    dated = loads.with_record_date(rows)
    tables.replace_partitions(dated, path, ["record_date"])
    start = dt.datetime(2026, 2, 1, 12, tzinfo=UTC)

    def stop(df, path, partition_by):
        tables.write_parquet(df.limit(0).drop("record_date"), f"{path}/record_date=2026-02-01")
        raise InterruptedError("stopped after the old rows of a day were deleted")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", stop)
        backfill_window(spark, rows, path, start, start + dt.timedelta(days=2))
    assert tables.read_parquet(spark, path, dated.schema).count() < rows.count()
    # The next backfill is of another window.
    backfill_window(spark, rows, path, start + dt.timedelta(days=9), start + dt.timedelta(days=10))
    assert bag(tables.read_parquet(spark, path, dated.schema).select(*dated.columns).collect()) == bag(dated.collect())


def test_daily_export_rerun_replaces_partitions(spark, folder):
    path = scratch(spark, "daily")
    rows = topic_rows(read_table(spark, folder, "order_records"), "plain")
    first = loads.export_by_day(spark, rows, path)
    n = first.count()
    assert loads.export_by_day(spark, rows, path).count() == n == rows.count()


def test_settings_checks(spark, sf0001):
    checks = {(r.config_id, r.list, r.name): r.problem for r in settings_reports.field_list_check(spark, sf0001).collect()}
    assert checks[(105, "include", " total")] == "unknown"
    assert checks[(114, "include", "status")] == "in_both" and checks[(114, "exclude", "status")] == "in_both"
    assert checks[(114, "exclude", "Attributes")] == "unknown"
    assert (103, "exclude", "tags") not in checks
    valid = {r.config_id: r for r in settings_reports.transform_config_validation(spark, sf0001).collect()}
    assert not valid[109].valid and not valid[111].valid and valid[106].writer == "mjson"
    assert valid[107].mode == "RELAXED" and valid[107].wrapper == "payload" and valid[104].wrapper is None
    assert valid[105].include_names == ["note", " total"]
    schema = settings_reports.output_schema_by_config(spark, sf0001)
    assert schema.where("config_id in (109, 111, 112)").count() == 0
    step2 = {r.field: r for r in schema.where("config_id = 114").collect()}
    assert step2["status"].encoded is False and step2["lines"].encoded and step2["attributes"].encoded


def test_stream_restart_loses_and_adds_nothing(spark, folder):
    base = scratch(spark, "stream")
    source, path, checkpoint = os.path.join(base, "src"), os.path.join(base, "out"), os.path.join(base, "ck")
    records = read_table(spark, folder, "order_records")
    halves = records.randomSplit([0.5, 0.5], seed=7)
    halves[0].repartition(3).write.parquet(os.path.join(source, "part=1"))
    schema = records.schema
    from rowform.sources.records import read_stream
    from rowform.streaming.runner import run_to_files

    def run():
        stream = read_stream(spark, source, schema, max_files_per_trigger=1).select(*schema.fieldNames())
        run_to_files(topic_rows(stream), path, checkpoint)

    run()
    halves[1].repartition(3).write.parquet(os.path.join(source, "part=2"))
    run()
    run()
    assert bag(spark.read.parquet(path).collect()) == bag(topic_rows(records).collect())


def test_stream_jobs_equal_batch_jobs(spark, folder):
    """Each stream job, run twice from one checkpoint, leaves the batch job's rows."""
    assert bag(streams.stream_value_to_table(spark, folder, runs=2).collect()) == bag(loads.topic_value_to_table(spark, folder).collect())
    assert bag(streams.stream_coordinate_dedupe_sink(spark, folder, runs=2).collect()) == bag(
        loads.coordinate_keyed_load(spark, folder).collect())
    assert bag(streams.stream_profile_upsert(spark, folder, runs=2).collect()) == bag(loads.profile_upsert_load(spark, folder).collect())
    assert bag(streams.stream_raw_passthrough(spark, folder, runs=2).collect()) == bag(loads.schemaless_topic_load(spark, folder).collect())
    union = loads.schema_version_union_load(spark, folder)
    assert bag(streams.stream_schema_change_restart(spark, folder, runs=2).collect()) == bag(union.collect())
    assert bag(streams.stream_telemetry_rows(spark, folder, runs=2).collect()) == bag(
        encodings.telemetry_value_rows(spark, folder).collect())
    routed = streams.stream_multi_topic_routing(spark, folder, runs=2)
    assert bag(routed.drop("dest_table").collect()) == bag(loads.topic_value_to_table(spark, folder).collect())
    assert routed.where(F.col("dest_table") != F.regexp_replace("topic", r"\.", "_")).count() == 0


def test_config_driven_load_matches_direct_encoding(spark, sf0001):
    from rowform.functions.encode import json_column

    report = settings_reports.config_driven_topic_load(spark, sf0001)
    assert report.where("connector in ('audit-sink', 'telemetry-keys', 'clicks-raw')").count() == 0
    records = read_table(spark, sf0001, "order_records")
    us = records.where("topic = 'shop.orders.us' and value is not null")
    both = report.where("connector = 'orders-both'")
    assert both.where("chain_position = 1").count() == 0
    assert sorted(r.field for r in both.select("field").distinct().collect()) == ["attributes", "lines", "shipping", "tags"]
    assert both.count() == us.count() * 4
    apac = records.where("topic = 'shop.orders.apac' and value is not null")
    value_type = apac.schema["value"].dataType
    expected = apac.select("partition", "offset", json_column(F.col("value.priority"), value_type["priority"],
                                                              "extended", "value").alias("text"))
    got = report.where("connector = 'orders-sink-apac' and field = 'priority'").select("partition", "offset", "text")
    assert bag(got.collect()) == bag(expected.collect())
    assert report.where("connector = 'orders-sink-apac' and field = 'tags'").count() == 0


def test_plain_decimal_text_matches_decimal_rules(spark, folder):
    got = {(r.partition, r.offset): r.credit_balance for r in encodings.plain_decimal(spark, folder).collect()}
    src = read_table(spark, folder, "profile_changes").select("partition", "offset", "value").collect()
    for r in src:
        text = got[(r.partition, r.offset)]
        if r.value is None:
            assert text is None
        elif r.value.credit_balance is None:
            assert text == "null"
        else:
            with localcontext(Context(prec=100)):
                assert text == str(r.value.credit_balance.quantize(Decimal(1).scaleb(-10)))


def test_dead_letters_are_the_balances_beyond_34_digits(spark, folder):
    got = {(r.partition, r.offset) for r in loads.typed_dead_letter(spark, folder).collect()}
    src = read_table(spark, folder, "profile_changes").select("partition", "offset", "value.credit_balance").collect()
    expected = set()
    for r in src:
        if r.credit_balance is not None:
            with localcontext(Context(prec=100)):
                digits = str(abs(r.credit_balance.scaleb(10).to_integral_exact())).rstrip("0")
            if len(digits) > 34:
                expected.add((r.partition, r.offset))
    assert got == expected


def test_schema_defaults_fill_nulls(spark, folder):
    rows = encodings.schema_defaults(spark, folder).collect()
    src = {(r.topic, r.partition, r.offset): r for r in read_table(spark, folder, "order_records").collect()}
    for r in rows:
        value = src[(r.topic, r.partition, r.offset)].value
        if value is None:
            assert r.status is None and r.lines is None
            continue
        assert r.status == (value.status if value.status is not None else "CREATED")
        assert r.is_gift == (value.is_gift if value.is_gift is not None else False)
        lines = json.loads(r.lines)
        if value.lines is None:
            assert lines is None
        else:
            for line, parsed in zip(value.lines, lines):
                assert (parsed is None) == (line is None)
                if line is not None:
                    assert parsed["qty"] == (line.qty if line.qty is not None else 1)
        shipping = json.loads(r.shipping)
        if value.shipping is not None:
            assert shipping["country"] == (value.shipping.country if value.shipping.country is not None else "ZZ")


def test_output_schema_by_config_matches_a_python_walk(spark, sf0001):
    from pyspark.sql import types as T

    configs = read_table(spark, sf0001, "transform_configs").collect()
    tables_by_prefix = {"shop.orders": "order_records", "crm.profiles": "profile_changes",
                        "iot.telemetry": "device_readings", "legacy": "raw_messages"}

    def table_of(topic):
        for prefix, name in tables_by_prefix.items():
            if topic == prefix or topic.startswith(prefix + "."):
                return name
        return None

    def names(text):
        out = []
        for item in (text or "").split(","):
            if item and item not in out:
                out.append(item)
        return out

    def valid(c):
        return c.side in ("key", "value") and (c.json_writer or "bson").lower() in ("bson", "mjson")

    runs = {}
    for c in configs:
        runs[c.connector] = runs.get(c.connector, True) and valid(c)
    expected = set()
    by_connector = {}
    for c in sorted(configs, key=lambda c: c.chain_position):
        by_connector.setdefault(c.connector, []).append(c)
    for connector, chain in by_connector.items():
        if not runs[connector]:
            continue
        state = {}
        for c in chain:
            payload = read_table(spark, sf0001, table_of(c.topic)).schema[c.side].dataType
            if not isinstance(payload, T.StructType):
                continue
            fields = state.setdefault(c.side, [(f.name, f.dataType.simpleString(),
                                                isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)))
                                               for f in payload.fields])
            inc, exc = names(c.include_field_names), names(c.exclude_field_names)
            new = []
            for pos, (name, dtype, nested) in enumerate(fields, start=1):
                encoded = (nested or name in inc) and name not in exc
                out_type = "string" if encoded else dtype
                expected.add((c.config_id, pos, name, out_type, encoded))
                new.append((name, out_type, nested and not encoded))
            state[c.side] = new
    got = {tuple(r) for r in settings_reports.output_schema_by_config(spark, sf0001).collect()}
    assert got == expected


def test_field_list_check_matches_a_python_walk(spark, sf0001):
    from pyspark.sql import types as T

    configs = read_table(spark, sf0001, "transform_configs").collect()
    tables_by_prefix = {"shop.orders": "order_records", "crm.profiles": "profile_changes",
                        "iot.telemetry": "device_readings", "legacy": "raw_messages"}
    expected = set()
    for c in configs:
        name = next(t for p, t in tables_by_prefix.items() if c.topic == p or c.topic.startswith(p + "."))
        payload = read_table(spark, sf0001, name).schema[c.side.lower()].dataType if c.side.lower() in ("key", "value") else None
        fields = ({f.name: isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) for f in payload.fields}
                  if isinstance(payload, T.StructType) else {})
        inc = [x for x in (c.include_field_names or "").split(",") if x]
        exc = [x for x in (c.exclude_field_names or "").split(",") if x]
        for which, items in (("include", inc), ("exclude", exc)):
            for item in set(items):
                if item not in fields:
                    problem = "unknown"
                elif item in inc and item in exc:
                    problem = "in_both"
                elif (which == "include" and fields[item]) or (which == "exclude" and not fields[item]):
                    problem = "no_effect"
                else:
                    continue
                expected.add((c.config_id, which, item, problem))
    got = {tuple(r) for r in settings_reports.field_list_check(spark, sf0001).collect()}
    assert got == expected


def test_width_quantiles_are_ordered_and_end_at_the_maximum(spark, sf0001):
    quantiles = {(r.source_table, r.column, r.dialect): r for r in topic_views.text_column_width_quantiles(spark, sf0001).collect()}
    maxima = {(r.source_table, r.column, r.dialect): r for r in topic_views.text_column_width_max(spark, sf0001).collect()}
    assert set(quantiles) == set(maxima)
    for key, q in quantiles.items():
        assert q.p50 <= q.p90 <= q.p99 <= q.p999 <= q.max_chars == maxima[key].max_chars
        assert q.texts == maxima[key].texts


def test_latest_rows_follow_deletions_revivals_and_older_replays(spark):
    path = scratch(spark, "latest")
    schema = T._parse_datatype_string("user_id long, email string, _offset long, gone boolean")

    def live(batch, rows):
        tables.append_batch(tables.latest(spark.createDataFrame(rows, schema), ["user_id"], ["_offset"]), path, batch)
        now = tables.read_latest(spark, path, schema, ["user_id"], ["_offset"], deleted="gone")
        return sorted((r.user_id, r.email) for r in now.collect())

    assert live(0, [(1, "a@x", 1, False), (2, "b@x", 2, False), (1, "a2@x", 3, False)]) == [(1, "a2@x"), (2, "b@x")]
    assert live(1, [(1, None, 4, True)]) == [(2, "b@x")]
    assert live(2, [(1, "a2@x", 3, False), (2, "b0@x", 0, False)]) == [(2, "b@x")]
    assert live(3, [(1, "a3@x", 5, False)]) == [(1, "a3@x"), (2, "b@x")]


def test_batch_appends_are_idempotent_per_batch_id(spark):
    path = scratch(spark, "batches")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    second = spark.createDataFrame([(3, "c")], "id int, s string")
    tables.append_batch(first, path, 0)
    tables.append_batch(second, path, 1)
    tables.append_batch(second, path, 1)
    assert sorted(tuple(r) for r in tables.read_batches(spark, path, first.schema).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_relational_tables_reject_nested_columns(spark):
    ok = spark.createDataFrame([(1, ["a"])], "id int, tags array<string>")
    assert tables.require_flat(ok) is ok
    for ddl in ("id int, s struct<a: int>", "id int, m map<string, int>", "id int, l array<struct<a: int>>"):
        with pytest.raises(TypeError):
            tables.require_flat(spark.createDataFrame([], ddl))


def test_null_tests_read_one_fixed_width_member():
    from pyspark.sql import types as T

    from rowform.sources.records import narrowed

    schema = T.StructType([
        T.StructField("key", T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])),
        T.StructField("value", T.StructType([T.StructField("tags", T.ArrayType(T.StringType()))])),
    ])
    cut = narrowed(schema, ("key", "value"))
    assert cut["key"].dataType.fieldNames() == ["n"]
    assert cut["value"].dataType == schema["value"].dataType

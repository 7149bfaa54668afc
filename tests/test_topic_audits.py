"""Missing offsets, payload types, sessions and account counts on rows written out."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rowform.functions.payloads import fitted, paths
from rowform.operators import offsets
from rowform.plans import streams, topic_audits
from rowform.sources import tables
from rowform.sources.workspace import run_folder
from tests.helpers import bag
from tests.test_reference_sql import duck

COORDINATES = "topic string, partition int, offset long"


def test_gaps_cross_blocks_and_ignore_copies(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 4)
    rows = [("a", 0, o) for o in (-3, -2, 1, 1, 2, 8, 9, 5_000_000_000)] + [("a", 1, 7), ("b", 0, 3), ("b", 0, 4)]
    found = offsets.offset_gaps(spark.createDataFrame(rows, COORDINATES), ["topic", "partition"])
    assert sorted(map(tuple, found.collect())) == [
        ("a", 0, -1, 0, 2), ("a", 0, 3, 7, 5), ("a", 0, 10, 4_999_999_999, 4_999_999_990)]


def test_bitmaps_know_every_offset(spark):
    rng = random.Random(5)
    near = [*range(-40, 40), 32_767, 32_768, 32_769, 1 << 40]
    held = {("a", p, o) for p in (0, 1) for o in rng.sample(near, 40)}
    asked = [(t, p, o) for t in "ab" for p in (0, 1) for o in near]
    bitmaps = offsets.offset_bitmaps(spark.createDataFrame(sorted(held) * 2, COORDINATES))
    found = offsets.without_held(spark.createDataFrame(asked, COORDINATES), bitmaps.union(bitmaps))
    assert sorted(map(tuple, found.collect())) == sorted(set(asked) - held)


def test_a_batch_reads_the_offsets_of_its_own_ranges_only(spark):
    path = run_folder(spark, "ranges-test") + "/table"
    row = lambda partition, offset: ("a", partition, offset, "x")
    frame = lambda *rows: spark.createDataFrame(rows, COORDINATES + ", note string")
    far = 1 << 33
    tables.insert_new(spark, path, frame(row(0, 1), row(0, far), row(1, 1), row(1, 1)), 0)
    batch = frame(row(0, far), row(1, far), row(1, far))
    plan = tables.held_offsets(spark, path, batch, 1)._jdf.queryExecution().executedPlan().toString()
    folders = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "0-256" in folders and "1-256" in folders and "0-0" not in folders
    for _ in range(2):  # the second time as after a stop
        tables.insert_new(spark, path, batch, 1)
        found = tables.read_batches(spark, path, batch.schema).collect()
        assert sorted(map(tuple, found)) == [row(0, 1), row(0, far), row(1, 1), row(1, far)]


def test_paths_and_types_of_payloads(spark):
    assert paths('{"a": [1, 2.0, {"b": null}], "A": "5", "ok": true}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[*]", "integer"), ("$.a[*]", "decimal"), ("$.a[*]", "object"), ("$.a[*].b", "null"),
        ("$.A", "string"), ("$.ok", "boolean")}
    for text in ("", "{", "{} {}", "NaN", "[1,]", "'a'", "[" * 200_000):
        assert paths(text) == {("$", "invalid")}
    assert paths("1e2") == {("$", "decimal")} and paths("-" + "9" * 9000) == {("$", "integer")}
    rows = [("t", 0, 1, "[1]"), ("t", 0, 1, "[1]"), ("t", 0, 2, "[2, 3]"), ("t", 0, 3, None), ("u", 0, 1, "")]
    found = topic_audits.payload_types(spark.createDataFrame(rows, COORDINATES + ", value string"))
    assert sorted(map(tuple, found.collect())) == [("t", "$", "array", 2), ("t", "$[*]", "integer", 2), ("u", "$", "invalid", 1)]


def test_payloads_fit_without_conversion():
    fields = {"page": "string", "ms": "bigint", "ok": "boolean"}
    assert fitted('{"page": " Ü ", "ms": 5, "ok": false, "more": {}}', fields) == {"page": " Ü ", "ms": 5, "ok": False}
    assert fitted(None, fields) == fitted('{"ms": null, "MS": "x"}', fields) == dict.fromkeys(fields)
    for text in ('{"ms": "5"}', '{"ms": 5.0}', '{"ms": 5e0}', '{"ms": true}', '{"ms": 9223372036854775808}', '{"ok": "true"}', '{"ok": 1}', '{"page": 1}', "[]", "", "{"):
        assert fitted(text, fields)["problem"]


def test_swapped_instants_swap_added_and_removed(spark, sf001):
    changes = topic_audits.profile_changes(spark, sf001)
    there = {r["user_id"]: r for r in topic_audits.snapshot_diff(changes, *topic_audits.SNAPSHOTS).collect()}
    back = {r["user_id"]: r for r in topic_audits.snapshot_diff(changes, *reversed(topic_audits.SNAPSHOTS)).collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there.keys() == back.keys() and {r["change"] for r in there.values()} == set(other)
    for user, row in there.items():
        assert back[user]["change"] == other[row["change"]] and back[user]["changed_fields"] == row["changed_fields"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accounts_are_counted_closely(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    found = {tuple(r)[:3]: r["accounts"] for r in topic_audits.active_accounts_by_span(spark, folder).collect()}
    exact = {tuple(r)[:3]: r[3] for r in duck(folder).execute(topic_audits.ACTIVE_ACCOUNTS_EXACTLY_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.1 * n) for k, n in exact.items())


def test_late_readings_join_sessions_in_any_split_into_batches(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 1, 5)
    rows = [(("iot.telemetry", 0, i), rng.choice(["d1", "d2"]), start + dt.timedelta(hours=rng.choice([0, 1, 24, 48, 49, 200, 224, 249, 400]), minutes=rng.choice([0, 0, 1]))) for i in range(40)]
    frame = lambda part: spark.createDataFrame(
        [(*c, (d,), t, (1,)) for c, d, t in part], COORDINATES + ", key struct<device_id:string>, timestamp timestamp, value struct<seq:int>")
    expected = set()
    for device in ("d1", "d2"):
        times = sorted(t for _, d, t in rows if d == device)
        groups = [[times[0]]]
        for before, now in zip(times, times[1:]):
            groups[-1].append(now) if now - before <= dt.timedelta(hours=24) else groups.append([now])
        expected |= {(device, g[0], g[-1], len(g)) for g in groups}
    rng.shuffle(rows)
    folder = run_folder(spark, "sessions-test")
    for batch, part in enumerate([rows[:12], rows[8:25], rows[20:]]):  # some records come twice
        for _ in range(1 + batch % 2):  # the second batch is repeated, as after a stop
            streams.follow_sessions(spark, folder, frame(part), batch)
    assert bag(streams.read_sessions(spark, folder + "/sessions").collect()) == bag(expected)

"""Child tables, the clustered archive and erasure: reruns, skipped files and what is left on disk."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowform.operators.flatten import payload_columns
from rowform.plans import structured_loads as loads
from rowform.plans.common import subject_hints
from rowform.sources import tables
from rowform.sources.records import read_table
from rowform.sources.workspace import run_folder
from tests.helpers import bag


def test_lines_rebuild_their_records_and_reruns_change_nothing(spark, sf0001):
    records = read_table(spark, sf0001, "order_records")
    folder = run_folder(spark, "lines-test")
    early = records.where("offset % 3 > 0")  # the second batch delivers these again
    loads.load_orders_with_lines(spark, early, folder, 0)
    for _ in range(2):
        lines = loads.load_orders_with_lines(spark, records, folder, 1).collect()
    orders = {tuple(r) for r in spark.read.parquet(folder + "/orders").select("topic", "partition", "offset").collect()}
    once = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in records.collect()}
    assert orders == once.keys() and spark.read.parquet(folder + "/orders").count() == len(once)
    rebuilt = {}
    for row in sorted(lines, key=lambda r: r["line_no"]):
        rebuilt.setdefault(tuple(row)[:3], []).append((row["sku"], row["qty"], row["unit_price"], row["options"] and json.loads(row["options"])))
    expected = {at: [tuple(line) if line else (None,) * 4 for line in value["lines"]] for at, value in once.items() if value and value["lines"]}
    assert rebuilt == expected


def test_the_archive_holds_every_record_and_lookups_skip_files(spark, sf001):
    archive = loads.clustered_order_archive(spark, sf001)
    held = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in archive.collect()}
    assert archive.count() == len(held)
    for version, name in enumerate(("order_records", "order_records_v2"), 1):
        records = read_table(spark, sf001, name)
        fields = records.schema["value"].dataType.fieldNames()
        hints = subject_hints(spark, sf001, "shop.orders-value", version)
        one_by_one = payload_columns(records, "value", "plain", include=fields, hints=hints)
        for row in records.select("topic", "partition", "offset", *one_by_one).collect():
            text = held[tuple(row)[:3]]
            assert (text is None) == (row["order_id"] is None)
            assert text is None or json.loads(text) == {f: json.loads(row[f]) for f in fields}
    files = [pq.ParquetFile(f).metadata for f in {name.removeprefix("file://") for name in archive.inputFiles()}]
    day = archive.agg(F.percentile_approx("timestamp", 0.4)).first()[0]
    account = archive.where("key_account_id <> 'AC-88000001'").agg(F.mode("key_account_id")).first()[0]
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    for column, value in (("key_account_id", account), ("timestamp", day)):
        at = files[0].schema.to_arrow_schema().names.index(column)
        known = [m.row_group(0).column(at).statistics for m in files if m.num_rows]
        reads = sum(plain(s.min) <= value <= plain(s.max) for s in known if s.has_min_max)
        assert 0 < reads < len(files) / 2 and all(s.has_min_max for s in known), (column, reads, len(files))


def test_erasure_leaves_no_trace_and_can_be_finished_after_a_stop(spark, sf001, monkeypatch):
    folder = run_folder(spark, "erasure-test")
    changes = read_table(spark, sf001, "profile_changes")
    schema = loads.write_history(changes, folder + "/history")
    before = spark.read.schema(schema).parquet(folder + "/history")
    assert before.count() == changes.count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "replace_partitions", stop)
        loads.erase_deleted_users(spark, folder + "/history", schema, folder + "/first")
    loads.erase_deleted_users(spark, folder + "/history", schema, folder + "/first")
    read = lambda: spark.read.schema(schema).parquet(folder + "/history").collect()
    after = read()
    erased = {r["user_id"] for r in spark.read.parquet(folder + "/first/touched").collect()}
    assert erased and 0 < len(after) < changes.count()
    left = {u for f in glob.glob(folder.removeprefix("file:") + "/history/**/*.parquet", recursive=True) for u in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()}
    assert left and not left & erased
    loads.erase_deleted_users(spark, folder + "/history", schema, folder + "/second")
    assert bag(read()) == bag(after)

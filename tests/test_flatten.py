"""Record to row: field choice, passthrough, tombstones, envelopes and plans."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.operators.flatten import chosen_fields, flatten, flatten_key, flatten_value, output_schema, split_names

SPOT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
READING = T.StructType([T.StructField(name, kind) for name, kind in {
    "seq": T.LongType(), "status": T.StringType(), "firmware": T.BinaryType(), "battery_mv": T.ShortType(),
    "samples": T.ArrayType(T.FloatType()), "humidity": T.DoubleType(), "day": T.DateType(),
    "location": T.StructType([T.StructField("site", T.StringType()), T.StructField("alt_m", T.FloatType()), T.StructField("at", SPOT)]),
    "uptime": T.MapType(T.DateType(), T.IntegerType()),
}.items()])
READING_ROW = (5_000_000_017, "ok", b"\x00\xfe", 3_710, [21.5, None], 81.25, dt.date(2026, 2, 3),
               ("roof", None, (60.5, 22.25)), {dt.date(2026, 2, 2): 1440})
NESTED = ["samples", "location", "uptime"]


def telemetry(spark, payload, side="value", payload_type=READING):
    """One record whose ``side`` is the payload; the other side is text."""
    types = {"key": T.StringType(), "value": T.StringType(), side: payload_type}
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("offset", T.LongType()),
                           *[T.StructField(name, types[name]) for name in ("key", "value")]])
    return spark.createDataFrame([("iot.telemetry", 17, payload, "dev-7") if side == "key" else ("iot.telemetry", 17, "dev-7", payload)], schema)


def test_split_names_is_verbatim():
    assert split_names("a, b,,a") == ["a", " b"]
    assert split_names(None) == [] and split_names(["x", "x"]) == ["x"]


def test_chosen_fields_rule():
    assert chosen_fields(READING) == NESTED
    assert chosen_fields(READING, include="stat,seq", exclude="uptime,Samples") == ["seq", "samples", "location"]
    assert chosen_fields(READING, include="day,location", exclude="location") == ["samples", "day", "uptime"]
    kept = output_schema(READING, exclude="location")
    assert kept["location"] == READING["location"] and kept["uptime"] == T.StructField("uptime", T.StringType(), False)


@pytest.mark.parametrize("flatten_side", [flatten_key, flatten_value])
def test_a_reading_on_either_side(spark, flatten_side):
    side, other = ("key", "value") if flatten_side is flatten_key else ("value", "key")
    df = telemetry(spark, READING_ROW, side)
    out = flatten_side(df, exclude="uptime").first()
    assert (out["topic"], out["offset"], out[other]) == ("iot.telemetry", 17, "dev-7")
    assert out[side].asDict() == dict(zip(READING.fieldNames(), READING_ROW)) | {
        "samples": '{"samples": [21.5, null]}',
        "location": '{"location": {"site": "roof", "alt_m": null, "at": {"lat": 60.5, "lon": 22.25}}}'}
    out = flatten_side(df, "plain", include="seq,day,firmware").first()[side]
    assert (out["seq"], out["day"], out["firmware"], out["uptime"]) == ("5000000017", '"2026-02-03"', '"AP4="', '{"2026-02-02":1440}')
    assert out["battery_mv"] == 3_710 and out["status"] == "ok"


@pytest.mark.parametrize("flatten_side", [flatten_key, flatten_value])
def test_a_deletion_is_not_a_reading_of_nulls(spark, flatten_side):
    side = "key" if flatten_side is flatten_key else "value"
    assert flatten_side(telemetry(spark, None, side)).first()[side] is None
    nulls = telemetry(spark, (None,) * len(READING), side)
    for dialect, text in (("relaxed", '{{"{}": null}}'), ("plain", "null")):
        assert flatten_side(nulls, dialect).first()[side].asDict() == {
            name: text.format(name) if name in NESTED else None for name in READING.fieldNames()}


def test_schemaless_payload_passes_through(spark):
    df = spark.createDataFrame([("t", '{"k": 69}')], "topic string, value string")
    assert flatten_value(df).collect() == df.collect()
    with pytest.raises(TypeError):
        flatten_value(spark.createDataFrame([("t", 1)], "topic string, value int"))


def test_whole_row_payload(spark):
    df = spark.createDataFrame([(9, [("bolt", 4), ("nut", None)])], "box int, parts array<struct<part:string,count:int>>")
    assert flatten(df, "plain").first() == Row(box=9, parts='[{"part":"bolt","count":4},{"part":"nut","count":null}]')
    assert flatten(df, "extended").first()["parts"] == (
        '{"parts": [{"part": "bolt", "count": {"$numberInt": "4"}}, {"part": "nut", "count": null}]}')


def test_time_of_day_survives_an_earlier_step(spark):
    times = T.StructType([T.StructField("opens", T.IntegerType(), metadata={"logicalType": "time-millis"}), READING["samples"]])
    df = telemetry(spark, (11_655_000, [0.5]), payload_type=times)
    assert flatten_value(flatten_value(df), "plain", include="opens").first()["value"]["opens"] == '"03:14:15"'


def test_defaults_are_read_by_type(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType())] + [
        T.StructField(name, T.DataType.fromDDL(ddl), metadata={"default": default, **more}) for name, ddl, default, more in [
            ("day", "date", "19226", {}), ("at", "timestamp", "1661138055000", {}),
            ("fine", "timestamp", "1661138055000001", {"logicalType": "timestamp-micros"}),
            ("raw", "binary", r'"\u00ff\u0001"', {}), ("cost", "decimal(8,2)", r'"\u0004\u00d2"', {}),
            ("debt", "decimal(8,2)", r'"\u00ff"', {}), ("none", "array<int>", "[]", {}), ("some", "array<int>", "[1, null]", {}),
            ("tags", "map<string,int>", '{"a": 1}', {}), ("spot", "struct<x:int,y:string>", '{"x": 4, "y": "b"}', {})]])
    df = spark.createDataFrame([(1,) + (None,) * 10], schema)
    kept = flatten(df, "plain", exclude="none,some,tags,spot").first()
    assert str(kept["day"]) == "2022-08-22" and bytes(kept["raw"]) == b"\xff\x01"
    assert str(kept["cost"]) == "12.34" and str(kept["debt"]) == "-0.01"
    assert kept["none"] == [] and kept["some"] == [1, None] and kept["tags"] == {"a": 1} and kept["spot"] == Row(x=4, y="b")
    text = flatten(df, "plain", include="at,fine").first()
    assert text["at"] == text["fine"] == '"2022-08-22T03:14:15Z"'
    assert (text["none"], text["spot"]) == ("[]", '{"x":4,"y":"b"}')


def test_second_pass_encodes_included_fields_again(spark):
    once = flatten_value(telemetry(spark, READING_ROW), include="battery_mv")
    twice = flatten_value(once, include="battery_mv").first()["value"]
    assert twice["location"] == once.first()["value"]["location"]
    assert json.loads(twice["battery_mv"]) == {"battery_mv": '{"battery_mv": 3710}'}


def test_odd_field_names(spark):
    schema = T.StructType([T.StructField("a.b", T.ArrayType(T.IntegerType())), T.StructField("we`ird name", T.IntegerType())])
    df = spark.createDataFrame([([1], 2)], schema)
    out = flatten(df, "plain", include="we`ird name").first()
    assert out["a.b"] == "[1]" and out["we`ird name"] == "2"
    payload = spark.createDataFrame([((([1], 2)),)], T.StructType([T.StructField("value", schema)]))
    assert flatten_value(payload, include="we`ird name").first()["value"]["a.b"] == '{"a.b": [1]}'


def test_plan_is_one_narrow_projection(spark, tmp_path):
    path = str(tmp_path / "records")
    telemetry(spark, READING_ROW).write.parquet(path)
    df = flatten_value(spark.read.parquet(path), "plain").where(F.col("offset") == 17).select("offset", "value.location")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(offset), EqualTo(offset,17)]" in plan
    assert "samples" not in plan.split("ReadSchema:")[1].split("\n")[0]

"""Plain dialect: compact untyped JSON, one value at a time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.decode import from_extended_json
from rowform.functions.encode import json_column
from rowform.functions.hints import Hints, default_literal


def plain(spark, dtype, values, hints=None):
    schema = T.StructType([T.StructField("f", dtype)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    field = schema["f"]
    return [r[0] for r in df.select(json_column(F.col("f"), field, "plain", hints=hints)).collect()]


def test_scalars(spark):
    assert plain(spark, T.BooleanType(), [None, True]) == ["null", "true"]
    for t in (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()):
        assert plain(spark, t, [-7]) == ["-7"]
    assert plain(spark, T.FloatType(), [21.6]) == ["21.6"]
    assert plain(spark, T.DoubleType(), [81.25, -0.0]) == ["81.25", "-0.0"]
    assert plain(spark, T.StringType(), ["SKU-9"]) == ['"SKU-9"']


def test_string_escapes_parse_back_exactly(spark):
    # Made-up text with quotes, backslashes, control characters and emoji.
    texts = ['say "hi"', "back\\slash", "line\nbreak\ttab\x01", "emoji 🎉 ünïcödé", "", "x" * 20000]
    assert [json.loads(t) for t in plain(spark, T.StringType(), texts)] == texts


def test_binary_is_unbroken_padded_base64(spark):
    out = plain(spark, T.BinaryType(), [bytes([4, 2]), bytes([0, 255, 16]), b"", bytes(range(100)), None])
    assert out[:3] == ['"BAI="', '"AP8Q"', '""']
    assert "\n" not in out[3] and "\r" not in out[3]
    assert out[4] == "null"


def test_struct_array_map(spark):
    line = T.DataType.fromDDL("struct<sku:string,qty:int,gift:boolean>")
    assert plain(spark, line, [("A-1", 2, None), (None, None, None), None]) == [
        '{"sku":"A-1","qty":2,"gift":null}', '{"sku":null,"qty":null,"gift":null}', "null"]
    assert plain(spark, T.ArrayType(T.StringType()), [["new", None, ""], [], None]) == ['["new",null,""]', "[]", "null"]
    out = plain(spark, T.MapType(T.StringType(), T.StringType()), [{"Colour": "red", "colour": None}, {}])
    assert json.loads(out[0]) == {"Colour": "red", "colour": None} and out[1] == "{}"


def test_timestamp_keys_within_a_millisecond_stay_apart(spark):
    df = spark.sql("""SELECT map(timestamp'2022-08-22 03:00:00.0015', 0, timestamp'2022-08-22 03:00:00.0019', 1,
                                 timestamp'2022-08-22 03:00:00.002', 2) AS f
                      UNION ALL SELECT map_from_arrays(array(), array()) UNION ALL SELECT NULL""")
    out = [r[0] for r in df.select(json_column(F.col("f"), df.schema["f"], "plain")).collect()]
    assert out == ['{"2022-08-22T03:00:00.001500Z":0,"2022-08-22T03:00:00.001900Z":1,"2022-08-22T03:00:00.002Z":2}', "{}", "null"]


def test_zone_free_timestamps_keep_their_clock_in_any_session_zone(spark):
    # Noon, an hour that New York skips in spring, one that it has twice in autumn, and a time before 1970.
    clocks = [dt.datetime(2026, 1, 5, 12), dt.datetime(2022, 3, 13, 2, 30), dt.datetime(2022, 11, 6, 1, 30), dt.datetime(1960, 1, 1, 0, 0, 0, 5000)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(c,) for c in clocks], T.StructType([T.StructField("f", T.TimestampNTZType())]))
        text = df.select(json_column(F.col("f"), df.schema["f"], "extended").alias("t"))
        assert [r[0] for r in text.select(from_extended_json(F.col("t"), T.TimestampNTZType(), "f")).collect()] == clocks
        for clock in clocks:
            millis = int((clock - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            for hint in ({"default": str(millis)}, {"default": str(millis * 1000), "logicalType": "timestamp-micros"}):
                assert spark.range(1).select(default_literal(T.TimestampNTZType(), Hints({"f": hint}), "f")).first()[0] == clock
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_map_keys_are_key_text(spark):
    out = plain(spark, T.MapType(T.IntegerType(), T.LongType()), [{2: 1, 10: 3_000_000_000}])
    assert json.loads(out[0]) == {"2": 1, "10": 3_000_000_000}
    out = plain(spark, T.MapType(T.DateType(), T.IntegerType()), [{dt.date(2022, 8, 22): 1}])
    assert json.loads(out[0]) == {"2022-08-22": 1}
    nested = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))
    assert json.loads(plain(spark, nested, [{"a": {"b": 1.5}}])[0]) == {"a": {"b": 1.5}}


def test_deep_nesting(spark):
    dtype = T.DataType.fromDDL("struct<crate:string,inside:struct<slots:array<int>,seal:binary>,shelves:map<int,struct<load:int>>>")
    row = ("K-7", ([12, 0], b"\x01\x02"), {5: (90,), 6: (None,)})
    assert json.loads(plain(spark, dtype, [row])[0]) == {
        "crate": "K-7", "inside": {"slots": [12, 0], "seal": "AQI="}, "shelves": {"5": {"load": 90}, "6": {"load": None}}}


def test_decimal_is_exact_at_column_scale(spark):
    assert plain(spark, T.DecimalType(10, 2), [Decimal("4.2")]) == ["4.20"]
    big = T.DecimalType(38, 10)
    values = [Decimal(0), Decimal("12.5"), Decimal("-0.0000012345"), Decimal("0.0000000123"),
              Decimal("1234567890123456789012345678.1234567891")]
    assert plain(spark, big, values) == ["0E-10", "12.5000000000", "-0.0000012345", "1.23E-8",
                                         "1234567890123456789012345678.1234567891"]


def test_date(spark):
    assert plain(spark, T.DateType(), [dt.date(2022, 8, 22), dt.date(1899, 12, 31), None]) == [
        '"2022-08-22"', '"1899-12-31"', "null"]


def test_time_millis(spark):
    hints = Hints({"f": {"logicalType": "time-millis"}})
    assert plain(spark, T.IntegerType(), [11655000, 45240000, 45296120, None], hints) == [
        '"03:14:15"', '"12:34"', '"12:34:56.120"', "null"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_is_utc_millis_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        utc = dt.timezone.utc
        values = [
            dt.datetime(2022, 8, 22, 3, 14, 15, tzinfo=utc),
            dt.datetime(2026, 1, 5, 0, 51, 19, 167900, tzinfo=utc),
            dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=utc),
            dt.datetime(2022, 11, 6, 6, 30, tzinfo=utc),
        ]
        assert plain(spark, T.TimestampType(), values) == [
            '"2022-08-22T03:14:15Z"', '"2026-01-05T00:51:19.167Z"', '"1969-12-31T23:59:59.999Z"',
            '"2022-11-06T06:30:00Z"']
        ntz = plain(spark, T.TimestampNTZType(), [dt.datetime(2022, 3, 13, 2, 30, 0, 120000)])
        assert ntz == ['"2022-03-13T02:30:00.120Z"']
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_non_finite_floats_are_quoted(spark):
    out = plain(spark, T.DoubleType(), [float("nan"), float("inf"), float("-inf")])
    assert out == ['"NaN"', '"Infinity"', '"-Infinity"']


def test_defaults_fill_nulls_at_any_depth(spark):
    dtype = T.StructType([T.StructField("qty", T.IntegerType()), T.StructField("sku", T.StringType())])
    hints = Hints({"f.qty": {"default": "1"}})
    out = plain(spark, T.ArrayType(dtype), [[(None, "a"), None, (3, None)], None], hints)
    assert json.loads(out[0]) == [{"qty": 1, "sku": "a"}, None, {"qty": 3, "sku": None}]
    assert out[1] == "null"


def test_errors_are_raised_when_the_plan_is_built(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("A", T.IntegerType())])
    with pytest.raises(TypeError, match="differ only by case"):
        json_column(F.col("f"), T.StructField("f", schema), "plain")
    with pytest.raises(TypeError, match="interval"):
        json_column(F.col("f"), T.StructField("f", T.DayTimeIntervalType()), "plain")
    with pytest.raises(TypeError, match="map key"):
        json_column(F.col("f"), T.StructField("f", T.MapType(T.ArrayType(T.IntegerType()), T.IntegerType())), "plain")
    with pytest.raises(ValueError, match="unknown dialect"):
        json_column(F.col("f"), T.StructField("f", T.IntegerType()), "RELAXED")


def test_binary_map_keys_are_base64(spark):
    out = plain(spark, T.MapType(T.BinaryType(), T.IntegerType()), [{bytes([4, 2]): 1}])
    assert json.loads(out[0]) == {"BAI=": 1}


def test_texts_that_look_like_separators_or_instants(spark):
    texts = ['a": "b', "2022-08-22T03:14:15.000Z", "x, y", "[1]"]
    assert [json.loads(t) for t in plain(spark, T.StringType(), texts)] == texts
    array_text = plain(spark, T.ArrayType(T.StringType()), [texts])[0]
    assert json.loads(array_text) == texts


def test_exponent_doubles_are_valid_json_numbers(spark):
    out = plain(spark, T.DoubleType(), [1e7, 1e-4, 1.5e300, 5e-324])
    assert [json.loads(t) for t in out] == [1e7, 1e-4, 1.5e300, 5e-324]

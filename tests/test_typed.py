"""Typed dialect: one-member documents in relaxed, extended and shell mode."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.encode import json_column
from rowform.functions.hints import Hints
from rowform.functions.typed import decimal_fits

UTC = dt.timezone.utc


def typed(spark, dtype, values, mode="relaxed", wrapper=None, name="f", hints=None):
    schema = T.StructType([T.StructField(name, dtype)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(json_column(F.col(name), schema[name], mode, wrapper, hints)).collect()]


def test_one_member_documents(spark):
    coupons = T.DataType.fromDDL("array<struct<code:string,percent_off:decimal(5,2),uses:smallint,days:array<int>>>")
    issued = [[("SPRING", Decimal("12.5"), 40, [1, 7]), None]]
    assert typed(spark, coupons, issued, name="coupons") == [
        '{"coupons": [{"code": "SPRING", "percent_off": {"$numberDecimal": "12.50"}, "uses": 40, "days": [1, 7]}, null]}']
    assert typed(spark, coupons, issued, "extended", wrapper="text", name="coupons") == [
        '{"text": [{"code": "SPRING", "percent_off": {"$numberDecimal": "12.50"}, "uses": {"$numberInt": "40"}, '
        '"days": [{"$numberInt": "1"}, {"$numberInt": "7"}]}, null]}']
    assert typed(spark, T.LongType(), [-9_000_000_000], "extended", name="points") == ['{"points": {"$numberLong": "-9000000000"}}']
    assert typed(spark, T.StringType(), ["A-1"], wrapper="", name="sku") == ['{"sku": "A-1"}']


def test_nulls(spark):
    for mode in ("relaxed", "extended", "shell"):
        assert typed(spark, T.ArrayType(T.StringType()), [None, [None, "a"], []], mode, name="tags") == [
            '{"tags": null}', '{"tags": [null, "a"]}', '{"tags": []}']


def test_numbers_per_mode(spark):
    assert typed(spark, T.IntegerType(), [42], "extended") == ['{"f": {"$numberInt": "42"}}']
    assert typed(spark, T.IntegerType(), [42], "shell") == ['{"f": 42}']
    assert typed(spark, T.LongType(), [2147483647, 2147483648, -2147483649], "shell") == [
        '{"f": NumberLong(2147483647)}', '{"f": NumberLong("2147483648")}', '{"f": NumberLong("-2147483649")}']
    assert typed(spark, T.FloatType(), [3.14]) == ['{"f": 3.140000104904175}']
    assert typed(spark, T.DoubleType(), [2.0, -0.0], "extended") == [
        '{"f": {"$numberDouble": "2.0"}}', '{"f": {"$numberDouble": "-0.0"}}']
    nan = [float("nan"), float("inf"), float("-inf")]
    assert typed(spark, T.DoubleType(), nan) == [
        '{"f": {"$numberDouble": "NaN"}}', '{"f": {"$numberDouble": "Infinity"}}', '{"f": {"$numberDouble": "-Infinity"}}']
    assert typed(spark, T.DoubleType(), nan, "shell") == ['{"f": NaN}', '{"f": Infinity}', '{"f": -Infinity}']


def test_decimals(spark):
    assert typed(spark, T.DecimalType(10, 2), [Decimal("4.2")]) == ['{"f": {"$numberDecimal": "4.20"}}']
    assert typed(spark, T.DecimalType(10, 2), [Decimal("4.2")], "shell") == ['{"f": NumberDecimal("4.20")}']
    wide = T.DecimalType(38, 10)
    values = [Decimal("1234567890123456789012345678.1234560000"), Decimal("1234567890123456789012345678.1234567800"),
              Decimal(0)]
    with pytest.raises(Exception, match="field 'f': more than 34 significant digits"):
        typed(spark, wide, values)
    out = typed(spark, wide, [values[0], values[2]])
    assert out[0] == '{"f": {"$numberDecimal": "1234567890123456789012345678.123456"}}'
    assert out[1] == '{"f": {"$numberDecimal": "0E-10"}}'
    df = spark.createDataFrame([(v,) for v in values + [None]], T.StructType([T.StructField("d", wide)]))
    assert [r[0] for r in df.select(decimal_fits(F.col("d"), wide)).collect()] == [True, False, True, True]


def test_bytes(spark):
    assert typed(spark, T.BinaryType(), [bytes([4, 2]), b""]) == [
        '{"f": {"$binary": {"base64": "BAI=", "subType": "00"}}}', '{"f": {"$binary": {"base64": "", "subType": "00"}}}']
    assert typed(spark, T.BinaryType(), [bytes([4, 2])], "shell") == ['{"f": new BinData(0, "BAI=")}']


def test_dates_and_times(spark):
    ts = [dt.datetime(2022, 8, 22, 3, 14, 15, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=UTC),
          dt.datetime(1960, 1, 1, tzinfo=UTC)]
    assert typed(spark, T.TimestampType(), ts) == [
        '{"f": {"$date": "2022-08-22T03:14:15Z"}}', '{"f": {"$date": {"$numberLong": "-1"}}}',
        '{"f": {"$date": {"$numberLong": "-315619200000"}}}']
    assert typed(spark, T.TimestampType(), ts[:1], "extended") == ['{"f": {"$date": {"$numberLong": "1661138055000"}}}']
    assert typed(spark, T.TimestampType(), ts, "shell") == [
        '{"f": ISODate("2022-08-22T03:14:15.000Z")}', '{"f": ISODate("1969-12-31T23:59:59.999Z")}',
        '{"f": ISODate("1960-01-01T00:00:00.000Z")}']
    assert typed(spark, T.DateType(), [dt.date(2022, 8, 22)]) == ['{"f": {"$date": "2022-08-22T00:00:00Z"}}']
    hints = Hints({"f": {"logicalType": "time-millis"}})
    assert typed(spark, T.IntegerType(), [11655000], hints=hints) == ['{"f": {"$date": "1970-01-01T03:14:15Z"}}']


def test_maps_are_documents(spark):
    pref = T.StructType([T.StructField("enabled", T.BooleanType()), T.StructField("level", T.IntegerType())])
    out = typed(spark, T.MapType(T.StringType(), pref), [{"email": (True, 2), "sms": None}, {}, None], "extended",
                name="preferences")
    assert json.loads(out[0]) == {"preferences": {"email": {"enabled": True, "level": {"$numberInt": "2"}}, "sms": None}}
    assert out[1:] == ['{"preferences": {}}', '{"preferences": null}']


def test_texts_that_look_like_separators_keep_their_value(spark):
    texts = ['a": "b', "2022-08-22T03:14:15.000Z", 'quote " and \\ backslash']
    for mode in ("relaxed", "extended", "shell"):
        out = typed(spark, T.ArrayType(T.StringType()), [texts], mode, name="tags")
        assert json.loads(out[0]) == {"tags": texts}


def test_exponent_doubles_in_relaxed_and_extended(spark):
    out = typed(spark, T.DoubleType(), [1e7, 1e-4])
    assert [json.loads(t)["f"] for t in out] == [1e7, 1e-4]
    ext = typed(spark, T.DoubleType(), [1e7], "extended")
    assert float(json.loads(ext[0])["f"]["$numberDouble"]) == 1e7


def test_scalar_arrays(spark):
    assert typed(spark, T.ArrayType(T.BooleanType()), [[True, None, False]], name="a") == ['{"a": [true, null, false]}']
    assert typed(spark, T.ArrayType(T.IntegerType()), [[1, None]], "shell", name="a") == ['{"a": [1, null]}']
    assert typed(spark, T.ArrayType(T.IntegerType()), [[1]], "extended", name="a") == ['{"a": [{"$numberInt": "1"}]}']
    assert typed(spark, T.ArrayType(T.LongType()), [[3_000_000_000]], name="a") == ['{"a": [3000000000]}']
    assert typed(spark, T.ArrayType(T.LongType()), [[1]], "shell", name="a") == ['{"a": [NumberLong(1)]}']

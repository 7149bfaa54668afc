"""Jobs on tables that hold nested fields as typed JSON text already.

The topic is not needed any more: the text is parsed with the declared types
of the fields, which gives back the nested values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.decode import from_parsed, parse_typed
from rowform.functions.encode import json_column
from rowform.plans.loads import load_table, topic_value_to_table
from rowform.plans.topic_views import log_compaction_view
from rowform.sources.records import COORDINATES
from rowform.sources.workspace import join, run_folder

#: Types of the order fields that the orders table holds as text.
ORDER_TEXT_TYPES = {
    "lines": "array<struct<sku:string,qty:int,unit_price:decimal(10,2),options:map<string,string>>>",
    "shipping": "struct<recipient:string,street:string,city:string,postcode:string,country:string,geo:struct<lat:double,lon:double>>",
    "attributes": "map<string,string>",
    "tags": "array<string>",
}


def read_back(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace relaxed texts by ``struct<stored: boolean, value>``; ``stored`` is false for a NULL text."""
    parsed = table.withColumns({
        name: F.struct(F.col(name).isNotNull().alias("stored"),
                       parse_typed(F.col(name), T.DataType.fromDDL(ddl), name, relaxed=True).alias("value"))
        for name, ddl in types.items()
    })
    return parsed.withColumns({
        name: F.struct(F.col(name)["stored"].alias("stored"),
                       from_parsed(F.col(name)["value"], T.DataType.fromDDL(ddl), name, relaxed=True).alias("value"))
        for name, ddl in types.items()
    })


def as_plain_text(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Rewrite relaxed texts as the plain writer gives them; NULL texts stay NULL."""
    return read_back(table, types).withColumns({
        name: F.when(F.col(name)["stored"],
                     json_column(F.col(name)["value"], T.StructField(name, T.DataType.fromDDL(ddl)), "plain"))
        for name, ddl in types.items()
    })


def sink_table_writer_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored orders table moved from typed to plain text, without reading the topic again."""
    migrated = as_plain_text(topic_value_to_table(spark, data_dir), ORDER_TEXT_TYPES)
    return load_table(spark, migrated, join(run_folder(spark, "sink_table_writer_migration"), "orders"))


def article_totals(orders: DataFrame) -> DataFrame:
    """Orders, units and exact revenue per currency and article from the text column ``lines``.

    An order's first line of an article carries the mark that counts the
    order, so no shuffle by order is needed.
    """
    lines = read_back(orders.select("currency", "lines"), {"lines": ORDER_TEXT_TYPES["lines"]})
    present = lines.select("currency", F.filter(F.col("lines")["value"], lambda line: line.isNotNull()).alias("lines"))
    marked = F.transform("lines", lambda line, i: F.struct(
        line["sku"].alias("sku"), line["qty"].alias("qty"), line["unit_price"].alias("unit_price"),
        (~F.exists(F.slice("lines", 1, i), lambda before: before["sku"].eqNullSafe(line["sku"]))).alias("first")))
    amount = F.col("qty").cast("decimal(10,0)") * F.col("unit_price")
    return present.select("currency", F.inline(marked)).groupBy("currency", "sku").agg(
        F.count_if("first").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def sku_revenue_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per currency and article over the latest state of every order that is not deleted."""
    latest = log_compaction_view(spark, data_dir).select(*COORDINATES)
    stored = topic_value_to_table(spark, data_dir).select(*COORDINATES, "currency", "lines")
    return article_totals(stored.join(latest, list(COORDINATES)).dropDuplicates(list(COORDINATES)))

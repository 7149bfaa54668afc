"""Stored record-to-row settings: validation, resolution and what they produce.

A settings table has one row per transform step (``config_id``,
``connector``, ``topic``, ``side``, ``json_writer``, ``output_mode``,
``string_field_name``, ``include_field_names``, ``exclude_field_names``,
``chain_position``). These functions read it as the transform reads its
configuration, as Spark expressions over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.operators.flatten import NESTED_TYPES
from rowform.sources.records import TOPIC_FAMILIES

WRITERS = ("bson", "mjson")
SIDES = ("key", "value")
TYPED_MODES = ("RELAXED", "EXTENDED", "SHELL")


def name_list(text: Column) -> Column:
    """Comma list as the transform reads it: not trimmed, empty items and later repeats dropped."""
    items = F.split(F.coalesce(text, F.lit("")), ",", -1)
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def resolve_settings(configs: DataFrame) -> DataFrame:
    """One row per setting row with its validity and resolved writer options."""
    writer = F.lower(F.coalesce(F.col("json_writer"), F.lit("bson")))
    side_ok = F.col("side").isin(*SIDES)
    writer_ok = writer.isin(*WRITERS)
    valid = side_ok & writer_ok
    bson = writer == "bson"
    mode = F.when(F.col("output_mode").isin(*TYPED_MODES), F.col("output_mode")).otherwise(F.lit("RELAXED"))
    wrapper = F.when(F.col("string_field_name") != "", F.col("string_field_name"))
    problem = F.concat_ws(
        "; ",
        F.when(~side_ok, F.concat(F.lit("side must be key or value, got "), F.coalesce(F.col("side"), F.lit("null")))),
        F.when(~writer_ok, F.concat(F.lit("unknown JSON writer "), F.col("json_writer"))),
    )
    return configs.select(
        "config_id",
        valid.alias("valid"),
        F.when(valid, F.col("side")).alias("side"),
        F.when(valid, writer).alias("writer"),
        F.when(valid & bson, mode).alias("mode"),
        F.when(valid & bson, wrapper).alias("wrapper"),
        name_list(F.col("include_field_names")).alias("include_names"),
        name_list(F.col("exclude_field_names")).alias("exclude_names"),
        F.when(~valid, problem).alias("problem"),
    )


def dialect_of(writer: str, mode: str | None) -> str:
    """The dialect of a resolved writer and mode."""
    return "plain" if writer == "mjson" else (mode or "RELAXED").lower()


def family_column(topic: Column) -> Column:
    """The record-table family of a topic, as in ``TOPIC_FAMILIES``."""
    expr = None
    for fam in TOPIC_FAMILIES:
        cond = (topic == fam.prefix) | topic.startswith(fam.prefix + ".")
        expr = F.when(cond, F.lit(fam.prefix)) if expr is None else expr.when(cond, F.lit(fam.prefix))
    return expr


def declared_fields(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """Top-level payload fields per family and side, from the tables' declared schemas.

    ``schemas`` maps a family prefix to its record table's schema. Only the
    schemas' fields become rows, so the frame is as wide as the schemas.
    Schemaless sides (text payloads) give no rows.
    """
    rows = []
    for family, schema in schemas.items():
        for side in SIDES:
            payload = schema[side].dataType if side in schema.fieldNames() else None
            if not isinstance(payload, T.StructType):
                continue
            for pos, f in enumerate(payload.fields, start=1):
                rows.append((family, side, pos, f.name, f.dataType.simpleString(), isinstance(f.dataType, NESTED_TYPES)))
    schema = T.StructType([
        T.StructField("family", T.StringType()), T.StructField("side", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("field", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("nested", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def runnable_connectors(resolved: DataFrame, configs: DataFrame) -> DataFrame:
    """Connectors whose every setting row is valid."""
    return (configs.select("config_id", "connector").join(resolved.select("config_id", "valid"), "config_id")
            .groupBy("connector").agg(F.bool_and("valid").alias("runs")))


def output_schemas(configs: DataFrame, fields: DataFrame) -> DataFrame:
    """Output payload schema of every step of every runnable connector.

    A step reads its side's payload as earlier steps of the connector left
    it. A nested field is encoded by the first step on its side that does not
    exclude it and is a string from then on; an included field is encoded by
    every step that includes and does not exclude it.
    """
    resolved = resolve_settings(configs)
    runs = runnable_connectors(resolved, configs).where("runs")
    steps = (
        configs.join(runs, "connector", "left_semi")
        .join(resolved.select("config_id", "include_names", "exclude_names"), "config_id")
        .withColumn("family", family_column(F.col("topic")))
    )
    per_field = steps.join(fields, ["family", "side"])
    included = F.array_contains("include_names", F.col("field"))
    excluded = F.array_contains("exclude_names", F.col("field"))
    earlier = Window.partitionBy("connector", "side", "field").orderBy("chain_position").rowsBetween(
        Window.unboundedPreceding, -1)
    passed_unexcluded = F.coalesce(F.max((~excluded).cast("int")).over(earlier), F.lit(0)) > 0
    staged = per_field.withColumn("still_nested", F.col("nested") & ~passed_unexcluded)
    staged = staged.withColumn("encoded", (F.col("still_nested") | included) & ~excluded)
    encoded_before = F.coalesce(F.max(F.col("encoded").cast("int")).over(earlier), F.lit(0)) > 0
    return staged.select(
        "config_id",
        F.col("position").cast("int").alias("position"),
        "field",
        F.when(F.col("encoded") | encoded_before, F.lit("string")).otherwise(F.col("data_type")).alias("data_type"),
        "encoded",
    )


def field_list_problems(configs: DataFrame, fields: DataFrame) -> DataFrame:
    """Include and exclude items that name no field, sit in both lists, or do nothing."""
    lists = configs.select(
        "config_id",
        F.lower("side").alias("side"),
        family_column(F.col("topic")).alias("family"),
        F.filter(F.split(F.coalesce("include_field_names", F.lit("")), ",", -1), lambda x: x != "").alias("inc"),
        F.filter(F.split(F.coalesce("exclude_field_names", F.lit("")), ",", -1), lambda x: x != "").alias("exc"),
    )
    items = lists.select("config_id", "side", "family", "inc", "exc",
                         F.explode(F.array(
                             F.struct(F.lit("include").alias("list"), F.col("inc").alias("names")),
                             F.struct(F.lit("exclude").alias("list"), F.col("exc").alias("names")),
                         )).alias("l"))
    named = items.select("config_id", "side", "family", "inc", "exc", F.col("l.list").alias("list"),
                         F.explode("l.names").alias("name")).distinct()
    known = fields.select("family", "side", F.col("field").alias("name"), "nested")
    joined = named.join(known, ["family", "side", "name"], "left")
    in_both = F.array_contains("inc", F.col("name")) & F.array_contains("exc", F.col("name"))
    no_effect = ((F.col("list") == "include") & F.col("nested")) | ((F.col("list") == "exclude") & ~F.col("nested"))
    problem = (F.when(F.col("nested").isNull(), F.lit("unknown"))
               .when(in_both, F.lit("in_both"))
               .when(no_effect, F.lit("no_effect")))
    return joined.select("config_id", "list", "name", problem.alias("problem")).where(F.col("problem").isNotNull())

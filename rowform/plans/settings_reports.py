"""Jobs over the stored transform settings and the schema registry."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from rowform.functions.hints import Hints
from rowform.operators.flatten import chosen_fields, flatten_column, split_names
from rowform.operators.settings import (
    declared_fields, dialect_of, field_list_problems, output_schemas, resolve_settings, runnable_connectors,
)
from rowform.plans.common import subject_hints
from rowform.sources import tables
from rowform.sources.records import TOPIC_FAMILIES, family_of, read_table
from rowform.sources.workspace import join, run_folder


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transform_configs")


def _family_schemas(spark: SparkSession, data_dir: str) -> dict[str, T.StructType]:
    return {fam.prefix: read_table(spark, data_dir, fam.table).schema for fam in TOPIC_FAMILIES}


def transform_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored setting row checked and resolved as the transform reads it."""
    return resolve_settings(_configs(spark, data_dir))


def output_schema_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload schema each step of a valid connector outputs, field by field."""
    fields = declared_fields(spark, _family_schemas(spark, data_dir))
    return output_schemas(_configs(spark, data_dir), fields)


def field_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Include and exclude items that name no field, sit in both lists or have no effect."""
    fields = declared_fields(spark, _family_schemas(spark, data_dir))
    return field_list_problems(_configs(spark, data_dir), fields)


# SQL column types a relational sink gives each registered field type, first
# by logical type, then by Avro type (upper case, as the database names them).
LOGICAL_SQL_TYPES = {
    "decimal": "NUMERIC",
    "uuid": "TEXT",
    "date": "DATE",
    "time-millis": "TIME",
    "timestamp-millis": "TIMESTAMP",
    "time-micros": "INT8",
    "timestamp-micros": "INT8",
    "local-timestamp-millis": "INT8",
    "local-timestamp-micros": "INT8",
}
AVRO_SQL_TYPES = {
    "boolean": "BOOL",
    "int": "INT4",
    "long": "INT8",
    "float": "FLOAT4",
    "double": "FLOAT8",
    "bytes": "BYTEA",
    "fixed": "BYTEA",
    "string": "TEXT",
    "enum": "TEXT",
}


def _lookup(mapping: dict[str, str], c: F.Column) -> F.Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), c)


def sink_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL column type of each top-level registered field, with and without flattening."""
    registry = read_table(spark, data_dir, "schema_fields")
    top = registry.where(~F.col("field_path").contains("."))
    parents = (registry.where(F.col("field_path").contains("."))
               .select("subject", "version", F.substring_index("field_path", ".", 1).alias("field_path"))
               .distinct().withColumn("has_children", F.lit(True)))
    joined = top.join(parents, ["subject", "version", "field_path"], "left")
    avro = F.col("avro_type")
    direct = (
        F.when(F.col("logical_type").isNotNull() & _lookup(LOGICAL_SQL_TYPES, F.col("logical_type")).isNotNull(),
               _lookup(LOGICAL_SQL_TYPES, F.col("logical_type")))
        .when(avro == "array", F.when(F.col("has_children").isNull(), F.lit("ARRAY")))
        .when(avro.isin("record", "map"), F.lit(None).cast("string"))
        .otherwise(_lookup(AVRO_SQL_TYPES, avro))
    )
    flattened = F.when(avro.isin("record", "array", "map"), F.lit("TEXT")).otherwise(direct)
    return joined.select("subject", "version", "field_path", direct.alias("sql_type_direct"),
                         flattened.alias("sql_type_flattened"))


#: Connectors that are planned and run side by side.
CONNECTORS_AT_ONCE = 8


def config_driven_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid connector's chain of steps over its topic and report each encoded field.

    The settings table is read on the driver to build one projection per step:
    the settings are plan parameters, as a job's configuration is. The
    records are only ever touched by Spark. Each connector's report goes to
    its own table; connectors with an invalid row are listed in a table of
    their own instead of running. Connectors do not depend on each other, so
    several are planned and run at a time.
    """
    folder = run_folder(spark, "config_driven_topic_load")
    configs = _configs(spark, data_dir)
    resolved = resolve_settings(configs)
    runs = runnable_connectors(resolved, configs)
    tables.write_parquet(runs.where(~F.col("runs")).select("connector"), join(folder, "not_run"))
    steps = (configs.join(resolved.select("config_id", "writer", "mode", "wrapper"), "config_id")
             .join(runs.where("runs"), "connector", "left_semi")
             .orderBy("connector", "chain_position").collect())
    by_connector: dict[str, list] = {}
    for step in steps:
        by_connector.setdefault(step["connector"], []).append(step)
    hints_by_subject: dict[str, Hints] = {}

    def load(connector: str) -> DataFrame | None:
        report = _run_chain(spark, data_dir, connector, by_connector[connector], hints_by_subject)
        if report is None:
            return None
        path = join(folder, "connectors", connector)
        tables.write_parquet(report, path)
        return tables.read_parquet(spark, path)

    with ThreadPoolExecutor(CONNECTORS_AT_ONCE) as pool:
        reports = [report for report in pool.map(inheritable_thread_target(load), by_connector) if report is not None]
    if not reports:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    return reduce(DataFrame.unionByName, reports)


_REPORT_SCHEMA = T.StructType([
    T.StructField("connector", T.StringType()), T.StructField("chain_position", T.IntegerType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("side", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("text", T.StringType()),
])


_TEXTS = T.ArrayType(T.StructType([_REPORT_SCHEMA[name] for name in ("chain_position", "side", "field", "text")]))


def _run_chain(spark: SparkSession, data_dir: str, connector: str, chain: list,
               hints_by_subject: dict[str, Hints]) -> DataFrame | None:
    """One connector's report; each step works on the records of its own topic."""
    parts = []
    for topic in sorted({s["topic"] for s in chain}):
        family = family_of(topic)
        if family is None or family.subject is None:
            continue
        records = read_table(spark, data_dir, family.table).where(F.col("topic") == topic)
        steps = [s for s in chain if s["topic"] == topic]
        parts.append(run_steps(spark, data_dir, records, family.subject, steps, hints_by_subject)
                     .select(F.lit(connector).alias("connector"), "chain_position", "topic", "partition", "offset",
                             "side", "field", "text"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def run_steps(spark: SparkSession, data_dir: str, df: DataFrame, subject_prefix: str, steps: list,
              hints_by_subject: dict[str, Hints]) -> DataFrame:
    """Apply ``steps`` in order in one pass over ``df``; one row per record, step and field it encoded."""
    texts = []
    for step in steps:
        side = step["side"]
        payload_type = df.schema[side].dataType
        if not isinstance(payload_type, T.StructType):
            continue
        subject = f"{subject_prefix}-{side}"
        if subject not in hints_by_subject:
            hints_by_subject[subject] = subject_hints(spark, data_dir, subject)
        hints = Hints.of_field(df.schema[side]).merged(hints_by_subject[subject])
        include, exclude = split_names(step["include_field_names"]), split_names(step["exclude_field_names"])
        df = flatten_column(df, side, dialect_of(step["writer"], step["mode"]), include, exclude, step["wrapper"], hints)
        encoded = F.array(*[
            F.struct(F.lit(step["chain_position"]).cast("int").alias("chain_position"), F.lit(side).alias("side"),
                     F.lit(name).alias("field"), F.col(side).getField(name).alias("text"))
            for name in chosen_fields(payload_type, include, exclude)
        ]).cast(_TEXTS)
        texts.append(f"_texts_{len(texts)}")
        df = df.withColumn(texts[-1], F.when(F.col(side).isNotNull(), encoded).otherwise(F.array().cast(_TEXTS)))
    found = F.concat(*texts) if texts else F.array().cast(_TEXTS)
    return df.select("topic", "partition", "offset", F.inline(found))


# Reference SQL (DuckDB, tables registered as views under their names).

SINK_COLUMN_TYPES_SQL = """
WITH parents AS (
    SELECT DISTINCT subject, version, split_part(field_path, '.', 1) AS field_path
    FROM schema_fields WHERE contains(field_path, '.')
),
typed AS (
    SELECT f.subject, f.version, f.field_path, f.avro_type,
           CASE
               WHEN f.logical_type = 'decimal' THEN 'NUMERIC'
               WHEN f.logical_type = 'uuid' THEN 'TEXT'
               WHEN f.logical_type = 'date' THEN 'DATE'
               WHEN f.logical_type = 'time-millis' THEN 'TIME'
               WHEN f.logical_type = 'timestamp-millis' THEN 'TIMESTAMP'
               WHEN f.logical_type IN ('time-micros', 'timestamp-micros',
                                       'local-timestamp-millis', 'local-timestamp-micros') THEN 'INT8'
               WHEN f.avro_type = 'array' THEN CASE WHEN p.field_path IS NULL THEN 'ARRAY' END
               WHEN f.avro_type IN ('record', 'map') THEN NULL
               WHEN f.avro_type = 'boolean' THEN 'BOOL'
               WHEN f.avro_type = 'int' THEN 'INT4'
               WHEN f.avro_type = 'long' THEN 'INT8'
               WHEN f.avro_type = 'float' THEN 'FLOAT4'
               WHEN f.avro_type = 'double' THEN 'FLOAT8'
               WHEN f.avro_type IN ('bytes', 'fixed') THEN 'BYTEA'
               WHEN f.avro_type IN ('string', 'enum') THEN 'TEXT'
           END AS sql_type_direct
    FROM schema_fields f
    LEFT JOIN parents p USING (subject, version, field_path)
    WHERE NOT contains(f.field_path, '.')
)
SELECT subject, version, field_path, sql_type_direct,
       CASE WHEN avro_type IN ('record', 'array', 'map') THEN 'TEXT' ELSE sql_type_direct END AS sql_type_flattened
FROM typed
"""

RESOLVED_TRANSFORM_SETTINGS_SQL = """
WITH c AS (
    SELECT *,
           side IN ('key', 'value') AS side_ok,
           lower(coalesce(json_writer, 'bson')) AS writer_name,
           string_split(coalesce(include_field_names, ''), ',') AS inc,
           string_split(coalesce(exclude_field_names, ''), ',') AS exc
    FROM transform_configs
),
v AS (SELECT *, writer_name IN ('bson', 'mjson') AS writer_ok, side_ok AND writer_name IN ('bson', 'mjson') AS ok FROM c)
SELECT config_id,
       ok AS valid,
       CASE WHEN ok THEN side END AS side,
       CASE WHEN ok THEN writer_name END AS writer,
       CASE WHEN ok AND writer_name = 'bson'
            THEN CASE WHEN output_mode IN ('RELAXED', 'EXTENDED', 'SHELL') THEN output_mode ELSE 'RELAXED' END
       END AS mode,
       CASE WHEN ok AND writer_name = 'bson' AND string_field_name <> '' THEN string_field_name END AS wrapper,
       list_filter(inc, lambda x, i: x <> '' AND list_position(inc, x) = i) AS include_names,
       list_filter(exc, lambda x, i: x <> '' AND list_position(exc, x) = i) AS exclude_names,
       CASE WHEN NOT ok THEN concat_ws('; ',
            CASE WHEN NOT side_ok THEN 'side must be key or value, got ' || coalesce(side, 'null') END,
            CASE WHEN NOT writer_ok THEN 'unknown JSON writer ' || json_writer END) END AS problem
FROM v
"""

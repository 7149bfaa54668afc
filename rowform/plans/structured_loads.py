"""Loads that keep structure or lay tables out for later work: child tables, typed messages, a clustered archive, erasure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.encode import json_column
from rowform.functions.payloads import fit_payload
from rowform.operators.flatten import payload_columns
from rowform.operators.rows import flat_envelope_rows
from rowform.plans.common import order_records, profile_changes, subject_hints
from rowform.plans.encodings import _json_text_sql
from rowform.sources import tables
from rowform.sources.records import COORDINATES, read_table
from rowform.sources.workspace import exists, join, run_folder


def line_items(records: DataFrame) -> DataFrame:
    """One row per element of ``lines``, numbered from 1, with its options as plain JSON text; null elements keep their place."""
    line = records.schema["value"].dataType["lines"].dataType.elementType
    rows = records.select(*COORDINATES, F.posexplode("value.lines").alias("place", "line"))
    options = F.when(F.col("line").isNotNull(), json_column(F.col("line.options"), line["options"], "plain"))
    return rows.select(*COORDINATES, (F.col("place") + 1).alias("line_no"), "line.sku", "line.qty", "line.unit_price", options.alias("options"))


def load_orders_with_lines(spark: SparkSession, records: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Add a batch of order records to the order table and their lines to the line table; returns the line table.

    Records that an earlier batch brought are left out of both tables, and a repeated batch replaces its own rows in both.
    """
    orders, lines = join(folder, "orders"), join(folder, "order_lines")
    tables.insert_new(spark, orders, flat_envelope_rows(records.withColumn("value", F.col("value").dropFields("lines"))), batch_id)
    rows = line_items(tables.new_records(spark, orders, records.select(*COORDINATES, "value"), batch_id))
    tables.append_batch(tables.require_flat(rows), lines, batch_id)
    return tables.read_batches(spark, lines, rows.schema)


def order_child_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in two related tables: one row per record, and one per line item that points back to it."""
    return load_orders_with_lines(spark, order_records(spark, data_dir), run_folder(spark, "order_child_tables_load"), 0)


#: Schema declared for the messages of the clickstream and audit topics.
MESSAGE_FIELDS = {"session": "string", "page": "string", "ms": "bigint", "ok": "boolean"}


def load_structured(spark: SparkSession, messages: DataFrame, fields: Mapping[str, str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Messages whose JSON payload fits the declared fields as typed rows, and all others untouched with a reason."""
    envelope = [*COORDINATES, "timestamp", "key"]
    read = messages.select(*envelope, "value", fit_payload(F.col("value"), fields).alias("_read"))
    fitting = read.where("_read.problem IS NULL").select(*envelope, *[f"_read.{name}" for name in fields])
    others = read.where("_read.problem IS NOT NULL").select(*envelope, "value", F.col("_read.problem").alias("reason"))
    out = []
    for name, rows in (("messages", fitting), ("quarantine", others)):
        tables.write_parquet(tables.require_flat(rows), join(folder, name))
        out.append(tables.read_parquet(spark, join(folder, name), rows.schema))
    return out[0], out[1]


def schemaless_structured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemaless messages loaded under a declared schema; those that do not fit go to quarantine."""
    messages = read_table(spark, data_dir, "raw_messages")
    return load_structured(spark, messages, MESSAGE_FIELDS, run_folder(spark, "schemaless_structured_load"))[0]


#: Ranges into which accounts and record times are cut; a power of two.
CELLS = 32
#: Accounts from whose ids the ranges are taken.
SAMPLED_ACCOUNTS = 8192


def _range_of(c: Column, bounds: list) -> Column:
    """Number of the range that a value lies in; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= c)), F.lit(0)) if bounds else F.lit(0)


def _curve(a: Column, b: Column) -> Column:
    """Place on a space-filling curve: the bits of both numbers in turn, so that neighbours in either are mostly near."""
    bits = range(CELLS.bit_length() - 1)
    parts = [F.shiftleft(F.getbit(x, F.lit(i)).cast("int"), 2 * i + shift) for i in bits for x, shift in ((a, 1), (b, 0))]
    return reduce(lambda x, y: x + y, parts)


def write_clustered(rows: DataFrame, path: str, account: str, time: str, files: int) -> None:
    """Write rows so that each file holds few accounts and a short time; readers then skip files by their statistics.

    The driver gets the range bounds only: of the times, and of a bounded sample of accounts picked by hash.
    """
    ids = rows.select(F.col(account).alias("id")).where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLED_ACCOUNTS)
    ids = sorted(r["id"] for r in ids.collect())
    cuts = [i / CELLS for i in range(1, CELLS)]
    micros = F.unix_micros(time)
    times = rows.agg(F.percentile_approx(micros, cuts)).first()[0] or []
    accounts = sorted({ids[int(c * len(ids))] for c in cuts}) if ids else []
    place = _curve(_range_of(F.col(account), accounts), _range_of(micros, sorted(set(times))))
    spread = rows.withColumn("_place", place).repartitionByRange(files, "_place", account, time)
    conf, setting = rows.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    before = conf.get(setting)
    conf.set(setting, "TIMESTAMP_MICROS")  # the default type has no statistics, so no file could be skipped by time
    try:
        spread.sortWithinPartitions("_place", account, time).drop("_place").write.mode("overwrite").parquet(path)
    finally:
        conf.set(setting, before)


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records of both schema versions, once each, with the whole payload as plain JSON under its own schema."""
    parts = []
    for version, name in enumerate(("order_records", "order_records_v2"), 1):
        df = read_table(spark, data_dir, name).dropDuplicates(list(COORDINATES))
        hints = subject_hints(spark, data_dir, "shop.orders-value", version)
        text = F.when(F.col("value").isNotNull(), json_column(F.col("value"), df.schema["value"], "plain", hints=hints, path=""))
        parts.append(df.select(*COORDINATES, "timestamp", F.col("key.order_id").alias("key_order_id"),
                               F.col("key.account_id").alias("key_account_id"), text.alias("value")))
    return parts[0].union(parts[1]).dropDuplicates(list(COORDINATES))


def clustered_order_archive(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """Archive of all order records, laid out so that lookups by account or by time read few of its files."""
    path = join(run_folder(spark, "clustered_order_archive"), "orders")
    write_clustered(archived_records(spark, data_dir), path, "key_account_id", "timestamp", files)
    return tables.read_parquet(spark, path)


USERS = "_users"
#: Folders over which the users of a history table are spread; an erasure rewrites only those of erased users.
USER_FOLDERS = 64


def write_history(changes: DataFrame, path: str) -> T.StructType:
    """Store every profile change with its user, in folders by user; returns the table's columns."""
    user = F.coalesce("key.user_id", "value.user_id")
    fields = payload_columns(changes, "value", "plain", names=["email", "display_name", "addresses", "phone_numbers"])
    rows = changes.select(*COORDINATES, "timestamp", user.alias("user_id"), *fields, F.col("value").isNull().alias("deletion"))
    rows = rows.withColumn(USERS, F.pmod(F.xxhash64("user_id"), F.lit(USER_FOLDERS)).cast("int"))
    tables.replace_partitions(rows, path, [USERS])
    return rows.schema


def erase_deleted_users(spark: SparkSession, path: str, schema: T.StructType, staging: str) -> None:
    """Remove all rows of users whose last record is a deletion from a history table.

    Only folders that hold such users are rewritten. The rows they keep are written to
    ``staging`` first; if the job stops later, calling it again with the same ``staging``
    finishes it from there.
    """
    touched_path, kept_path = join(staging, "touched"), join(staging, "kept")
    if not exists(spark, join(kept_path, "_SUCCESS")):
        history = tables.read_parquet(spark, path, schema)
        last = history.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max_by("deletion", "offset").alias("deleted"), F.first(USERS).alias(USERS))
        tables.write_parquet(last.where("deleted").select("user_id", USERS), touched_path)
        erased = tables.read_parquet(spark, touched_path)
        folders = [r[0] for r in erased.select(USERS).distinct().collect()]  # at most USER_FOLDERS
        tables.write_parquet(history.where(F.col(USERS).isin(folders)).join(erased.select("user_id"), "user_id", "left_anti").select(*schema.fieldNames()), kept_path)
    kept = tables.read_parquet(spark, kept_path, schema)
    tables.replace_partitions(kept, path, [USERS])
    emptied = tables.read_parquet(spark, touched_path).select(USERS).distinct().join(kept.select(USERS).distinct(), USERS, "left_anti")
    for (folder,) in emptied.collect():  # a folder without rows is not overwritten with the others
        kept.limit(0).drop(USERS).write.mode("overwrite").parquet(join(path, f"{USERS}={folder}"))


def profile_erasure_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profile history after all data of deleted users was erased from it."""
    folder = run_folder(spark, "profile_erasure_rewrite")
    path = join(folder, "profile_history")
    schema = write_history(profile_changes(spark, data_dir), path)
    erase_deleted_users(spark, path, schema, join(folder, "erasure"))
    return tables.read_parquet(spark, path, schema).drop("deletion", USERS)


# Reference SQL (DuckDB, tables registered as views under their names).

ORDER_LINES_AS_ROWS_SQL = f"""
WITH records AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value.lines AS lines FROM order_records),
placed AS (SELECT topic, "partition", "offset", unnest(range(1, len(lines) + 1)) AS line_no, lines FROM records WHERE len(lines) > 0),
items AS (SELECT topic, "partition", "offset", line_no::INT AS line_no, lines[line_no] AS line FROM placed)
SELECT topic, "partition", "offset", line_no, line.sku AS sku, line.qty AS qty, line.unit_price AS unit_price,
       CASE WHEN line IS NOT NULL THEN {_json_text_sql("line.options")} END AS options
FROM items
"""

MESSAGES_THAT_FIT_SQL = """
WITH typed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM raw_messages
), kinds AS (
    SELECT *, json_type(v) AS whole, json_type(v, '$.session') AS s, json_type(v, '$.page') AS p, json_type(v, '$.ms') AS m, json_type(v, '$.ok') AS o FROM typed
)
SELECT topic, "partition", "offset", "timestamp", key, v->>'$.session' AS session, v->>'$.page' AS page,
       (v->>'$.ms')::BIGINT AS ms, (v->>'$.ok')::BOOLEAN AS ok
FROM kinds
WHERE value IS NULL OR whole = 'OBJECT' AND coalesce(s, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(p, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(m, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(o, 'NULL') IN ('NULL', 'BOOLEAN')
"""

HISTORY_WITHOUT_DELETED_USERS_SQL = f"""
WITH history AS (SELECT *, coalesce(key.user_id, value.user_id) AS user_id FROM profile_changes),
deleted AS (SELECT user_id FROM history WHERE user_id IS NOT NULL GROUP BY user_id HAVING arg_max(value IS NULL, "offset"))
SELECT topic, "partition", "offset", "timestamp", user_id, value.email AS email, value.display_name AS display_name,
       CASE WHEN value IS NOT NULL THEN {_json_text_sql("value.addresses")} END AS addresses,
       CASE WHEN value IS NOT NULL THEN {_json_text_sql("value.phone_numbers")} END AS phone_numbers
FROM history WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM deleted)
"""

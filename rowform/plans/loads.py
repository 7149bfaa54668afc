"""Loads of the topic tables into relational tables and file exports.

Every load flattens the payload in one projection and then writes it with a
write pattern that makes reruns safe: whole-table overwrite, dynamic
partition overwrite, insert-if-absent by record coordinates, or an upsert by
key. Each job writes under a fresh run folder in the session's checkpoint
folder and returns the rows read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.hints import DEFAULT, Hints
from rowform.functions.temporal import MS_PER_DAY, epoch_micros
from rowform.functions.typed import decimal_fits
from rowform.operators.flatten import flatten, flatten_key, flatten_value, payload_columns
from rowform.operators.rows import flat_envelope_rows, utc_date
from rowform.plans.common import device_readings, order_records, profile_changes, subject_hints
from rowform.sources import tables
from rowform.sources.records import COORDINATES, read_table
from rowform.sources.workspace import join, run_folder

UTC = dt.timezone.utc


def topic_rows(df: DataFrame, dialect: str = "relaxed", include=None, exclude=None) -> DataFrame:
    """Orders-like records as flat rows: envelope, key fields, flattened value fields."""
    return flat_envelope_rows(df, dialect, include, exclude)


def load_table(spark: SparkSession, rows: DataFrame, path: str, reject_nested: bool = True) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    if reject_nested:
        tables.require_flat(rows)
    tables.write_parquet(rows, path)
    return tables.read_parquet(spark, path)


def topic_value_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders topic into a relational table: nested value fields as typed relaxed text."""
    rows = topic_rows(order_records(spark, data_dir))
    return load_table(spark, rows, join(run_folder(spark, "topic_value_to_table"), "orders"))


def telemetry_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry topic into a table with the plain writer; ``location`` keeps its struct."""
    df = device_readings(spark, data_dir)
    rows = topic_rows(df, "plain", include="temperature_c,firmware_blob", exclude="location,location")
    return load_table(spark, rows, join(run_folder(spark, "telemetry_to_table"), "telemetry"), reject_nested=False)


def topic_key_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders topic keys into a table: the key step of a chain, typed relaxed with ``order_id`` included.

    Columns are the envelope and the key's fields; a null key leaves them NULL.
    """
    keyed = flatten_key(order_records(spark, data_dir), "relaxed", include="order_id")
    rows = keyed.select("topic", "partition", "offset", "timestamp",
                        *[F.col("key").getField(f.name).alias("key_" + f.name)
                          for f in keyed.schema["key"].dataType.fields])
    return load_table(spark, rows, join(run_folder(spark, "topic_key_to_table"), "order_keys"))


def key_and_value_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU orders through two chained steps: the key in relaxed mode, then the value in shell mode."""
    df = order_records(spark, data_dir).where(F.col("topic") == "shop.orders.eu")
    keyed = flatten_key(df, "relaxed", include="order_id")
    rows = flat_envelope_rows(keyed, "shell", include="note, total", exclude="shipping,lines")
    return load_table(spark, rows, join(run_folder(spark, "key_and_value_chain"), "orders_eu"), reject_nested=False)


def coordinate_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders into a table keyed by (topic, partition, offset): redelivered copies collapse."""
    path = join(run_folder(spark, "coordinate_keyed_load"), "orders")
    rows = topic_rows(order_records(spark, data_dir))
    tables.insert_new(spark, path, rows, batch_id=0)
    return tables.read_batches(spark, path, rows.schema)


PROFILE_INCLUDE = "credit_balance,birth_date"
PROFILE_EXCLUDE = "phone_numbers"


def profile_updates(df: DataFrame) -> DataFrame:
    """The last change of each user by offset: user_id from the key, value fields, offset, deletion flag.

    Changes are reduced before their fields are encoded, so only the last one per user is.
    """
    changes = df.where(F.col("key").isNotNull()).select(F.col("key.user_id").alias("user_id"), "offset", "value")
    last = tables.latest(changes, ["user_id"], ["offset"])
    names = [f.name for f in df.schema["value"].dataType.fields if f.name != "user_id"]
    return last.select(
        "user_id",
        *payload_columns(last, "value", "plain", PROFILE_INCLUDE, PROFILE_EXCLUDE, names=names),
        F.col("offset").alias("_offset"),
        F.col("value").isNull().alias("_tombstone"),
    )


def read_profiles(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The profile table after all batches of ``profile_updates`` (of ``schema``) appended at ``path``."""
    return tables.read_latest(spark, path, schema, ["user_id"], ["_offset"], deleted="_tombstone").drop("_offset")


def profile_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile table kept current from the change topic: last record per key by offset wins."""
    path = join(run_folder(spark, "profile_upsert_load"), "profiles")
    updates = profile_updates(profile_changes(spark, data_dir))
    tables.append_batch(updates, path, 0)
    return read_profiles(spark, path, updates.schema)


def load_from_commits(spark: SparkSession, records: DataFrame, first_commits: DataFrame, folder: str) -> DataFrame:
    """Load each group's records from its last commits in ``folder`` on, then commit; returns the rows of this run.

    ``first_commits`` counts only while the folder has no commits. New commits
    (one past the greatest loaded offset per partition, or the old commit where
    nothing was loaded) are written after the rows, under the same run number,
    so a run that stopped in between is repeated and replaces its own rows.
    """
    rows_path, commits_path = join(folder, "loads"), join(folder, "consumer_offsets")
    run, commits = 1, first_commits
    if tables.exists(spark, commits_path):
        history = tables.read_parquet(spark, commits_path, schema=tables.with_batch(first_commits.schema))
        run = (history.agg(F.max(tables.BATCH)).first()[0] or 0) + 1
        commits = history.where(F.col(tables.BATCH) == run - 1).drop(tables.BATCH) if run > 1 else first_commits
    commits = commits.dropDuplicates(["group_id", "topic", "partition"])
    # One row per group and partition of its topics, whether or not anything was committed there.
    groups = commits.select("group_id", "topic").distinct().join(records.select("topic", "partition").distinct(), "topic")
    positions = groups.join(commits.select("group_id", "topic", "partition", "committed_offset"), ["group_id", "topic", "partition"], "left")
    taken = records.join(positions, ["topic", "partition"]).where(
        F.col("committed_offset").isNull() | (F.col("committed_offset") < 0) | (F.col("offset") >= F.col("committed_offset")))
    rows = flat_envelope_rows(taken.drop("committed_offset"), "relaxed",
                              envelope=("group_id", "topic", "partition", "offset", "timestamp"))
    tables.append_batch(rows, rows_path, run, ["group_id"])
    loaded = tables.read_parquet(spark, rows_path, schema=tables.with_batch(rows.schema))
    loaded = loaded.where(F.col(tables.BATCH) == run).select(*rows.columns)
    progress = loaded.groupBy("group_id", "topic", "partition").agg((F.max("offset") + 1).alias("loaded_next"))
    new_commits = (
        commits.join(progress, ["group_id", "topic", "partition"], "full")
        .select("group_id", "topic", "partition",
                F.coalesce("loaded_next", "committed_offset").alias("committed_offset"),
                F.when(F.col("loaded_next").isNotNull(), F.current_timestamp())
                .otherwise(F.col("committed_at")).alias("committed_at"),
                "metadata")
    )
    tables.append_batch(new_commits, commits_path, run)
    return loaded


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group loads the order records at or after its committed offsets, then commits new ones."""
    folder = run_folder(spark, "resume_from_committed_offsets")
    return load_from_commits(spark, order_records(spark, data_dir), read_table(spark, data_dir, "consumer_offsets"), folder)


def _v2_columns(v1: DataFrame, v2: DataFrame) -> list[str]:
    extra = [c for c in v2.columns if c not in v1.columns]
    return ["schema_version", *v1.columns, *extra]


def union_schema_versions(v1_rows: DataFrame, v2_rows: DataFrame) -> DataFrame:
    """Rows of two value schema versions in one table; a field a version lacks is NULL."""
    order = _v2_columns(v1_rows, v2_rows)
    merged = v1_rows.withColumn("schema_version", F.lit(1)).unionByName(
        v2_rows.withColumn("schema_version", F.lit(2)), allowMissingColumns=True)
    return merged.select(*order)


def schema_version_union_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records of value schemas 1 and 2 in one flat table, each under its own schema."""
    v1 = topic_rows(order_records(spark, data_dir))
    v2 = topic_rows(read_table(spark, data_dir, "order_records_v2"))
    rows = union_schema_versions(v1, v2)
    return load_table(spark, rows, join(run_folder(spark, "schema_version_union_load"), "orders"))


def schemaless_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a schema: payloads pass through untouched with their coordinates."""
    df = read_table(spark, data_dir, "raw_messages")
    rows = flatten_value(df).select("topic", "partition", "offset", "timestamp", "key", "value")
    return load_table(spark, rows, join(run_folder(spark, "schemaless_topic_load"), "raw"))


def with_record_date(rows: DataFrame) -> DataFrame:
    return rows.select(utc_date(F.col("timestamp")).alias("record_date"), *rows.columns)


def export_by_day(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a folder partitioned by topic and UTC record date; reruns replace partitions."""
    dated = with_record_date(rows)
    # One writing task per partition; adaptive execution splits the large ones.
    tables.replace_partitions(dated.hint("rebalance", F.col("topic"), F.col("record_date")), path, ["topic", "record_date"])
    return tables.read_parquet(spark, path, schema=dated.schema).select(*dated.columns)


def daily_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened orders (plain JSON) exported by topic and record date, safe to rerun."""
    rows = topic_rows(order_records(spark, data_dir), "plain")
    return export_by_day(spark, rows, join(run_folder(spark, "daily_partitioned_export"), "orders"))


BACKFILL_START = dt.datetime(2026, 2, 1, tzinfo=UTC)
BACKFILL_END = dt.datetime(2026, 2, 8, tzinfo=UTC)


def in_window(ts: F.Column, start: dt.datetime, end: dt.datetime) -> F.Column:
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def backfill_window(spark: SparkSession, rows: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> None:
    """Replace the rows of ``[start, end)`` by record time in a day-partitioned table.

    Only the day partitions that overlap the window are rewritten: their rows
    outside the window are kept, the window's rows are replaced by ``rows``. A
    backfill that was stopped midway is completed by the next one, of any window.
    """
    fresh = with_record_date(rows.where(in_window(F.col("timestamp"), start, end)))
    if not tables.exists(spark, path):
        tables.replace_partitions(fresh, path, ["record_date"])
        return
    tables.finish_rewrites(spark, path, "record_date", fresh.schema)
    first_day, last_day = start.astimezone(UTC).date(), (end - dt.timedelta(microseconds=1)).astimezone(UTC).date()
    current = tables.read_parquet(spark, path, schema=fresh.schema).where(F.col("record_date").between(first_day, last_day))
    kept = current.where(~in_window(F.col("timestamp"), start, end))
    tables.rewrite_partitions(kept.unionByName(fresh), path, "record_date", current)


def time_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week of record time reloaded into the flattened orders table."""
    path = join(run_folder(spark, "time_range_backfill"), "orders")
    rows = topic_rows(order_records(spark, data_dir))
    backfill_window(spark, rows, path, BACKFILL_START, BACKFILL_END)
    table = tables.read_parquet(spark, path, schema=with_record_date(rows).schema)
    days = F.col("record_date").between(BACKFILL_START.date(), BACKFILL_END.date())
    return table.where(days & in_window(F.col("timestamp"), BACKFILL_START, BACKFILL_END)).select(*rows.columns)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

# Written files hold NULL as an unquoted empty field and the empty string as
# a quoted one (""). When reading, the parser turns an unquoted empty field
# into its null marker. Texts that start like the marker get one more of its
# first character when written and lose it when read, so none equals it; quoted
# fields, empty ones included, are read as they are.
CSV_MARK = "\u0001"
CSV_READ_NULL_MARKER = CSV_MARK + "null" + CSV_MARK


def write_csv(rows: DataFrame, path: str) -> None:
    """CSV files with a header; nested or binary columns must be encoded first."""
    for f in rows.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
            raise TypeError(f"column {f.name!r} of type {f.dataType.simpleString()} cannot be written to CSV")
    marked = {
        f.name: F.when(F.col(f.name).startswith(CSV_MARK), F.concat(F.lit(CSV_MARK), f.name)).otherwise(F.col(f.name))
        for f in rows.schema.fields if isinstance(f.dataType, T.StringType)
    }
    rows.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=CSV_READ_NULL_MARKER, emptyValue="").csv(path)
    plain = {
        f.name: F.when(F.col(f.name).startswith(CSV_MARK), F.substring(f.name, 2, 2**31 - 1)).otherwise(F.col(f.name))
        for f in schema.fields if isinstance(f.dataType, T.StringType)
    }
    return rows.withColumns(plain)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as CSV files: nested fields and signature bytes as plain JSON text first."""
    rows = topic_rows(order_records(spark, data_dir), "plain", include="signature")
    path = join(run_folder(spark, "csv_export"), "orders_csv")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def order_items(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Each order with its line items nested, sorted by their values (nulls last); repeats kept.

    Line items are grouped by order key before the join, so each side
    shuffles once on the order key and the join reuses that partitioning.
    """
    fields = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"]
    # Sort on (is null, value) pairs so that nulls sort after every value; the flags are added after grouping.
    flagged = lambda x: F.struct(*[c for f in fields for c in (x.getField(f).isNull().alias(f"{f}_null"), x.getField(f).alias(f))])
    ordered = F.array_sort(F.transform("items", flagged))
    items = lineitem.groupBy("l_orderkey").agg(F.collect_list(F.struct(*fields)).alias("items")).select(
        "l_orderkey", F.transform(ordered, lambda x: F.struct(*[x.getField(f).alias(f) for f in fields])).alias("items"))
    return orders.join(items, orders["o_orderkey"] == items["l_orderkey"], "left").drop("l_orderkey")


def order_items_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the star schema with their line items as one plain JSON text column."""
    orders = read_table(spark, data_dir, "orders")
    nested = order_items(orders, read_table(spark, data_dir, "lineitem"))
    return flatten(nested, "plain")


def order_items_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their line items loaded into a relational table that rejects nested columns."""
    nested = order_items(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"))
    rows = flatten(nested, "plain")
    return load_table(spark, rows, join(run_folder(spark, "order_items_table_load"), "orders"))


BALANCE = "credit_balance"


def split_by_balance(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile changes whose balance a typed decimal can hold (tombstones included), and the others."""
    balance_type = df.schema["value"].dataType[BALANCE].dataType
    fits = F.coalesce(decimal_fits(F.col("value").getField(BALANCE), balance_type), F.lit(True))
    return df.where(fits), df.where(~fits)


def typed_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose balance a typed decimal cannot hold go to a dead-letter table.

    The rest, tombstones included, are loaded with the balance as a relaxed
    ``$numberDecimal`` document. Returns the dead letters.
    """
    folder = run_folder(spark, "typed_dead_letter")
    fitting, others = split_by_balance(profile_changes(spark, data_dir))
    accepted = flat_envelope_rows(fitting, "relaxed", include=BALANCE)
    load_table(spark, accepted, join(folder, "profiles"), reject_nested=False)
    rejected = others.select(
        *COORDINATES,
        F.col("key.user_id").alias("key_user_id"),
        F.col("value").getField(BALANCE).alias(BALANCE),
        F.lit(f"{BALANCE} has more than 34 significant digits").alias("reason"),
    )
    return load_table(spark, rejected, join(folder, "dead_letters")).drop("reason")


def profile_texts(df: DataFrame, writer: str, dialect: str) -> DataFrame:
    """Coordinates, user and the encoded fields of profile changes, with the writer's name."""
    names = [BALANCE, "preferences", "addresses", "phone_numbers"]
    return df.select(*COORDINATES, F.col("key.user_id").alias("key_user_id"), F.lit(writer).alias("writer"),
                     *payload_columns(df, "value", dialect, BALANCE, names=names))


def load_with_replay(spark: SparkSession, changes: DataFrame, table: str, dead_letters: str | None) -> DataFrame:
    """Load profile changes as typed text; those it cannot encode go through ``dead_letters`` to the plain writer.

    Without a dead-letter table such a record stops the job with an error that names the field.
    """
    fitting, others = split_by_balance(changes)
    rows = profile_texts(fitting if dead_letters else changes, "bson", "relaxed")
    tables.append_batch(rows, table, 0)
    if dead_letters:
        tables.write_parquet(others.withColumn("failed_field", F.lit(BALANCE)), dead_letters)
        waiting = tables.read_parquet(spark, dead_letters)
        tables.append_batch(profile_texts(waiting, "mjson", "plain"), table, 1)
    return tables.read_batches(spark, table, rows.schema)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile change in one table: typed text where it can hold the balance, else plain text."""
    folder = run_folder(spark, "dead_letter_replay")
    return load_with_replay(spark, profile_changes(spark, data_dir), join(folder, "profiles"), join(folder, "dead_letters"))


def mixed_writer_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry through two value steps: plain text for maps without string keys, extended text for the rest."""
    tags = subject_hints(spark, data_dir, "iot.telemetry-value")
    plain = flatten_value(device_readings(spark, data_dir), "plain", exclude="location,calibration,metrics,samples", hints=tags)
    rows = flat_envelope_rows(plain, "extended", include="seq,reading_day,local_time_ms")
    return load_table(spark, rows, join(run_folder(spark, "mixed_writer_chain"), "telemetry"))


#: Defaults of order fields, in the JSON form in which payload schemas declare them.
ORDER_DEFAULTS = {
    "ship_date": "20454",
    "placed_at": "1767225600000",
    "pickup_time_ms": "43200000",
    "total": r'"\u0004\u00d2"',
    "signature": r'"\u00ff"',
    "tags": "[]",
    "attributes": '{"source": "web"}',
    "shipping.geo": '{"lat": 0.0, "lon": 0.5}',
}


def declared_defaults_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as plain text rows in which null fields read as their declared defaults, whatever their type."""
    hints = subject_hints(spark, data_dir, "shop.orders-value", defaults=True).merged(
        Hints({path: {DEFAULT: default} for path, default in ORDER_DEFAULTS.items()}))
    rows = flat_envelope_rows(order_records(spark, data_dir), "plain", include="pickup_time_ms,signature", hints=hints)
    return load_table(spark, rows, join(run_folder(spark, "declared_defaults_load"), "orders"))


def state_spans(changes: DataFrame) -> DataFrame:
    """Profile changes with the span in which each held: ``valid_from`` to ``valid_to`` (exclusive, or NULL).

    The next change is looked up within the user's day; only the last change
    of a day needs the next day that has one. So a user with very many changes
    is spread over as many tasks as there are days. Copies of a record and
    changes followed at the same instant span no time and are left out.
    """
    day = F.floor(epoch_micros(F.col("timestamp"), T.TimestampType()) / (MS_PER_DAY * 1000))
    dated = changes.select(F.col("key.user_id").alias("user_id"), day.alias("_day"), F.col("timestamp").alias("valid_from"),
                           "partition", "offset", "value").where("user_id IS NOT NULL AND valid_from IS NOT NULL")
    days = dated.groupBy("user_id", "_day").agg(F.min("valid_from").alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy("user_id").orderBy("_day"))
    days = days.select("user_id", "_day", next_day.alias("_next_day"))
    in_day = F.lead("valid_from").over(Window.partitionBy("user_id", "_day").orderBy("valid_from", "offset", "partition"))
    spans = dated.join(days, ["user_id", "_day"]).withColumn("valid_to", F.coalesce(in_day, "_next_day"))
    return spans.where("valid_to IS NULL OR valid_to > valid_from").drop("_day", "_next_day")


def profile_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """History table of the user profiles: one row per state and the span of time in which it held."""
    states = state_spans(profile_changes(spark, data_dir)).where(F.col("value").isNotNull())
    names = [f.name for f in states.schema["value"].dataType.fields if f.name != "user_id"]
    rows = states.select("user_id", "valid_from", "valid_to", "offset", *payload_columns(states, "value", "plain", names=names))
    return load_table(spark, rows, join(run_folder(spark, "profile_history_load"), "profile_history"))


# Reference SQL (DuckDB, tables registered as views under their names).

SCHEMALESS_PASSTHROUGH_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM raw_messages
"""

ORDER_ITEMS_PLAIN_JSON_SQL = """
WITH items AS (
    SELECT l_orderkey,
           to_json(list({'l_linenumber': l_linenumber, 'l_partkey': l_partkey,
                         'l_quantity': l_quantity, 'l_extendedprice': l_extendedprice}
                        ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST,
                                 l_quantity NULLS LAST, l_extendedprice NULLS LAST))::VARCHAR AS items
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate, o.o_orderpriority,
       coalesce(i.items, 'null') AS items
FROM orders o LEFT JOIN items i ON o.o_orderkey = i.l_orderkey
"""


def _orders_row_sql(source: str, documents: dict[str, str], extra_first: str = "", extra_last: str = "",
                    where: str = "") -> str:
    """The flat orders row: envelope, key fields, value fields with nested ones as given texts."""
    value_fields = ["order_id", "account_id", "status", "currency", "total", "placed_at", "ship_date",
                    "pickup_time_ms", "is_gift", "priority", "line_count", "weight_kg", "discount_rate", "note"]
    cols = [f"{extra_first}topic", '"partition"', '"offset"', '"timestamp"',
            "key.order_id AS key_order_id", "key.account_id AS key_account_id"]
    cols += [f"value.{f} AS {f}" for f in value_fields]
    cols += [f"CASE WHEN value IS NULL THEN NULL ELSE {body} END AS {name}" for name, body in documents.items()]
    cols.append("value.signature AS signature")
    select = ",\n       ".join(cols) + extra_last
    return f"SELECT {select}\nFROM {source}{where}"


def _relaxed_documents() -> dict[str, str]:
    from rowform.plans import encodings as e
    return {
        "lines": "'{\"lines\": ' || " + e._list_relaxed_sql("value.lines", e._line_relaxed_sql) + " || '}'",
        "shipping": "'{\"shipping\": ' || " + e._shipping_relaxed_sql("value.shipping") + " || '}'",
        "attributes": "'{\"attributes\": ' || " + e._string_map_relaxed_sql("value.attributes") + " || '}'",
        "tags": "'{\"tags\": ' || " + e._list_relaxed_sql("value.tags", e._json_text_sql) + " || '}'",
    }


def _plain_documents() -> dict[str, str]:
    from rowform.plans import encodings as e
    return {
        "lines": "CASE WHEN value.lines IS NULL THEN 'null' ELSE '[' || array_to_string(list_transform("
                 "value.lines, lambda x: " + e._line_plain_sql("x") + "), ',') || ']' END",
        "shipping": e._json_text_sql("value.shipping"),
        "attributes": e._json_text_sql("value.attributes"),
        "tags": e._json_text_sql("value.tags"),
    }


ORDERS_AS_FLAT_RELAXED_ROWS_SQL = _orders_row_sql("order_records", _relaxed_documents())

ORDERS_ONE_ROW_PER_COORDINATE_SQL = f"SELECT DISTINCT * FROM ({ORDERS_AS_FLAT_RELAXED_ROWS_SQL})"

ORDERS_IN_BACKFILL_WINDOW_SQL = _orders_row_sql(
    "order_records", _relaxed_documents(),
    where="\nWHERE \"timestamp\" >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND \"timestamp\" < TIMESTAMPTZ '2026-02-08 00:00:00+00'")

ORDERS_ROUTED_TO_TOPIC_TABLES_SQL = _orders_row_sql(
    "order_records", _relaxed_documents(), extra_first="replace(topic, '.', '_') AS dest_table, ")

ORDERS_BY_RECORD_DATE_PLAIN_SQL = _orders_row_sql(
    "order_records", _plain_documents(), extra_first="(\"timestamp\" AT TIME ZONE 'UTC')::DATE AS record_date, ")

ORDERS_FROM_COMMITTED_OFFSETS_SQL = _orders_row_sql(
    "(SELECT DISTINCT group_id, topic AS group_topic FROM consumer_offsets) g "
    "JOIN order_records r ON r.topic = g.group_topic "
    "LEFT JOIN (SELECT DISTINCT group_id AS cg, topic AS ct, \"partition\" AS cp, committed_offset FROM consumer_offsets) c "
    "ON c.cg = g.group_id AND c.ct = r.topic AND c.cp = r.\"partition\"",
    _relaxed_documents(), extra_first="g.group_id, ",
    where="\nWHERE c.committed_offset IS NULL OR c.committed_offset < 0 OR r.\"offset\" >= c.committed_offset")


def _coupons_relaxed_sql() -> str:
    from rowform.plans import encodings as e

    def coupon(c: str) -> str:
        price = (f"CASE WHEN {c}.percent_off IS NULL THEN 'null' "
                 f"ELSE '{{\"$numberDecimal\": \"' || {c}.percent_off::VARCHAR || '\"}}' END")
        return (f"CASE WHEN {c} IS NULL THEN 'null' ELSE '{{\"code\": ' || {e._json_text_sql(c + '.code')}"
                f" || ', \"percent_off\": ' || {price} || '}}' END")
    return "'{\"coupons\": ' || " + e._list_relaxed_sql("value.coupons", coupon) + " || '}'"


ORDERS_OF_BOTH_SCHEMA_VERSIONS_SQL = (
    _orders_row_sql("order_records", _relaxed_documents(), extra_first="1 AS schema_version, ",
                    extra_last=",\n       NULL::VARCHAR AS channel,\n       NULL::VARCHAR AS coupons")
    + "\nUNION ALL\n"
    + _orders_row_sql(
        "order_records_v2", _relaxed_documents(), extra_first="2 AS schema_version, ",
        extra_last=",\n       value.channel AS channel,\n       CASE WHEN value IS NULL THEN NULL ELSE "
                   + _coupons_relaxed_sql() + " END AS coupons")
    .replace("value.weight_kg AS weight_kg", "NULL::FLOAT AS weight_kg")
    .replace("value.note AS note", "NULL::VARCHAR AS note")
)


def _key_value_chain_sql() -> str:
    from rowform.plans import encodings as e
    docs = {
        "attributes": "'{\"attributes\": ' || " + e._string_map_relaxed_sql("value.attributes") + " || '}'",
        "tags": "'{\"tags\": ' || " + e._list_relaxed_sql("value.tags", e._json_text_sql) + " || '}'",
    }
    sql = _orders_row_sql("order_records", docs, where="\nWHERE topic = 'shop.orders.eu'")
    sql = sql.replace("key.order_id AS key_order_id",
                      "CASE WHEN key IS NULL THEN NULL ELSE '{\"order_id\": ' || coalesce(key.order_id::VARCHAR, 'null') "
                      "|| '}' END AS key_order_id")
    note = "CASE WHEN value IS NULL THEN NULL ELSE '{\"note\": ' || " + e._json_text_sql("value.note") + " || '}' END"
    sql = sql.replace("value.note AS note", f"{note} AS note,\n       value.lines AS lines,\n       value.shipping AS shipping")
    return sql


# The shell text of strings, string maps and string arrays equals their relaxed text.
ORDERS_EU_KEY_THEN_VALUE_STEPS_SQL = _key_value_chain_sql()


def _profile_table_sql() -> str:
    from rowform.plans import encodings as e
    birth = "CASE WHEN value.birth_date IS NULL THEN 'null' ELSE '\"' || strftime(value.birth_date, '%Y-%m-%d') || '\"' END"
    balance = ("CASE WHEN value.credit_balance IS NULL THEN 'null' ELSE "
               + e._decimal_text_sql("value.credit_balance", 10) + " END")
    return f"""
SELECT user_id, email, display_name, birth_date, locale, marketing_opt_in, loyalty_points, credit_balance,
       preferences, addresses, phone_numbers, updated_at
FROM (
    SELECT key.user_id AS user_id, value IS NULL AS tombstone,
           value.email AS email, value.display_name AS display_name, {birth} AS birth_date,
           value.locale AS locale, value.marketing_opt_in AS marketing_opt_in,
           value.loyalty_points AS loyalty_points, {balance} AS credit_balance,
           {e._json_text_sql("value.preferences")} AS preferences,
           {e._json_text_sql("value.addresses")} AS addresses,
           value.phone_numbers AS phone_numbers, value.updated_at AS updated_at,
           row_number() OVER (PARTITION BY key.user_id ORDER BY "offset" DESC) AS rn
    FROM profile_changes
    WHERE key IS NOT NULL
)
WHERE rn = 1 AND NOT tombstone
"""


PROFILES_AFTER_LAST_CHANGE_SQL = _profile_table_sql()


ORDER_KEYS_AS_RELAXED_DOCUMENTS_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN key IS NULL THEN NULL ELSE '{"order_id": ' || coalesce(key.order_id::VARCHAR, 'null') || '}' END
           AS key_order_id,
       key.account_id AS key_account_id
FROM order_records
"""

ORDERS_AS_CSV_ROWS_SQL = _orders_row_sql("order_records", _plain_documents()).replace(
    "value.signature AS signature",
    "CASE WHEN value IS NULL THEN NULL WHEN value.signature IS NULL THEN 'null' "
    "ELSE '\"' || base64(value.signature) || '\"' END AS signature")

BALANCES_BEYOND_34_DIGITS_SQL = """
SELECT topic, "partition", "offset", key.user_id AS key_user_id, value.credit_balance AS credit_balance
FROM profile_changes
WHERE value.credit_balance IS NOT NULL
  AND length(rtrim(ltrim(replace(abs(value.credit_balance)::VARCHAR, '.', ''), '0'), '0')) > 34
"""

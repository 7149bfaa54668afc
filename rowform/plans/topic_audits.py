"""Reports on what topics hold: missing offsets, payload types, changed profiles and active accounts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowform.functions.payloads import count_paths
from rowform.operators.offsets import offset_gaps
from rowform.operators.rows import utc_date
from rowform.plans.common import profile_changes
from rowform.sources import tables
from rowform.sources.records import COORDINATES, RECORD_TABLES, read_table
from rowform.sources.workspace import join, run_folder

UTC = dt.timezone.utc


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing from each partition of every record table: records that never arrived."""
    parts = [read_table(spark, data_dir, name).select(F.lit(name).alias("source_table"), *COORDINATES) for name in RECORD_TABLES]
    return offset_gaps(reduce(DataFrame.union, parts), ["source_table", "topic", "partition"])


def payload_types(messages: DataFrame) -> DataFrame:
    """Payloads that hold a value of each JSON type at each path, by topic; copies of a record count once."""
    payloads = messages.where("value IS NOT NULL").select(*COORDINATES, "value").dropDuplicates(list(COORDINATES))
    counts = payloads.select("topic", "value").mapInArrow(count_paths, "topic string, path string, json_type string, payloads long")
    return counts.groupBy("topic", "path", "json_type").agg(F.sum("payloads").alias("payloads"))


def schemaless_payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types in the payloads of schemaless topics, from which a schema can be declared."""
    return payload_types(read_table(spark, data_dir, "raw_messages"))


def comparable(c: Column, dtype: T.DataType) -> Column:
    """A value that can be compared with ``=``: maps become their sorted entries, at any depth."""
    if isinstance(dtype, T.MapType):
        entry = lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], dtype.valueType).alias("value"))
        return F.array_sort(F.transform(F.map_entries(c), entry))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: comparable(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[comparable(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    return c


def snapshot_diff(changes: DataFrame, old: dt.datetime, new: dt.datetime) -> DataFrame:
    """Users whose profiles at two instants differ, and in which fields.

    Both states of a user come from one pass over the changes: each is the last record
    up to its instant by record time, then offset, and a deletion is no state.
    """
    rows = changes.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(max(old, new)))).select(
        F.col("key.user_id").alias("user_id"), "timestamp", "offset", "value").where("user_id IS NOT NULL")
    order = F.struct("timestamp", "offset")
    last = lambda instant: F.max_by(F.struct("offset", "value"), F.when(F.col("timestamp") <= F.lit(instant), order))
    states = rows.groupBy("user_id").agg(last(old).alias("old"), last(new).alias("new"))
    there = {side: F.col(f"{side}.value").isNotNull() for side in ("old", "new")}
    names = []
    for f in changes.schema["value"].dataType.fields:
        if f.name != "user_id":
            before, after = (comparable(F.col(side).getField("value").getField(f.name), f.dataType) for side in ("old", "new"))
            names.append(F.when(~before.eqNullSafe(after), F.lit(f.name)))
    changed = F.when(there["old"] & there["new"], F.filter(F.array(*names), lambda n: n.isNotNull())).otherwise(F.array().cast("array<string>"))
    change = F.when(there["old"] & there["new"], "changed").when(there["new"], "added").when(there["old"], "removed")
    found = states.select("user_id", change.alias("change"), changed.alias("changed_fields"),
                          *[F.when(there[side], F.col(f"{side}.offset")).alias(f"{side}_offset") for side in ("old", "new")])
    return found.where("change IN ('added', 'removed') OR size(changed_fields) > 0")


SNAPSHOTS = dt.datetime(2026, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC)


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users added, removed or changed between 1 February and 1 March 2026, to bring a copy of the table up to date."""
    return snapshot_diff(profile_changes(spark, data_dir), *SNAPSHOTS)


#: Size of the account sketches as a power of two: counts are off by 0.8% as a rule.
SKETCH_BITS = 14


def daily_accounts(records: DataFrame) -> DataFrame:
    """A sketch of the accounts with a record, by topic and UTC day. Ids that differ in case or outer spaces are one account."""
    account = F.lower(F.trim(F.col("key.account_id")))
    seen = records.select("topic", utc_date(F.col("timestamp")).alias("day"), account.alias("account")).where("day IS NOT NULL AND account IS NOT NULL")
    return seen.groupBy("topic", "day").agg(F.hll_sketch_agg("account", SKETCH_BITS).alias("sketch"))


def accounts_by_span(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """Different accounts in the ``span_days`` days up to each day that has a summary, from the stored summaries alone."""
    spread = summaries.select("topic", F.explode(F.array(*map(F.lit, spans))).alias("span_days"), "day", "sketch")
    reached = spread.select("topic", "span_days", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day"), "sketch")
    counts = reached.groupBy("topic", "day", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"))
    return counts.join(summaries.select("topic", "day"), ["topic", "day"], "left_semi")


def active_accounts_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts per orders topic over the 1, 7 and 30 days up to each day, from stored daily summaries."""
    records = [read_table(spark, data_dir, name).select("topic", "timestamp", "key") for name in ("order_records", "order_records_v2")]
    path = join(run_folder(spark, "active_accounts_by_span"), "daily_accounts")
    tables.write_parquet(daily_accounts(reduce(DataFrame.union, records)), path)
    return accounts_by_span(tables.read_parquet(spark, path), [1, 7, 30])


# Reference SQL (DuckDB, tables registered as views under their names).

MISSING_OFFSET_RANGES_SQL = """
WITH records AS (
""" + " UNION ALL ".join(f"""SELECT '{name}' AS source_table, topic, "partition", "offset" FROM {name}""" for name in RECORD_TABLES) + """
), following AS (
    SELECT *, lead("offset") OVER (PARTITION BY source_table, topic, "partition" ORDER BY "offset") AS next FROM records
)
SELECT source_table, topic, "partition", "offset" + 1 AS first_missing, next - 1 AS last_missing, next - "offset" - 1 AS missing
FROM following WHERE next > "offset" + 1
"""

PROFILES_CHANGED_BETWEEN_INSTANTS_SQL = """
WITH changes AS (SELECT key.user_id AS user_id, "timestamp" AS ts, "offset", value FROM profile_changes WHERE key.user_id IS NOT NULL),
before AS (
    SELECT * FROM changes WHERE ts <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "offset" DESC) = 1
), after AS (
    SELECT * FROM changes WHERE ts <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "offset" DESC) = 1
), paired AS (
    SELECT coalesce(b.user_id, a.user_id) AS user_id, b."offset" AS old_offset, a."offset" AS new_offset, b.value AS b, a.value AS a
    FROM (SELECT * FROM before WHERE value IS NOT NULL) b FULL JOIN (SELECT * FROM after WHERE value IS NOT NULL) a ON a.user_id = b.user_id
), compared AS (
    SELECT *, CASE WHEN old_offset IS NULL OR new_offset IS NULL THEN [] ELSE list_filter([
""" + ",\n".join(
    f"        CASE WHEN {before} IS DISTINCT FROM {after} THEN '{name}' END" for name, before, after in [
        (n, *(f"list_sort(map_entries({side}.{n}))" if n == "preferences" else f"{side}.{n}" for side in "ba"))
        for n in ("email", "display_name", "birth_date", "locale", "marketing_opt_in", "loyalty_points", "credit_balance",
                  "preferences", "addresses", "phone_numbers", "updated_at")]
) + """], lambda n: n IS NOT NULL) END AS changed_fields
    FROM paired
)
SELECT user_id, CASE WHEN old_offset IS NULL THEN 'added' WHEN new_offset IS NULL THEN 'removed' ELSE 'changed' END AS change,
       changed_fields, old_offset, new_offset
FROM compared WHERE old_offset IS NULL OR new_offset IS NULL OR len(changed_fields) > 0
"""

ACTIVE_ACCOUNTS_EXACTLY_SQL = """
WITH seen AS (
    SELECT DISTINCT topic, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, lower(trim(key.account_id)) AS account
    FROM (SELECT topic, "timestamp", key FROM order_records UNION ALL SELECT topic, "timestamp", key FROM order_records_v2)
    WHERE "timestamp" IS NOT NULL AND key.account_id IS NOT NULL
)
SELECT d.topic, d.day, s.span_days, count(DISTINCT a.account) AS accounts
FROM (SELECT DISTINCT topic, day FROM seen) d CROSS JOIN (VALUES (1), (7), (30)) s(span_days)
JOIN seen a ON a.topic = d.topic AND a.day BETWEEN d.day - (s.span_days - 1) AND d.day
GROUP BY ALL
"""

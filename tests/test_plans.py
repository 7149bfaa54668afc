"""Physical plans: encodings stay narrow, aggregations combine before they shuffle."""

from __future__ import annotations

import pytest

from rowform.plans import encodings, topic_views

NARROW_JOBS = [
    "plain_scalars", "plain_binary", "plain_struct", "plain_array", "plain_map", "plain_date", "plain_time",
    "plain_timestamp", "plain_decimal", "plain_nonfinite_floats", "flatten_table", "include_fields",
    "exclude_fields", "scalar_passthrough", "tombstone_passthrough", "null_fields", "schema_defaults",
    "second_pass_flatten", "typed_relaxed", "typed_extended", "typed_shell", "typed_wrapper_name",
    "typed_logical", "typed_int64_boundaries", "typed_out_of_range_dates", "typed_binary", "typed_map",
    "extended_json_roundtrip", "telemetry_value_rows", "profile_key_rows", "raw_passthrough_rows",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_read_schemas(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", NARROW_JOBS)
def test_encoding_jobs_are_one_narrow_stage_without_python(spark, sf0001, name):
    plan = physical(getattr(encodings, name)(spark, sf0001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_single_field_jobs_read_only_that_field(spark, sf0001):
    plan = physical(encodings.plain_binary(spark, sf0001))
    assert "value:struct<signature:binary>" in plan
    plan = physical(encodings.typed_int64_boundaries(spark, sf0001))
    assert "value:struct<seq:bigint>" in plan


@pytest.mark.parametrize("job", [topic_views.log_compaction_view, topic_views.profile_state_as_of,
                                 topic_views.transform_counts_by_topic])
def test_aggregations_combine_before_the_shuffle(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    first_exchange = plan.rfind("Exchange")
    assert first_exchange > 0
    below = plan[first_exchange:]
    assert "partial_" in below or "HashAggregate" in below


def test_null_tests_read_one_member_of_the_payload(spark, sf0001):
    plan = physical(topic_views.transform_counts_by_topic(spark, sf0001))
    assert "value:struct<order_id:bigint>" in plan and "key:struct<order_id:bigint>" in plan


def test_order_items_shuffle_each_side_once(spark, sf0001):
    from rowform.plans import loads

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(loads.order_items_json_export(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_collect_list" in plan

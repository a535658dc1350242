"""Compare the output of each deterministic job with its reference SQL run in DuckDB."""

from functools import partial

import pytest

from tests.support import (
    assert_matches,
    get_physical_plan,
    run_sql,
    settings,
    get_reference_sql,
)
from tillflow.jobs.registry import JOBS
from tillflow.workspace import run_concurrently

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

JOBS_WITH_LOOKUPS = [
    "fact_order_item",
    "frequent_baskets",
    "message_lineage",
    "monthly_category_leaders",
    "product_code_families",
    "product_pair_affinity",
    "star_revenue_report",
    "stream_late_dimension_join",
    "stream_order_assembly",
    "warehouse_load",
]

JOBS_WITH_CONVERSIONS = [
    "cast_failure_report",
    "conform_fact_schema",
    "json_parse",
    "silver_cleaned",
]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_matches(result_df, run_sql(data_dir, get_reference_sql(JOBS[name])))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, odd_dir, small_dir, empty_dir):
    run_concurrently(
        spark, partial(check, spark, name), [odd_dir, small_dir, empty_dir]
    )


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, name, odd_dir, no_broadcast
):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_CONVERSIONS)
def test_job_matches_reference_sql_with_ansi_off_and_legacy_time_parser(
    spark, name, odd_dir
):
    legacy_conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }
    with settings(spark, legacy_conf):
        check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - set(JOBS_WITH_SQL) - {"stream_health_monitor"})
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_dir
):
    assert JOBS[name](spark, empty_dir).collect() == []

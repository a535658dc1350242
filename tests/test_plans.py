"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillflow.jobs import dashboard
from tillflow.jobs.inputs import read
from tillflow.plans import gold, silver
from tillflow.reports.estimates import sample_orders


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def lines(spark, small_dir):
    return read(spark, small_dir, "order_lines")


def test_slicer_filters_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(dashboard.sliced_metrics(spark, small_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    for predicate in (
        "GreaterThanOrEqual(order_date",
        "In(pizza_category",
        "In(channel",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "job", [dashboard.revenue_by_time, dashboard.top_products, dashboard.peak_hours]
)
def test_reports_prune_ingredients_column(spark, small_dir, job):
    assert "pizza_ingredients" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize("transform", [gold.fact, sample_orders])
def test_row_level_transforms_do_not_shuffle(lines, transform):
    assert "Exchange" not in get_physical_plan(transform(lines))


def test_clean_partially_deduplicates_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(silver.clean(read(spark, small_dir, "bronze_lines")))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_min" in before_shuffle


def test_bounded_dimensions_are_always_broadcast(lines, no_broadcast):
    keyed_df = gold.with_date_key(lines, gold.date_dimension(lines))
    plan = get_physical_plan(gold.with_time_key(keyed_df, gold.time_dimension(lines)))
    assert plan.count("BroadcastHashJoin") == 2


def test_large_catalog_is_not_broadcast(lines, no_broadcast):
    assert "SortMergeJoin" in get_physical_plan(
        gold.with_product_key(lines, gold.first_seen_products(lines))
    )


def test_category_leaders_apply_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(dashboard.monthly_category_leaders(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)

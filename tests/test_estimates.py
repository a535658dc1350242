"""Tests that sketches, samples and hashed keys stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_matches, rows_of, run_sql
from tillflow.jobs import audits, audits_sql, dashboard, live
from tillflow.jobs.inputs import read
from tillflow.jobs.sql_fragments import MONTH, REVENUE
from tillflow.quality.lines import key_collisions
from tillflow.reports.estimates import sample_orders

pytestmark = pytest.mark.parametrize("data_dir", ["odd", "large"], indirect=True)


def test_approx_distinct_orders_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT pizza_category, period, count(DISTINCT order_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
                        AS period
              FROM order_lines)
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND pizza_category IS NOT NULL
        GROUP BY 1, 2"""
    estimates = rows_of(dashboard.approx_distinct_orders(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, rows_of(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert abs(approx_row[2] - exact_row[2]) <= max(3, 0.05 * exact_row[2])


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT channel, list(value ORDER BY value)
        FROM (SELECT channel, {REVENUE} AS value FROM order_lines
              WHERE order_id IS NOT NULL GROUP BY channel, order_id)
        GROUP BY 1"""
    values_by_channel = dict(rows_of(run_sql(data_dir, exact_sql)))
    estimates = rows_of(dashboard.approx_order_value_quantiles(spark, data_dir))

    assert len(estimates) == 5 * len(values_by_channel)
    for channel, percentile, order_count, value in estimates:
        min_rank = bisect_left(values_by_channel[channel], value) + 1
        max_rank = bisect_right(values_by_channel[channel], value)
        tolerance = 0.002 * order_count + 1
        assert order_count == len(values_by_channel[channel])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_reports_all_frequent_products_and_excludes_rare_ones(spark, data_dir):
    exact_sql = "SELECT pizza_name_id, count(*) FROM order_lines WHERE pizza_name_id NOTNULL GROUP BY 1"
    exact_counts = dict(rows_of(run_sql(data_dir, exact_sql)))
    total_lines = sum(exact_counts.values())
    approx_counts = dict(rows_of(live.approx_frequent_products(spark, data_dir)))

    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.01 * total_lines
    } <= set(approx_counts)
    for product, estimate in approx_counts.items():
        assert exact_counts[product] >= 0.005 * total_lines
        assert abs(estimate - exact_counts[product]) <= max(1, 0.002 * total_lines)


def test_samples_complete_orders_uniformly_across_months(spark, data_dir):
    sample = rows_of(dashboard.dashboard_order_sample(spark, data_dir))
    totals_sql = f"SELECT order_id, count(*), {REVENUE}, 20 FROM order_lines GROUP BY 1"
    assert set(sample) <= set(rows_of(run_sql(data_dir, totals_sql)))

    sampled_ids = {order_id for order_id, *_ in sample}
    monthly_orders_sql = f"""
        SELECT list(DISTINCT order_id) FROM order_lines
        WHERE order_id IS NOT NULL GROUP BY ROLLUP ({MONTH})"""
    for (order_ids,) in rows_of(run_sql(data_dir, monthly_orders_sql)):
        deviation = abs(
            len(sampled_ids.intersection(order_ids)) - 0.05 * len(order_ids)
        )
        assert deviation <= 5 * math.sqrt(0.0475 * len(order_ids)) + 1


def test_order_sampling_is_independent_of_other_orders(spark, data_dir):
    lines_df = read(spark, data_dir, "order_lines").select("order_id")
    full_sample = rows_of(sample_orders(lines_df))
    subset_sample = rows_of(
        sample_orders(lines_df.filter("order_id % 2 = 0").repartition(3))
    )
    assert subset_sample == [row for row in full_sample if row[0] % 2 == 0]


def test_wide_surrogate_keys_are_unique_and_stable(spark, data_dir):
    report_df = audits.surrogate_key_collisions(spark, data_dir)
    assert_matches(
        report_df.drop("wide_sk"), run_sql(data_dir, audits_sql.NARROW_KEY_COLLISIONS)
    )
    assert report_df.filter("collides").count() >= 2

    wide_keys = dict(rows_of(report_df.select("pizza_name_id", "wide_sk")))
    assert None not in wide_keys.values() and len(set(wide_keys.values())) == len(
        wide_keys
    )
    subset_report_df = key_collisions(
        read(spark, data_dir, "order_lines").filter("quantity = 2")
    )
    assert set(rows_of(subset_report_df.select("pizza_name_id", "wide_sk"))) <= set(
        wide_keys.items()
    )

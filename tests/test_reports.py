"""Tests for report tie-breaking and boundary cases, using hand-computed results."""

from datetime import date, datetime

import pytest

from tests.odd_tables import make_table, write
from tests.support import rows_of
from tillflow.jobs import dashboard

DAY = date(2024, 12, 31)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, columns, rows):
        lines = ({"order_date": DAY, **dict(zip(columns.split(), row))} for row in rows)
        return rows_of(
            job(
                spark,
                write(tmp_path, {"order_lines": make_table("order_lines", *lines)}),
            )
        )

    return run_report


def test_top_products_breaks_tenth_place_tie_by_byte_order(report):
    rows = [(f"p{units}", units) for units in range(10, 19)]
    rows += [("a", 5), ("Z", 9), ("Z", -4), ("Z", None), (None, 99)]
    result = report(dashboard.top_products, "pizza_name_id quantity", rows)
    assert [result[0][:3], result[-1][:3]] == [(1, "p18", 18), (10, "Z", 5)]


def test_peak_hours_with_equal_order_counts_share_rank(report):
    rows = [
        (1, "11:59:59"),
        (1, "12:00:00"),
        (2, "11:00:00"),
        (3, "12:30:00"),
        (3, "12:31:00"),
    ]
    rows += [(4, "0:00:00"), (None, "23:59:59"), (5, "24:00:00")]
    result = report(dashboard.peak_hours, "order_id order_time", rows)
    assert result == [(0, 1, 0, 3), (11, 2, 0, 1), (12, 2, 0, 1), (23, 0, 0, 4)]


def test_pareto_class_ends_when_cumulative_share_equals_threshold(report):
    rows = [("b", 40), ("a", 40), ("c", 15), ("d", 5), ("free", 0), ("refunded", -9)]
    assert report(
        dashboard.product_revenue_pareto, "pizza_name_id total_price", rows
    ) == [
        ("a", 1, 40, 40, "A"),
        ("b", 2, 40, 80, "A"),
        ("c", 3, 15, 95, "B"),
        ("d", 4, 5, 100, "C"),
    ]


def test_daily_kpis_count_distinct_orders_and_break_ties_by_smallest_value(report):
    rows = [
        (1, "b", 2, "13:00:00", 10),
        (1, "a", 2, "9:00:00", 5),
        (None, None, 7, "8:00:00", 3),
    ]
    columns = "order_id pizza_name_id quantity order_time total_price"
    assert report(dashboard.daily_kpis, columns, rows) == [
        (DAY, 1, 11, 18, 18.0, "a", 9)
    ]


def test_rush_window_end_is_exclusive(report):
    rows = [
        ("12:00:00", 3),
        ("12:14:59", 1),
        ("12:15:00", 3),
        ("12:16:00", -9),
        ("23:59:59", 4),
    ]
    result = report(dashboard.daily_rush_window, "order_time quantity", rows)
    assert result == [(DAY, datetime(2024, 12, 31, 12), 4, 2)]


def test_rolling_revenue_uses_calendar_days_and_resets_year_to_date(report):
    rows = [(date(2024, 12, 25), 10), (date(2025, 1, 1), 1), (None, 99)]
    result = report(dashboard.rolling_revenue, "order_date total_price", rows)
    assert len(result) == 8
    assert result[-2:] == [(DAY, 0, 10, 10, 10), (date(2025, 1, 1), 1, 1, 11, 1)]


def test_channel_shares_include_null_channel_and_refunds(report):
    rows = [("web", 1, 30), ("Web", 1, -10), (None, 2, 20), (None, None, None)]
    assert report(
        dashboard.revenue_by_channel, "channel order_id total_price", rows
    ) == [
        ("Web", 1, 0, -10, -0.25),
        ("web", 1, 0, 30, 0.75),
        (None, 1, 0, 20, 0.5),
    ]

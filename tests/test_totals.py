"""Tests that distinct counts and semi joins on packed order IDs match Spark's built-ins."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, count_distinct

from tests.support import make_df, rows_of
from tillflow.reports.totals import semi_join_orders, sales_totals


@pytest.fixture
def lines(spark):
    rng = random.Random(0)
    order_ids = [*range(-130, 130), 2**63 - 1, -(2**63), 2**32, None]
    rows = [
        (rng.choice("abc"), rng.choice(order_ids), 1, Decimal(1)) for _ in range(1500)
    ]
    rows += [
        ("no orders", None, None, None),
        *((None, oid, 1, Decimal(1)) for oid in order_ids),
    ]
    return make_df(
        spark, "g string, order_id long, quantity int, total_price decimal(10,2)", rows
    )


def test_order_count_matches_count_distinct(lines):
    expected_df = lines.groupBy("g").agg(count_distinct("order_id"), count("*"))
    result_df = sales_totals(lines, "g").select("g", "order_count", "line_count")
    assert rows_of(result_df) == rows_of(expected_df)


def test_semi_join_orders_matches_left_semi_join(lines):
    filtered_df = lines.filter("g = 'a'")
    expected_df = lines.join(filtered_df, "order_id", "left_semi").select(
        *lines.columns
    )
    assert rows_of(semi_join_orders(lines, filtered_df)) == rows_of(expected_df)

"""Tests for backfills and merges."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, input_file_name

from tests.odd_tables import make_table, write
from tests.support import rows_of
from tillflow.jobs.inputs import read
from tillflow.plans import backfill, gold
from tillflow.plans.line_history import LineHistory


def test_backfill_rewrites_only_affected_months_and_is_idempotent(spark, odd_dir, lake):
    lines_df = read(spark, odd_dir, "order_lines")
    is_late = expr(
        "order_date <=> DATE '2024-03-10' OR order_date <=> DATE '2024-11-03'"
    )
    table = backfill.monthly_fact_table(lake)
    backfill.overwrite_months(table, lines_df.filter(~is_late))
    unaffected_files = table.read([date(2024, 9, 1)]).inputFiles()

    for _ in range(2):
        affected_months = backfill.backfill(table, lines_df.filter(is_late), lines_df)
        assert affected_months == [date(2024, 3, 1), date(2024, 11, 1)]
        assert rows_of(table.read()) == rows_of(gold.fact(lines_df))
    assert (
        unaffected_files
        and table.read([date(2024, 9, 1)]).inputFiles() == unaffected_files
    )


@pytest.fixture
def history(spark, odd_dir, lake):
    line_history = LineHistory(lake)
    line_history.store(read(spark, odd_dir, "order_lines"))
    return line_history


def test_merge_is_idempotent(spark, odd_dir, history):
    bronze_df = read(spark, odd_dir, "bronze_lines")
    history.merge(bronze_df)
    first_merge_rows = rows_of(history.table.read())
    history.merge(bronze_df)
    assert rows_of(history.table.read()) == first_merge_rows
    assert {action for *_, action in first_merge_rows} == {
        "inserted",
        "updated",
        "kept",
    }


def test_merge_does_not_rewrite_partitions_of_other_orders(spark, history, tmp_path):
    correction = {"order_id": "7", "pizza_id": "1", "ingest_time": datetime(2030, 1, 1)}
    data_dir = write(tmp_path, {"bronze_lines": make_table("bronze_lines", correction)})

    def get_order_file_pairs():
        return set(rows_of(history.table.read().select("order_id", input_file_name())))

    pairs_before = get_order_file_pairs()
    history.merge(read(spark, data_dir, "bronze_lines"))
    assert len({order_id for order_id, _ in pairs_before}) > 1
    assert {order_id for order_id, _ in pairs_before ^ get_order_file_pairs()} == {7}


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, history):
    rows_before = rows_of(history.table.read())
    failing_expr = expr(
        "IF(order_id = '7' AND pizza_id = '1', raise_error('boom'), quantity)"
    )
    with pytest.raises(Exception, match="boom"):
        history.merge(
            read(spark, odd_dir, "bronze_lines").withColumn("quantity", failing_expr)
        )
    assert rows_of(history.table.read()) == rows_before


def test_lines_with_null_keys_are_quarantined(spark, odd_dir, history, lake):
    null_key_df = read(spark, odd_dir, "order_lines").filter(
        "order_id IS NULL OR pizza_id IS NULL"
    )
    quarantined_df = spark.read.parquet(f"{lake.root}/rejected/keyless_typed_lines/*")
    assert rows_of(quarantined_df) == rows_of(null_key_df)


def test_history_rejects_second_initial_load(spark, odd_dir, history):
    with pytest.raises(ValueError, match="already holds"):
        history.store(read(spark, odd_dir, "order_lines"))

"""Tests for running the bronze, silver and gold layers as restartable streams."""

import os
import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import raise_error

from tests.odd_tables import TABLES, make_table
from tests.support import assert_matches, rows_of, run_sql, stop_after_commit
from tillflow.functions.products import wide_surrogate_key
from tillflow.jobs import layers_sql, warehouse_sql
from tillflow.operators.dedup import deduplicate_stream
from tillflow.plans import gold, loading, silver
from tillflow.schemas import CLEANED
from tillflow.sources.lake import AppendTable
from tillflow.sources.warehouse import LakeWarehouse
from tillflow.streaming import layers
from tillflow.streaming.runner import TableFailed, finish, start_append


def split_at_timestamp(table, column, cutoff):
    return [
        table.filter(pc.field(column) < cutoff),
        table.filter(pc.field(column) >= cutoff),
    ]


def make_raw_line(order_id, year=2025, **fields):
    return {"order_id": order_id, "ingest_time": datetime(year, 1, 1), **fields}


def failing_transform(df):
    return df.filter(raise_error("made to fail").cast("boolean"))


def test_incremental_silver_matches_full_load(lake, inbox, odd_dir):
    for batch in split_at_timestamp(
        TABLES["bronze_lines"], "ingest_time", datetime(2024, 3, 10, 3)
    ):
        inbox.deliver(batch)
        layers.run_silver(lake, bronze=inbox.source)
    rerun_reports = layers.run_silver(lake, bronze=inbox.source)

    assert [report.rows_read for report in rerun_reports] == [0, 0, 0, 0]
    silver_dfs = {
        name: layers.silver_table(lake, name).read() for name in layers.SILVER_TABLES
    }
    cleaned_df = silver_dfs[layers.CLEANED].select(*CLEANED)
    assert_matches(cleaned_df, run_sql(odd_dir, layers_sql.SILVER_CLEANED))
    assert_matches(
        silver_dfs[layers.ORDER_ITEMS], run_sql(odd_dir, layers_sql.SILVER_ORDER_ITEMS)
    )
    assert_matches(
        silver_dfs[layers.CATALOG], run_sql(odd_dir, layers_sql.SILVER_CATALOG)
    )
    assert_matches(
        silver_dfs[layers.TIMESTAMPS], run_sql(odd_dir, layers_sql.SILVER_TIMESTAMP)
    )


def test_incremental_gold_matches_full_load(lake, inbox, odd_dir):
    for batch in split_at_timestamp(
        TABLES["order_lines"], "ingest_time", datetime(2024, 1, 1)
    ):
        inbox.deliver(batch)
        layers.run_gold(lake, layers.FACT, lines=inbox.source)

    star = layers.read_gold_star(lake)
    expected_dim_time = run_sql(odd_dir, layers_sql.GOLD_DIM_TIME).drop_columns(
        "order_time"
    )
    assert_matches(star.dim_time.drop("order_time"), expected_dim_time)
    assert_matches(star.dim_date, run_sql(odd_dir, layers_sql.GOLD_DIM_DATE))
    assert_matches(star.dim_pizza, run_sql(odd_dir, layers_sql.GOLD_DIM_PIZZA))
    assert_matches(
        star.fact_order_item, run_sql(odd_dir, layers_sql.GOLD_FACT_ORDER_ITEM)
    )


def test_wide_surrogate_keys_allow_colliding_products_to_load(lake, inbox):
    inbox.deliver(TABLES["order_lines"])
    layers.run_gold(lake, lines=inbox.source, product_key=wide_surrogate_key)
    layers.load_warehouse(lake, LakeWarehouse(lake))
    for gold_df, df in zip(
        layers.read_gold_star(lake), loading.loaded_star(LakeWarehouse(lake))
    ):
        assert rows_of(df) == rows_of(gold_df)


def test_uncommitted_file_from_lost_task_is_ignored(lake, inbox):
    inbox.deliver(TABLES["topic_messages"])
    (report,) = layers.run_bronze(lake, inbox.source)
    (committed_file,) = Path(report.table.path).glob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-of-a-lost-task.parquet"))

    assert report.table.read().count() == report.rows_read
    assert layers.run_silver(lake, layers.CLEANED)[0].rows_read == report.rows_read


def test_duplicates_are_dropped_regardless_of_lateness(lake, inbox):
    batches = [
        [make_raw_line("1", total_price="5")],
        [
            make_raw_line("1", 2035, total_price="1"),
            make_raw_line("01", 2035, total_price="2"),
        ],
        [make_raw_line("1", 2015, total_price="3")],
    ]
    for rows in batches:
        inbox.deliver(make_table("bronze_lines", *rows))
        layers.run_silver(lake, layers.CLEANED, bronze=inbox.source)
    df = layers.silver_table(lake, layers.CLEANED).read()
    assert rows_of(df.select("order_id", "total_price")) == [
        (1, Decimal(2)),
        (1, Decimal(5)),
    ]


def test_file_with_old_modification_time_is_ingested(lake, inbox):
    messages = TABLES["topic_messages"]
    inbox.deliver(messages)
    layers.run_bronze(lake, inbox.source)
    os.utime(inbox.deliver(messages), (0, 0))
    layers.run_bronze(lake, inbox.source)
    ingested_df = layers.bronze_table(lake).read().filter("ingest_time IS NOT NULL")
    assert ingested_df.count() == 2 * messages.num_rows


def test_pipeline_recovers_from_crash_at_each_stage(lake, inbox, odd_dir, monkeypatch):
    warehouse = LakeWarehouse(lake)
    early, late = split_at_timestamp(
        TABLES["topic_messages"], "msg_time", datetime(2024, 3, 10, 1)
    )
    inbox.deliver(early)
    layers.run_all(lake, inbox.source, warehouse)

    inbox.deliver(late)
    for table in [f"silver/{layers.CLEANED}", "gold/dim_time", "warehouse/dim_date"]:
        with stop_after_commit(monkeypatch, f"{lake.root}/{table}"), pytest.raises(
            RuntimeError
        ):
            layers.run_all(lake, inbox.source, warehouse)
    layers.run_all(lake, inbox.source, warehouse)
    layers.run_all(lake, inbox.source, warehouse)

    loaded = loading.loaded_star(warehouse)
    assert_matches(
        loaded.fact_order_item, run_sql(odd_dir, warehouse_sql.TOPIC_TO_WAREHOUSE)
    )
    assert rows_of(loaded.dim_time) == rows_of(
        layers.read_gold_star(lake).dim_time.distinct()
    )


def test_table_failure_reports_table_name_and_aborts_run(lake, inbox, monkeypatch):
    inbox.deliver(TABLES["bronze_lines"])
    clean = silver.clean
    monkeypatch.setattr(
        silver, "clean", lambda batch, **kwargs: clean(failing_transform(batch))
    )
    with pytest.raises(TableFailed, match="silver/silver_pizza_cleaned"):
        layers.run_silver(lake, bronze=inbox.source)
    assert os.listdir(f"{lake.root}/checkpoints/silver") == [layers.CLEANED]


def test_warehouse_is_not_loaded_when_gold_fails(lake, inbox, monkeypatch):
    inbox.deliver(TABLES["topic_messages"])
    fact = gold.fact
    monkeypatch.setattr(
        gold, "fact", lambda lines, key: fact(failing_transform(lines), key=key)
    )
    with pytest.raises(TableFailed, match="gold/fact_order_item"):
        layers.run_all(lake, inbox.source, LakeWarehouse(lake))
    assert not os.path.exists(f"{lake.root}/warehouse")


@pytest.mark.parametrize("run", [layers.run_silver, layers.run_gold])
def test_unknown_table_is_rejected_before_any_write(lake, run):
    with pytest.raises(ValueError, match="unknown .* table 'orders'"):
        run(lake, "orders")
    assert not os.path.exists(lake.root)


def test_stream_without_checkpoint_rejects_non_empty_table(spark, lake, inbox):
    inbox.deliver(TABLES["bronze_lines"])
    layers.silver_table(lake, layers.CLEANED).append(silver.clean(inbox.source.read()))
    with pytest.raises(RuntimeError, match="is missing"):
        layers.run_silver(lake, bronze=inbox.source)


def test_file_sink_table_rejects_batch_appends(lake, inbox):
    inbox.deliver(TABLES["topic_messages"])
    layers.run_bronze(lake, inbox.source)
    table = layers.bronze_table(lake)
    with pytest.raises(RuntimeError, match="belongs to a stream"):
        table.append(table.read())


@pytest.mark.parametrize(
    ("within", "passed"), [(None, "12"), (("ingest_time", "1 hour"), "112")]
)
def test_state_store_dedup_evicts_keys_only_with_watermark(lake, inbox, within, passed):
    table = AppendTable(lake, "test", "orders", {"order_id": "string"})
    for order_id, year in [("1", 2025), ("2", 2026), ("1", 2027)]:
        inbox.deliver(make_table("bronze_lines", *[make_raw_line(order_id, year)] * 2))
        deduplicated_df = deduplicate_stream(
            inbox.source.stream(), ["order_id"], within
        )
        finish(start_append(deduplicated_df, table))
    assert "".join(order_id for (order_id,) in rows_of(table.read())) == passed

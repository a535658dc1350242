"""Tests for warehouse loads into lake tables and into an embedded Derby database over JDBC."""

import uuid
from collections import Counter
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.odd_tables import TABLES, make_table, write
from tests.support import assert_matches, make_df, rows_of, run_sql, settings
from tillflow.jobs import warehouse as jobs
from tillflow.jobs import warehouse_sql
from tillflow.jobs.inputs import JOB_LAKE_SETTING, read, read_stored_star
from tillflow.plans import gold, loading
from tillflow.sources.lake import SnapshotTable
from tillflow.sources.warehouse import (
    SETTINGS_PREFIX,
    JdbcWarehouse,
    LakeWarehouse,
    TableSpec,
)

PARENT = TableSpec(
    "parent", {"id": "int", "name": "string"}, primary_key="id", required=("name",)
)
CHILD = TableSpec("child", {"id": "int"}, foreign_keys={"id": "parent"})


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, url):
    warehouse = JdbcWarehouse(spark, url, connections=3)
    warehouse.create([PARENT, CHILD, *loading.STAR_TABLES])
    return warehouse


@pytest.mark.parametrize(
    "name", ["warehouse_load", "warehouse_incremental_load", "gold_layer_run"]
)
def test_load_jobs_write_to_configured_database(spark, odd_dir, url, name):
    with settings(
        spark, {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}schema": "sales"}
    ):
        result_df = getattr(jobs, name)(spark, odd_dir)
    assert_matches(result_df, run_sql(odd_dir, getattr(warehouse_sql, name.upper())))
    assert spark.read.jdbc(url, "sales.fact_order_item").count() > 0


@pytest.mark.parametrize("kind", ["lake", "database"])
def test_interrupted_load_resumes_without_duplicating_rows(
    spark, odd_dir, lake, database, kind
):
    warehouse = database if kind == "database" else LakeWarehouse(lake)
    star = loading.validate_star(
        gold.build_star(read(spark, odd_dir, "order_lines")), lake
    )
    partial_fact_df = star.fact_order_item.distinct().filter("quantity = 1")
    loading.append_missing(star._replace(fact_order_item=partial_fact_df), warehouse)
    loading.append_missing(star, warehouse)

    assert max(Counter(rows_of(star.fact_order_item)).values()) > 1
    for source_df, loaded_df in zip(star, loading.loaded_star(warehouse)):
        assert loaded_df.dtypes == source_df.dtypes
        assert rows_of(loaded_df) == rows_of(source_df)


def test_rejected_rows_are_stored_with_reject_reason(spark, odd_dir, lake):
    loading.validate_star(
        loading.with_clock_parts(read_stored_star(spark, odd_dir)), lake
    )

    def get_reasons(table_name):
        table = SnapshotTable(lake, "rejected", table_name, {"reject_reason": "string"})
        return {reason for (reason,) in rows_of(table.read())}

    dimension_reasons = (
        get_reasons("dim_date") | get_reasons("dim_time") | get_reasons("dim_pizza")
    )
    assert dimension_reasons == {"null_key", "conflicting_key", "null_pizza_name_id"}
    foreign_key_reasons = {"unknown_date_id", "unknown_time_id", "unknown_pizza_sk"}
    assert get_reasons("fact_order_item") == {"does_not_fit", *foreign_key_reasons}


def test_load_conforms_stored_star_to_declared_schema(spark, lake, tmp_path):
    time_rows = [
        {"time_id": 905, "order_time": datetime(2022, 1, 1, 9, 5)},
        {"time_id": 2**31},
        {"time_id": 1},
    ]
    data_dir = write(
        tmp_path,
        {**TABLES, "stored_dim_time": make_table("stored_dim_time", *time_rows)},
    )
    with settings(spark, {JOB_LAKE_SETTING: lake.root}):
        result_df = jobs.warehouse_load(spark, data_dir)
    assert_matches(result_df, run_sql(data_dir, warehouse_sql.WAREHOUSE_LOAD))
    loaded_df = loading.loaded_star(LakeWarehouse(lake)).dim_time
    assert rows_of(loaded_df.select("time_id", "hour", "minute")) == [
        (1, None, None),
        (905, 9, 5),
    ]
    rejected_table = SnapshotTable(
        lake, "rejected", "dim_time", {"reject_reason": "string"}
    )
    assert rows_of(rejected_table.read()) == [("does_not_fit",)]

    initial_count = LakeWarehouse(lake).read(loading.FACT_TABLE).count()
    with settings(spark, {JOB_LAKE_SETTING: lake.root}):
        jobs.gold_layer_run(spark, data_dir)
    added_count = rows_of(run_sql(data_dir, warehouse_sql.GOLD_LAYER_RUN))[-1][2]
    assert (
        LakeWarehouse(lake).read(loading.FACT_TABLE).count()
        == initial_count + added_count
    )


@pytest.mark.parametrize(
    ("table", "schema", "rows"),
    [
        (PARENT, "id int, name string", [(1, "a"), (2, "b"), (2, "c")]),
        (PARENT, "id int, name string", [(1, "a"), (2, None)]),
        (CHILD, "id int", [(None,), (1,)]),
    ],
    ids=["primary_key", "not_null", "foreign_key"],
)
def test_constraint_violation_rolls_back_append(spark, database, table, schema, rows):
    with pytest.raises(Py4JJavaError, match="ConstraintViolation"):
        database.append(table, make_df(spark, schema, rows))
    assert database.read(table).count() == 0


def test_duplicates_from_task_retries_never_reach_target_table(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save
    write_counts = iter([2, 2, 2, 2, 1])

    def save_with_retries(writer, **options):
        for _ in range(next(write_counts)):
            original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_retries)
    df = make_df(spark, "id int, name string", [(1, "a")])
    with pytest.raises(RuntimeError, match="could not stage"):
        database.append(PARENT, df)
    assert rows_of(database.read(PARENT)) == []
    database.append(PARENT, df)
    assert rows_of(database.read(PARENT)) == [(1, "a")]


def test_create_preserves_rows_in_existing_tables(spark, database):
    database.append(PARENT, make_df(spark, "id int, name string", [(1, "a")]))
    database.create([PARENT, CHILD])
    assert rows_of(database.read(PARENT)) == [(1, "a")]


def test_postgresql_ddl_uses_text_type_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    credentials = {"password": "made-up"}
    database = JdbcWarehouse(
        spark, "jdbc:postgresql://db/sales", properties=credentials
    )
    assert database.create_statement(PARENT) == (
        'CREATE TABLE pizza_sales.parent ("id" INT PRIMARY KEY, "name" TEXT NOT NULL)'
    )
    assert "made-up" not in repr(database)

"""Tests for object store lakes, table formats, reprocessing and reruns on an existing lake."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tests.odd_tables import make_table
from tests.support import (
    assert_matches,
    get_physical_plan,
    rows_of,
    run_sql,
    settings,
    get_reference_sql,
)
from tillflow.filesystem import Folder
from tillflow.jobs.storage import object_store_lake
from tillflow.plans import loading
from tillflow.sources.formats import is_file_format
from tillflow.sources.lake import AppendTable, Lake, Table
from tillflow.sources.plain import BUCKET_PREFIX, PlainTable, configure_bucket
from tillflow.sources.warehouse import LakeWarehouse
from tillflow.streaming import layers
from tillflow.streaming.runner import TableFailed, drain, finish, start_append

COLUMNS = {"id": "bigint"}

# One job per write pattern. Jobs that report per-run metrics return different results on a rerun.
IDEMPOTENT_JOBS = """
    catalog_upsert conform_fact_schema csv_publish_messages fact_month_backfill
    lake_format_migration lake_reprocess message_publish message_quarantine object_store_lake
    order_header_fact order_lines_upsert stream_daily_kpi_upsert stream_dedup stream_hourly_revenue
    stream_late_dimension_join stream_order_assembly stream_star_join topic_to_warehouse
    warehouse_load
""".split()
RUN_REPORT_JOBS = ["silver_resume_runs", "warehouse_incremental_load"]


def make_raw_lines(*dates):
    line = {
        "pizza_name_id": "fig_m",
        "order_time": "9:00:00",
        "ingest_time": datetime(2025, 1, 1),
    }
    return make_table(
        "bronze_lines", *({"order_id": d, "order_date": d, **line} for d in dates)
    )


def run_through_gold(lake, inbox, lines):
    inbox.deliver(lines)
    finish(start_append(inbox.source.stream(), layers.bronze_table(lake)))
    layers.run_silver(lake)
    layers.run_gold(lake)


def collect_fact_days(fact_df):
    return [date_id % 100 for (date_id,) in rows_of(fact_df.select("date_id"))]


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_failed_append_is_invisible_to_direct_readers(spark, lake, table_format):
    source = AppendTable(lake, "test", "inbox", COLUMNS)
    target = PlainTable(
        replace(lake, format=table_format, object_store=True), "test", "ids", COLUMNS
    )
    source.append(spark.range(2))
    finish(start_append(source.stream(), target))
    source.append(spark.range(2, 10))
    with pytest.raises(TableFailed):
        finish(
            start_append(
                source.stream().filter(assert_true(col("id") < 9).isNull()), target
            )
        )
    assert rows_of(spark.read.load(target.path, table_format)) == [(0,), (1,)]

    finish(start_append(source.stream(), target))
    migrated = layers.migrate(target, "orc")
    assert (
        rows_of(target.read())
        == rows_of(spark.read.orc(migrated.path))
        == list(zip(range(10)))
    )


def test_migrate_raises_when_format_is_not_installed(spark, lake):
    assert is_file_format(spark, "orc") and not is_file_format(spark, "jdbc")
    with pytest.raises(ValueError, match="'absent' is not installed"):
        layers.migrate(AppendTable(lake, "test", "ids", COLUMNS), "absent")


def test_commit_requires_atomic_renames(spark, lake, monkeypatch):
    monkeypatch.setattr("tillflow.filesystem.ATOMIC_SCHEMES", ["hdfs"])
    with pytest.raises(RuntimeError, match="atomic renames"):
        AppendTable(lake, "test", "ids", COLUMNS).append(spark.range(1))
    assert not Path(lake.root).exists()


def test_pipeline_runs_on_object_store_without_folder_renames(
    spark, lake, inbox, tmp_path, monkeypatch
):
    bucket = Lake(spark, str(tmp_path / "bucket"), "orc", object_store=True)
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        patch.delattr(Folder, "rename")
        run_through_gold(bucket, inbox, make_raw_lines("1/1/2025", "1/1/2025"))
        run_through_gold(bucket, inbox, make_raw_lines("1/1/2025", "2/1/2025"))
    layers.load_warehouse(bucket, LakeWarehouse(lake), work=lake)
    assert [df.count() for df in layers.read_gold_star(bucket)] == [2, 1, 1, 2]
    assert collect_fact_days(LakeWarehouse(lake).read(loading.FACT_TABLE)) == [1, 2]


def test_object_store_report_avoids_hash_aggregate_on_full_rows(spark, odd_dir):
    report_df = object_store_lake(spark, odd_dir)
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*pizza_ingredients", get_physical_plan(report_df)
    )
    assert_matches(report_df, run_sql(odd_dir, get_reference_sql(object_store_lake)))


def test_configure_bucket_reads_url_and_credentials_from_spark_conf(spark):
    # The URL and secret key are dummy test values.
    session = spark.newSession()
    assert configure_bucket(session) is None
    for name, value in {"url": "s3a://sales/lake/", "secretKey": "made-up"}.items():
        session.conf.set(BUCKET_PREFIX + name, value)
    assert configure_bucket(session) == "s3a://sales/lake"
    assert session.conf.get("fs.s3a.bucket.sales.secret.key") == "made-up"


def test_reprocess_cuts_over_only_on_success_and_later_runs_resume_from_it(lake, inbox):
    def drain_failing_on_gold(*hops):
        if hops[0].table.layer == "gold":
            raise RuntimeError("stopped by the test")
        return drain(*hops)

    run_through_gold(lake, inbox, make_raw_lines("1/1/2025", "2025-01-02"))
    layers.load_warehouse(lake, LakeWarehouse(lake))
    with pytest.raises(RuntimeError, match="stopped"):
        layers.reprocess(lake, ["day_first", "iso"], drain_failing_on_gold)
    assert collect_fact_days(layers.read_gold_star(lake).fact_order_item) == [1]

    layers.reprocess(lake, ["day_first", "iso"])
    run_through_gold(
        lake, inbox, make_raw_lines("2025-01-02", "2025-01-03", "2025-1-4")
    )
    layers.load_warehouse(lake, LakeWarehouse(lake))
    assert collect_fact_days(LakeWarehouse(lake).read(loading.FACT_TABLE)) == [1, 2, 3]

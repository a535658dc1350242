"""Backfill the cleaned table from bronze history in monthly batches, with per-run statistics."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from tillflow.filesystem import Folder
from tillflow.functions.dates import month_start
from tillflow.operators.reshape import from_records
from tillflow.sources.files import FileTable
from tillflow.sources.lake import Lake
from tillflow.streaming.layers import cleaning_hop
from tillflow.streaming.runner import Hop, drain
from tillflow.workspace import new_temp_path

_COUNT_COLUMNS = (
    "rows_read",
    "rows_dropped",
    "rows_added",
    "rows_suppressed",
    "rows_total",
)
_RUN_STATS_SCHEMA = {"run_month": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}


def _stage_monthly_batches(bronze: DataFrame, staging_dir: Folder) -> Iterator[str]:
    """Partition by ingest month in one pass, then stage and yield each month, oldest first."""
    writer = bronze.withColumn("month", month_start("ingest_time")).write.partitionBy(
        "month"
    )
    writer.parquet(f"{staging_dir.path}/waiting")
    for name in staging_dir.names("waiting"):
        _, month_prefix, month = name.partition("month=")
        if month_prefix:
            staging_dir.rename(f"waiting/{name}", f"delivered-{month}")
            yield month


def _run_and_count(hop: Hop) -> tuple[int, int]:
    """Run the cleaning job and return the counts of rows read and rows with a null ``order_id``."""
    batch_counts = []

    def count_and_build(batch_df: DataFrame) -> DataFrame:
        # Spark's progress metrics double-count rows when a task is retried.
        batch_counts.append(
            batch_df.selectExpr("count(*)", "count_if(order_id IS NULL)").first()
        )
        return hop.build(batch_df)

    drain(replace(hop, build=count_and_build))
    return sum(read for read, _ in batch_counts), sum(
        dropped for _, dropped in batch_counts
    )


def clean_month_by_month(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Backfill the cleaned table in one run per ingest month and return each run's row counts."""
    staging_dir = Folder(lake.spark, new_temp_path(lake.spark, "deliveries"))
    staging_dir.create()
    staging_dir.remove_on_exit()
    hop = cleaning_hop(lake, FileTable(lake.spark, f"{staging_dir.path}/delivered-*"))
    run_stats = []
    total = hop.table.read().count()
    for month in _stage_monthly_batches(bronze, staging_dir):
        read, dropped = _run_and_count(hop)
        added = hop.table.read().count() - total
        total += added
        values = (month, read, dropped, added, read - dropped - added, total)
        run_stats.append(dict(zip(_RUN_STATS_SCHEMA, values)))
    return from_records(lake.spark, run_stats, _RUN_STATS_SCHEMA)

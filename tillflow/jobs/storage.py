"""Lake maintenance jobs: object storage, format migration and reprocessing."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillflow.functions import measures
from tillflow.functions.dates import as_date, start_of_day
from tillflow.jobs.inputs import STORED_STAR_TABLES, get_job_lake, source
from tillflow.operators.dedup import distinct_rows
from tillflow.operators.reshape import stack_tables
from tillflow.plans.editions import Edition
from tillflow.sources.lake import AppendTable, Lake, Table
from tillflow.sources.plain import PlainTable, configure_bucket
from tillflow.streaming import layers
from tillflow.streaming.runner import finish, start_append, start_batches
from tillflow.workspace import new_temp_path, run_concurrently

_LAYER_OF = {
    "bronze_lines": "bronze",
    "order_lines": "silver",
    **dict.fromkeys(STORED_STAR_TABLES, "gold"),
}


def _count_streamed_rows(table: PlainTable) -> int:
    """Count the rows that a new streaming query reads from the table."""
    spark, batch_counts = table.lake.spark, {}

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts[batch_id] = batch_df.count()

    reader = Table(
        Lake(spark, new_temp_path(spark, "readers")), table.layer, table.name, {}
    )
    finish(start_batches(table.stream().select(), reader, count_batch))
    return sum(batch_counts.values())


def object_store_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream six tables into one bucket twice and report each table's paths and row counts.

    If ``spark.tillflow.bucket.url`` is unset, use a directory instead, still avoiding directory
    renames as on an object store.
    """
    bucket = Lake(
        spark, configure_bucket(spark) or get_job_lake(spark).root, object_store=True
    )

    def write_and_summarize(name: str) -> DataFrame:
        stream_df = source(spark, data_dir, name).stream()
        table = PlainTable(bucket, _LAYER_OF[name], name, dict(stream_df.dtypes))
        finish(start_append(stream_df, table))
        first_run_count = table.read().count()
        finish(start_append(stream_df, table))

        paths = {"location": table.path, "progress_location": table.checkpoint}
        snapshot = table.read()
        row_count = snapshot.count()
        return (
            distinct_rows(snapshot)
            .agg(
                *(
                    lit(path.removeprefix(f"{bucket.root}/")).alias(column)
                    for column, path in paths.items()
                ),
                lit(row_count).cast("bigint").alias("row_count"),
                count("*").alias("distinct_rows"),
                lit(_count_streamed_rows(table)).cast("bigint").alias("streamed_rows"),
                lit(row_count - first_run_count).cast("bigint").alias("rerun_rows"),
            )
            .select(lit(table.layer).alias("layer"), "*")
        )

    return stack_tables(
        "table_name",
        dict(zip(_LAYER_OF, run_concurrently(spark, write_and_summarize, _LAYER_OF))),
    )


def lake_format_migration(
    spark: SparkSession,
    data_dir: str,
    source_format: str = "parquet",
    target_format: str = "orc",
    first_run_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Migrate typed lines to another table format as ingestion continues and return the copy."""
    lake = get_job_lake(spark)
    lines = source(spark, data_dir, "order_lines").read()
    inbox = AppendTable(lake, "inbox", "order_lines", dict(lines.dtypes))
    table = PlainTable(
        replace(lake, format=source_format), "silver", "order_lines", inbox.columns
    )
    is_before_cutoff = col("ingest_time") < start_of_day(lit(first_run_before))
    for batch_id, batch_filter in enumerate([is_before_cutoff, ~is_before_cutoff]):
        inbox.append(lines.filter(batch_filter), batch_id)
        finish(start_append(inbox.stream(), table))
        migrated_table = layers.migrate(table, target_format)
    return migrated_table.read()


def lake_reprocess(
    spark: SparkSession, data_dir: str, date_forms: Sequence[str] = ("day_first", "iso")
) -> DataFrame:
    """Rebuild silver and gold with other date formats and compare daily totals before and after."""
    lake = get_job_lake(spark)
    finish(
        start_append(
            source(spark, data_dir, "bronze_lines").stream(), layers.bronze_table(lake)
        )
    )
    layers.run_silver(lake)
    layers.run_gold(lake)
    editions = {"before": Edition(), "after": layers.reprocess(lake, date_forms)}

    def aggregate_by_day(label: str) -> DataFrame:
        facts = layers.gold_table(lake, layers.FACT, editions[label]).read()
        return facts.groupBy(as_date("order_date").alias("order_date")).agg(
            count("*").alias(f"facts_{label}"),
            measures.revenue().alias(f"revenue_{label}"),
        )

    comparison = (
        aggregate_by_day("after")
        .join(aggregate_by_day("before"), "order_date", "left")
        .fillna(0)
    )
    return comparison.select(
        "order_date", "facts_before", "facts_after", "revenue_before", "revenue_after"
    )

"""Jobs that build each pipeline table, from point-of-sale exports to the gold star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tillflow import schemas
from tillflow.functions import measures
from tillflow.functions.dates import start_of_day, month_start
from tillflow.jobs.inputs import get_job_lake, read, source
from tillflow.operators.reshape import stack_tables
from tillflow.plans import backfill, bronze, gold, silver
from tillflow.reports.star import sales_by_weekday_daypart
from tillflow.sources.exports import parse_export
from tillflow.sources.messages import decode, encode
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import layers
from tillflow.streaming.deliveries import clean_month_by_month
from tillflow.streaming.publishing import publish_export
from tillflow.workspace import materialize


def csv_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each well-formed export line as a JSON message and read the messages back."""
    lake = get_job_lake(spark)
    topic = FolderTopic(lake)
    publish_export(source(spark, data_dir, "export_lines").stream(), topic, lake)
    return decode(topic.read()).drop("is_object")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze and return the stored rows without ``ingest_time``."""
    lake = get_job_lake(spark)
    layers.run_bronze(lake, source(spark, data_dir, "topic_messages"))
    return layers.bronze_table(lake).read().drop("ingest_time")


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = get_job_lake(spark)
    layers.run_silver(lake, name, bronze=source(spark, data_dir, "bronze_lines"))
    return layers.silver_table(lake, name).read()


def silver_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cast the bronze stream into one typed row per order line."""
    return _build_silver_table(spark, data_dir, layers.CLEANED).select(*schemas.CLEANED)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze stream and load the order items table."""
    return _build_silver_table(spark, data_dir, layers.ORDER_ITEMS)


def silver_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze stream and load the catalog with each product's first-seen attributes."""
    return _build_silver_table(spark, data_dir, layers.CATALOG)


def silver_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze stream and load the table of order line dates and times."""
    return _build_silver_table(spark, data_dir, layers.TIMESTAMPS)


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver layer twice and report each table's row count and rows added by the rerun."""
    lake = get_job_lake(spark)
    bronze_source = source(spark, data_dir, "bronze_lines")

    def run_and_count() -> DataFrame:
        layers.run_silver(lake, bronze=bronze_source)
        counts = {}
        for name, columns in layers.SILVER_TABLES.items():
            dated_expr = "count(order_date)" if "order_date" in columns else "NULL"
            df = layers.silver_table(lake, name).read()
            counts[name] = df.selectExpr(
                "count(*) AS row_count", f"{dated_expr} AS dated_rows"
            )
        return stack_tables("table_name", counts)

    first_run_df = materialize(run_and_count()).selectExpr(
        "table_name", "row_count AS first_count"
    )
    joined_df = run_and_count().join(first_run_df, "table_name")
    return joined_df.withColumn("rerun_rows", expr("row_count - first_count")).drop(
        "first_count"
    )


def silver_resume_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze one month per run, restarting between runs, and return per-run row counts."""
    return clean_month_by_month(
        get_job_lake(spark), read(spark, data_dir, "bronze_lines")
    )


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = get_job_lake(spark)
    layers.run_gold(lake, name, lines=source(spark, data_dir, "order_lines"))
    return layers.gold_table(lake, name).read()


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order lines into the date dimension."""
    return _build_gold_table(spark, data_dir, "dim_date")


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order lines into the minute-grain time dimension."""
    return _build_gold_table(spark, data_dir, "dim_time")


def gold_dim_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order lines into the product dimension."""
    return _build_gold_table(spark, data_dir, "dim_pizza")


def gold_fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed order lines into the three dimensions and then into the fact table."""
    return _build_gold_table(spark, data_dir, layers.FACT)


def fact_exact_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as if the time dimension were joined on the exact second."""
    return gold.exact_second_fact(read(spark, data_dir, "order_lines"))


def fact_month_backfill(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Load facts ingested before the cutoff once, backfill the rest and compare monthly counts."""
    lines_df = read(spark, data_dir, "order_lines")
    is_before_cutoff = col("ingest_time") < start_of_day(lit(cutoff_date))
    month = month_start("order_date").alias("order_month")
    table = backfill.monthly_fact_table(get_job_lake(spark))

    if not table.commits():
        backfill.overwrite_months(table, lines_df.filter(is_before_cutoff))
    before_df = table.read(before=1).groupBy(month).count()
    rewritten_months = backfill.backfill(
        table, lines_df.filter(~is_before_cutoff), lines_df
    )
    after_df = (
        table.read().groupBy(month).agg(measures.line_count(), measures.revenue())
    )
    return after_df.join(before_df, "order_month", "left").select(
        "order_month",
        coalesce("count", lit(0)).alias("rows_before"),
        col("line_count").alias("rows_after"),
        col("revenue").alias("revenue_after"),
        col("order_month").isin(rewritten_months).alias("rewritten"),
    )


def weekday_daypart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in one batch, from CSV lines to revenue by weekday and daypart."""
    messages_df = encode(parse_export(read(spark, data_dir, "export_lines")).records)
    items_df = materialize(
        silver.order_items(silver.clean(bronze.bronze_rows(messages_df)))
    )
    fact_df = gold.fact(items_df, carry=["order_id"])
    return sales_by_weekday_daypart(
        fact_df, gold.date_dimension(items_df), gold.time_dimension(items_df)
    )

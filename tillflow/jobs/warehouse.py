"""Jobs that validate the star schema against warehouse constraints and load it.

Loads target the database at ``spark.tillflow.warehouse.url``, or lake tables if it is unset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lit

from tillflow.functions import measures
from tillflow.functions.dates import start_of_day
from tillflow.jobs.inputs import (
    STORED_STAR_TABLES,
    get_job_lake,
    read,
    source,
    read_stored_star,
)
from tillflow.operators import constraints
from tillflow.operators.reshape import stack_tables
from tillflow.plans import loading
from tillflow.plans.loading import DIMENSION_TABLES, FACT_TABLE
from tillflow.quality.collisions import reconcile_key_collisions
from tillflow.schemas import FACT, REQUIRED_FIELDS
from tillflow.sources.lake import AppendTable, SnapshotTable
from tillflow.sources.warehouse import open_warehouse
from tillflow.streaming import layers
from tillflow.workspace import materialize


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the three stored dimensions."""
    violations = {
        name: constraints.primary_key_violations(
            read(spark, data_dir, name), table.primary_key
        )
        for name, table in zip(STORED_STAR_TABLES, DIMENSION_TABLES)
    }
    return stack_tables("table_name", violations)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in required message fields and warehouse columns."""
    required_columns = {
        "bronze_lines": REQUIRED_FIELDS,
        "stored_dim_pizza": ["pizza_name_id"],
    }
    counts = {
        name: constraints.null_counts(read(spark, data_dir, name), columns)
        for name, columns in required_columns.items()
    }
    return stack_tables("table_name", counts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table, with the affected row count and revenue."""
    *dimensions, facts = read_stored_star(spark, data_dir)
    impact_metrics = (count("*").alias("fact_rows"), measures.revenue())
    return constraints.orphan_keys(
        facts, dict(zip(FACT_TABLE.foreign_keys, dimensions)), *impact_metrics
    )


def conform_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored fact table to the warehouse schema, quarantining invalid rows."""
    valid_df, rejected_df = constraints.enforce_schema(
        read(spark, data_dir, "stored_fact"), FACT
    )
    rejected_table = SnapshotTable(
        get_job_lake(spark), "rejected", FACT_TABLE.name, dict(rejected_df.dtypes)
    )
    rejected_table.replace(rejected_df)
    return valid_df


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the stored star schema; count source, rejected and loaded rows by table."""
    star = loading.with_clock_parts(read_stored_star(spark, data_dir))
    lake = get_job_lake(spark)
    warehouse = open_warehouse(lake, loading.STAR_TABLES)
    loading.load(
        star[:-1], source(spark, data_dir, STORED_STAR_TABLES[-1]), warehouse, lake
    )

    source_totals = loading.table_totals(star).selectExpr(
        "table_name", "row_count AS source_rows"
    )
    loaded_totals = loading.table_totals(loading.loaded_star(warehouse))
    return source_totals.join(loading.rejected_totals(lake), "table_name").join(
        loaded_totals.toDF("table_name", "loaded_rows", "loaded_revenue"), "table_name"
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, first_load_before: int = 20220701
) -> DataFrame:
    """Load the stored star schema up to a cutoff ``date_id``, then twice in full.

    Return the added and total row counts per load and table.
    """
    snapshot = loading.with_clock_parts(read_stored_star(spark, data_dir))
    lake = get_job_lake(spark)
    warehouse = open_warehouse(lake, loading.STAR_TABLES)
    full_star = loading.validate_star(snapshot, lake)
    is_before_cutoff = col("date_id") < first_load_before
    initial_star = full_star._replace(
        dim_date=full_star.dim_date.filter(is_before_cutoff),
        fact_order_item=full_star.fact_order_item.filter(is_before_cutoff),
    )

    def snapshot_warehouse_totals() -> DataFrame:
        return materialize(loading.table_totals(loading.loaded_star(warehouse)))

    totals = {0: snapshot_warehouse_totals()}
    for load_no, source_star in enumerate(
        [initial_star, full_star, full_star], start=1
    ):
        loading.append_missing(source_star, warehouse)
        totals[load_no] = snapshot_warehouse_totals()
    previous_count = lag("row_count").over(
        Window.partitionBy("table_name").orderBy("load_no")
    )
    return (
        stack_tables("load_no", totals)
        .withColumn("rows_added", col("row_count") - previous_count)
        .filter("load_no > 0")
        .selectExpr("load_no", "table_name", "rows_added", "row_count AS rows_total")
    )


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the gold layer, then compare gold and warehouse row counts per table."""
    lake = get_job_lake(spark)
    warehouse = open_warehouse(lake, loading.STAR_TABLES)
    layers.run_gold(lake, lines=source(spark, data_dir, "order_lines"))
    layers.load_warehouse(lake, warehouse)

    gold_totals = loading.table_totals(layers.read_gold_star(lake))
    loaded_totals = loading.table_totals(loading.loaded_star(warehouse))
    return gold_totals.selectExpr("table_name", "row_count AS gold_rows").join(
        loaded_totals.toDF("table_name", "warehouse_rows", "warehouse_revenue"),
        "table_name",
    )


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through every layer into the warehouse and return the loaded fact table."""
    lake = get_job_lake(spark)
    warehouse = open_warehouse(lake, loading.STAR_TABLES)
    layers.run_all(lake, source(spark, data_dir, "topic_messages"), warehouse)
    return warehouse.read(FACT_TABLE)


def warehouse_late_key_collision(
    spark: SparkSession, data_dir: str, second_load_before: date = date(2025, 7, 31)
) -> DataFrame:
    """Reconcile each product's fact rows after late-arriving surrogate key collisions.

    Historical lines are loaded first, followed by the menu launch lines in two batches.
    """
    lake = get_job_lake(spark)
    launch_lines = read(spark, data_dir, "launch_lines")
    warehouse = open_warehouse(lake, loading.STAR_TABLES)
    inbox = AppendTable(
        lake, "inbox", "order_lines", {**dict(launch_lines.dtypes), "load_no": "int"}
    )
    is_before_cutoff = col("ingest_time") < start_of_day(lit(second_load_before))
    batches = [
        read(spark, data_dir, "order_lines"),
        *map(launch_lines.where, (is_before_cutoff, ~is_before_cutoff)),
    ]
    for load_no, batch_df in enumerate(batches, start=1):
        inbox.append(batch_df.withColumn("load_no", lit(load_no)), load_no)
        layers.run_gold(lake, lines=inbox)
        layers.load_warehouse(lake, warehouse)
    withdrawn = loading.open_ledger(lake).withdrawn.read()
    return reconcile_key_collisions(
        inbox.read(), loading.loaded_star(warehouse), withdrawn
    )

"""Data mart jobs for orders, market basket analysis and product history."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inputs import get_job_lake, read, write_and_read_back
from tillflow.plans import marts
from tillflow.plans.line_history import LineHistory
from tillflow.reports import baskets, families


def order_header_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with one row per order."""
    return write_and_read_back(
        marts.order_headers(read(spark, data_dir, "order_lines")), "gold", "fact_order"
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product dimension that tracks price changes."""
    price_versions = marts.price_history(read(spark, data_dir, "order_lines"))
    return write_and_read_back(price_versions, "gold", "dim_pizza_price")


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze lines into the history by line key, seeding it from typed lines on first run."""
    history = LineHistory(get_job_lake(spark))
    if not history.table.commits():
        history.store(read(spark, data_dir, "order_lines"))
    history.merge(read(spark, data_dir, "bronze_lines"))
    return history.table.read()


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are ordered together, with confidence and lift."""
    return baskets.pair_affinity(read(spark, data_dir, "order_lines"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products ordered together."""
    return baskets.frequent_product_sets(read(spark, data_dir, "order_lines"))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes into one family per pizza."""
    return families.code_families(read(spark, data_dir, "order_lines"))

"""Helpers for reading a job's input tables and writing to its lake."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.gold import StarSchema
from tillflow.sources.files import FileTable
from tillflow.sources.lake import Lake, SnapshotTable
from tillflow.workspace import new_temp_path

log = logging.getLogger(__name__)

JOB_LAKE_SETTING = "spark.tillflow.jobLake"
JOB_FORMAT_SETTING = "spark.tillflow.jobFormat"

# Tables from an earlier gold snapshot, in StarSchema field order.
STORED_STAR_TABLES = (
    "stored_dim_date",
    "stored_dim_time",
    "stored_dim_pizza",
    "stored_fact",
)


def source(spark: SparkSession, data_dir: str, table_name: str) -> FileTable:
    """Return an input table that supports batch and streaming reads."""
    return FileTable(spark, f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return source(spark, data_dir, table_name).read()


def read_stored_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read a snapshot of the four gold tables, which were stored without enforcing constraints."""
    return StarSchema(*(read(spark, data_dir, name) for name in STORED_STAR_TABLES))


def get_job_lake(spark: SparkSession) -> Lake:
    """Return the lake at ``spark.tillflow.jobLake``, or a new one in the shared directory if unset.

    ``spark.tillflow.jobFormat`` sets the table format and defaults to Parquet.
    """
    root = spark.conf.get(JOB_LAKE_SETTING, None) or new_temp_path(spark, "lakes")
    log.info("storing tables under %s", root)
    return Lake(spark, root, spark.conf.get(JOB_FORMAT_SETTING, "parquet"))


def write_and_read_back(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    """Write the DataFrame as a table's current snapshot in the job's lake and read it back."""
    table = SnapshotTable(
        get_job_lake(df.sparkSession), layer, table_name, dict(df.dtypes)
    )
    table.replace(df)
    return table.read()

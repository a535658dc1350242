"""Data quality reports for the CSV exports, topic, bronze layer and typed order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inputs import read
from tillflow.quality import lineage, lines, raw_values, topic
from tillflow.sources.exports import parse_export


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines rejected during publishing, with their location and reason."""
    return parse_export(read(spark, data_dir, "export_lines")).set_aside


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in producer messages."""
    return topic.schema_drift(read(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from the topic."""
    return topic.offset_gaps(read(spark, data_dir, "topic_messages"))


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's processing outcome, linking duplicates to the retained message."""
    return lineage.message_outcomes(read(spark, data_dir, "topic_messages"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, lengths, distinct count and most frequent value."""
    return raw_values.column_profile(read(spark, data_dir, "bronze_lines"))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that fail to cast and become null during cleaning."""
    return raw_values.cast_failures(read(spark, data_dir, "bronze_lines"))


def swapped_date_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw dates that are likely in month-first format."""
    return raw_values.swapped_dates(read(spark, data_dir, "bronze_lines"))


def duplicate_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order lines and their conflicting fields."""
    return lineage.duplicate_conflicts(read(spark, data_dir, "bronze_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bronze row counts and revenue to the fact table, by processing outcome."""
    return lineage.reconcile_layers(read(spark, data_dir, "bronze_lines"))


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines with missing amounts or a total other than quantity * unit price."""
    return lines.total_mismatches(read(spark, data_dir, "order_lines"))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order line ingestion lag by month."""
    return lines.ingest_lag(read(spark, data_dir, "order_lines"))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its 32-bit key, a collision flag and a 64-bit key."""
    return lines.key_collisions(read(spark, data_dir, "order_lines"))

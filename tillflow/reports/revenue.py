"""Revenue reports by time, product, channel and dashboard slicer."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillflow.functions import clock, dates, measures
from tillflow.functions.products import base_code
from tillflow.operators.reshape import stack_columns
from tillflow.reports.totals import (
    bitmap_total_aggs,
    bitmap_merge_aggs,
    aggregate_order_bitmaps,
    sales_totals,
)
from tillflow.workspace import materialize


def _revenue_share(totals: DataFrame) -> Column:
    """Return a row's share of total revenue. Materialize ``totals`` first to avoid a second scan."""
    return measures.safe_divide(
        "revenue", totals.agg(measures.revenue("revenue")).scalar()
    )


def sales_by_time(lines: DataFrame) -> DataFrame:
    """Return line count, units and revenue per day, week, month, quarter, year, weekday and daypart.

    Lines are pre-aggregated by date and hour, so only those totals are expanded to each grain.
    """
    hourly_totals = lines.groupBy(
        "order_date", clock.hour_of_day("order_time").alias("hour")
    ).agg(measures.line_count(), measures.units(), measures.revenue())
    periods = dates.period_labels("order_date")
    periods["daypart"] = when(col("hour").isNotNull(), clock.meal_slot("hour"))
    return (
        hourly_totals.select(
            stack_columns("grain", "period", periods), "line_count", "units", "revenue"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            measures.units("units"),
            measures.revenue("revenue"),
        )
    )


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Return units, revenue and share of total revenue per recipe, per size and per category."""
    totals = lines.groupBy("pizza_name_id", "pizza_size", "pizza_category").agg(
        measures.units(), measures.revenue()
    )
    totals = materialize(totals)
    attributes = {
        "recipe": base_code("pizza_name_id"),
        "size": col("pizza_size"),
        "category": col("pizza_category"),
    }
    return (
        totals.select(
            stack_columns("attribute", "attribute_value", attributes),
            "units",
            "revenue",
        )
        .groupBy("attribute", "attribute_value")
        .agg(measures.units("units"), measures.revenue("revenue"))
        .withColumn("revenue_share", _revenue_share(totals))
    )


def sales_by_channel(lines: DataFrame) -> DataFrame:
    """Return order count, units, revenue and share of total revenue per channel."""
    totals = materialize(sales_totals(lines, "channel").drop("line_count"))
    return totals.withColumn("revenue_share", _revenue_share(totals))


def sales_summary(lines: DataFrame) -> DataFrame:
    """Return one row of totals and per-order averages for lines with a non-null ``order_id``."""
    return sales_totals(lines.filter("order_id IS NOT NULL")).select(
        "*",
        measures.safe_divide("revenue", "order_count").alias("avg_order_value"),
        measures.safe_divide("units", "order_count").alias("avg_order_units"),
    )


def filter_lines(
    lines: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    categories: Collection[str] | None = None,
    channels: Collection[str] | None = None,
) -> DataFrame:
    """Filter lines by the given slicers for any report. All filters are pushed down to the scan."""
    if start_date is not None:
        lines = lines.filter(col("order_date") >= start_date)
    if end_date is not None:
        lines = lines.filter(col("order_date") <= end_date)
    if categories is not None:
        lines = lines.filter(col("pizza_category").isin(list(categories)))
    if channels is not None:
        lines = lines.filter(col("channel").isin(list(channels)))
    return lines


def sales_by_month(lines: DataFrame) -> DataFrame:
    """Return order count, units, revenue and average order value per month."""
    lines_with_month = lines.withColumn("order_month", dates.month_start("order_date"))
    totals = sales_totals(lines_with_month, "order_month").drop("line_count")
    return totals.withColumn(
        "avg_order_value", measures.safe_divide("revenue", "order_count")
    )


def slicer_cube(lines: DataFrame) -> DataFrame:
    """Compute the measures for every combination of the month, category and channel slicers.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month 4, category 2, channel 1), which
    distinguishes subtotals from real nulls. Each order block has at most one row per cube cell and
    is co-located before expanding to the eight grouping sets, so the expanded rows are not shuffled.
    """
    slicer_bits = {"order_month": 4, "pizza_category": 2, "channel": 1}
    rollup_cols = {
        name: expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in slicer_bits.items()
    }
    return (
        aggregate_order_bitmaps(
            lines.withColumn("order_month", dates.month_start("order_date")),
            *slicer_bits,
        )
        .repartition("order_block")
        .withColumn("rolled_up", expr("explode(sequence(0, 7))"))
        .withColumns(rollup_cols)
        .groupBy("rolled_up", *slicer_bits, "order_block")
        .agg(*bitmap_merge_aggs())
        .groupBy("rolled_up", *slicer_bits)
        .agg(*bitmap_total_aggs())
        .drop("line_count")
    )

"""Kitchen load and ingredient usage reports for staffing and purchasing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, explode, expr, rank, struct

from tillflow.functions import clock, dates, measures
from tillflow.functions.products import parse_ingredients
from tillflow.reports.totals import sales_totals


def _with_hour(lines: DataFrame) -> DataFrame:
    hour = clock.hour_of_day("order_time")
    return lines.filter(clock.is_valid_time("order_time")).withColumn(
        "order_hour", hour
    )


def peak_hours(lines: DataFrame) -> DataFrame:
    """Rank the hours of the day by distinct order count (at most 24 rows)."""
    hourly_totals = sales_totals(_with_hour(lines), "order_hour").drop(
        "line_count", "units"
    )
    return hourly_totals.withColumn(
        "hour_rank", rank().over(Window.orderBy(desc("order_count")))
    )


def weekday_hour_load(lines: DataFrame) -> DataFrame:
    """Return average and maximum units per weekday and hour.

    Hours with no sales on a trading day count as 0.
    """
    hourly_units = (
        _with_hour(lines.filter("order_date IS NOT NULL"))
        .groupBy("order_date", "order_hour")
        .agg(measures.units())
        .withColumn("weekday_num", dates.weekday_number("order_date"))
    )
    weekday_window = Window.partitionBy("weekday_num")
    return (
        hourly_units.withColumn(
            "day_no", dense_rank().over(weekday_window.orderBy("order_date"))
        )
        .withColumn("trading_days", F.max("day_no").over(weekday_window).cast("bigint"))
        .groupBy("weekday_num", "order_hour", "trading_days")
        .agg(measures.units("units"), F.max("units").alias("max_units"))
        .withColumn("avg_units", measures.safe_divide("units", "trading_days"))
        .select(
            "weekday_num",
            "order_hour",
            "units",
            "trading_days",
            "avg_units",
            "max_units",
        )
    )


def peak_windows(lines: DataFrame, seconds: int = 900) -> DataFrame:
    """Return each day's window of ``seconds`` with the most units sold, the earliest on ties.

    Each day is aggregated to one row per second before sorting. Window totals are the difference
    of two running sums, which Spark computes in one pass instead of re-aggregating every frame.
    """
    per_second = (
        lines.filter(
            expr("order_date IS NOT NULL AND quantity > 0")
            & clock.is_valid_time("order_time")
        )
        .groupBy("order_date", clock.second_of_day("order_time").alias("second"))
        .agg(measures.units(), measures.line_count())
    )
    day_window = Window.partitionBy("order_date").orderBy("second")
    lookahead_window = day_window.rangeBetween(Window.unboundedPreceding, seconds - 1)
    window_totals = per_second.withColumns(
        {
            name: F.sum(name).over(lookahead_window)
            - F.sum(name).over(day_window)
            + col(name)
            for name in ("units", "line_count")
        }
    )
    peak_agg = F.min(struct(-col("units"), "second", "units", "line_count")).alias(
        "rush"
    )
    return (
        window_totals.groupBy("order_date")
        .agg(peak_agg)
        .withColumn(
            "window_start",
            clock.timestamp_from_second_of_day("rush.second", "order_date"),
        )
        .select("order_date", "window_start", "rush.units", "rush.line_count")
    )


def ingredient_usage(lines: DataFrame) -> DataFrame:
    """Return line count and units per month and ingredient.

    Each distinct ingredient list is parsed once per month rather than once per line.
    """
    return (
        lines.filter("order_date IS NOT NULL AND pizza_ingredients IS NOT NULL")
        .groupBy(
            dates.month_start("order_date").alias("order_month"), "pizza_ingredients"
        )
        .agg(measures.line_count(), measures.units())
        .withColumn("ingredient", explode(parse_ingredients("pizza_ingredients")))
        .groupBy("order_month", "ingredient")
        .agg(F.sum("line_count").alias("line_count"), measures.units("units"))
    )

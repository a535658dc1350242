"""Revenue time series reports.

Lines are aggregated to one row per day or month first, so the number of rows that the window
functions sort depends on the date range rather than the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    expr,
    get,
    lead,
    month,
    size,
    sort_array,
    weekday,
    when,
    year,
)

from tillflow.functions import clock, measures
from tillflow.functions.dates import month_start
from tillflow.reports.totals import (
    bitmap_total_aggs,
    bitmap_merge_aggs,
    aggregate_order_bitmaps,
)
from tillflow.schemas import MONEY_TYPE
from tillflow.workspace import materialize


def daily_kpis(lines: DataFrame) -> DataFrame:
    """Return daily order count, units, revenue, average order value, best seller and peak hour."""
    dated_lines = lines.filter("order_date IS NOT NULL")
    best_sellers = (
        dated_lines.groupBy("order_date", "pizza_name_id")
        .agg(measures.units())
        .groupBy("order_date")
        .agg(measures.top_by_score("pizza_name_id", "units").alias("top_product"))
    )
    hour = clock.hour_of_day("order_time")
    bitmaps = materialize(
        aggregate_order_bitmaps(
            dated_lines.withColumn("hour", hour), "order_date", "hour"
        )
    )
    peak_hours = (
        bitmaps.filter("order_block IS NOT NULL")
        .groupBy("order_date", "hour")
        .agg(*bitmap_total_aggs())
        .groupBy("order_date")
        .agg(measures.top_by_score("hour", "order_count").alias("peak_hour"))
    )
    return (
        bitmaps.groupBy("order_date", "order_block")
        .agg(*bitmap_merge_aggs())
        .groupBy("order_date")
        .agg(*bitmap_total_aggs())
        .drop("line_count")
        .withColumn("avg_order_value", measures.safe_divide("revenue", "order_count"))
        .join(best_sellers, "order_date")
        .join(peak_hours, "order_date", "left")
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Return daily revenue from the first order date to the last, filling missing days with 0."""
    daily_totals = (
        lines.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(measures.revenue())
    )
    gap_end_date = date_sub(lead("order_date").over(Window.orderBy("order_date")), 1)
    return (
        daily_totals.withColumn("until", coalesce(gap_end_date, "order_date"))
        .withColumn("offset", expr("explode(sequence(0, datediff(until, order_date)))"))
        .select(
            date_add("order_date", "offset").alias("order_date"),
            expr("IF(offset = 0, revenue, 0)").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def rolling_revenue(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with trailing 7-day, 28-day and year-to-date totals."""
    date_window = Window.orderBy("order_date")
    frames = {
        "revenue_7d": date_window.rowsBetween(-6, 0),
        "revenue_28d": date_window.rowsBetween(-27, 0),
        "revenue_ytd": date_window.partitionBy(year("order_date")),
    }
    sums = {
        name: F.sum("revenue").over(frame).cast(MONEY_TYPE)
        for name, frame in frames.items()
    }
    return daily_revenue(lines).withColumns(sums)


def revenue_anomalies(
    lines: DataFrame, weeks: int = 7, high_percent: int = 150, low_percent: int = 50
) -> DataFrame:
    """Return days with revenue above ``high_percent`` or below ``low_percent`` of the baseline.

    The baseline is the median revenue for the same weekday over the preceding ``weeks`` weeks.
    """
    if weeks % 2 == 0:
        raise ValueError("weeks must be odd, so that the median is one day's revenue")
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy("order_date")
    lookback_window = weekday_window.rowsBetween(-weeks, -1)
    direction = when(expr(f"revenue * 100 > baseline * {high_percent}"), "high").when(
        expr(f"revenue * 100 < baseline * {low_percent}"), "low"
    )
    return (
        daily_revenue(lines)
        .withColumn(
            "history", sort_array(collect_list("revenue").over(lookback_window))
        )
        .filter(size("history") == weeks)
        .select("order_date", "revenue", get("history", weeks // 2).alias("baseline"))
        .withColumn("direction", direction)
        .filter("baseline > 0 AND direction IS NOT NULL")
    )


def _growth_rate(baseline_col: str) -> Column:
    baseline = col(baseline_col)
    return when(baseline > 0, measures.safe_divide(col("revenue") - baseline, baseline))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    monthly_totals = (
        lines.filter("order_date IS NOT NULL AND pizza_category IS NOT NULL")
        .groupBy("pizza_category", month_start("order_date").alias("order_month"))
        .agg(measures.revenue())
    )
    month_index = year("order_month") * 12 + month("order_month")
    month_window = Window.partitionBy("pizza_category").orderBy(month_index)
    prev_month, prev_year = (
        F.max("revenue").over(month_window.rangeBetween(-n, -n)) for n in (1, 12)
    )
    with_lags = monthly_totals.withColumns(
        {"prev_month_revenue": prev_month, "prev_year_revenue": prev_year}
    )
    return with_lags.withColumns(
        {
            "month_growth": _growth_rate("prev_month_revenue"),
            "year_growth": _growth_rate("prev_year_revenue"),
        }
    )

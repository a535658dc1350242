"""Jobs for sales dashboard metrics and kitchen planning reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inputs import read, write_and_read_back, read_stored_star
from tillflow.reports import best_sellers, estimates, kitchen, revenue, star, trends


def revenue_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, week, month, quarter, year, weekday and daypart."""
    return revenue.sales_by_time(read(spark, data_dir, "order_lines"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and revenue share by recipe, size and category."""
    return revenue.sales_by_product(read(spark, data_dir, "order_lines"))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and revenue share by channel."""
    return revenue.sales_by_channel(read(spark, data_dir, "order_lines"))


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs: order count, revenue and average order value."""
    return revenue.sales_summary(read(spark, data_dir, "order_lines"))


def sliced_metrics(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = date(2024, 3, 15),
    end_date: date | None = date(2024, 9, 15),
    categories: Collection[str] | None = ("Veggie", "Seafood"),
    channels: Collection[str] | None = ("web", "app"),
) -> DataFrame:
    """Compute monthly metrics filtered by date, category and channel; None disables a filter."""
    lines_df = read(spark, data_dir, "order_lines")
    return revenue.sales_by_month(
        revenue.filter_lines(lines_df, start_date, end_date, categories, channels)
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of metrics for every combination of the slicer dimensions."""
    return write_and_read_back(
        revenue.slicer_cube(read(spark, data_dir, "order_lines")), "gold", "slicer_cube"
    )


def star_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by quarter, time slot and size from the stored star schema."""
    return star.sales_by_quarter_timeslot_size(read_stored_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return best_sellers.top_products(read(spark, data_dir, "order_lines"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by units sold, each with its best-selling product."""
    return best_sellers.top_categories(read(spark, data_dir, "order_lines"))


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per month and category, with prior-month rank."""
    return best_sellers.monthly_top_products(read(spark, data_dir, "order_lines"))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes across the product catalog by cumulative revenue."""
    return best_sellers.abc_classes(read(spark, data_dir, "order_lines"))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's order count, revenue, best seller and peak hour."""
    return write_and_read_back(
        trends.daily_kpis(read(spark, data_dir, "order_lines")), "gold", "daily_kpis"
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with rolling and year-to-date totals."""
    return trends.rolling_revenue(read(spark, data_dir, "order_lines"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose revenue deviates sharply from the baseline for that weekday."""
    return trends.revenue_anomalies(read(spark, data_dir, "order_lines"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by category."""
    return trends.monthly_growth(read(spark, data_dir, "order_lines"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by order count."""
    return kitchen.peak_hours(read(spark, data_dir, "order_lines"))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and peak kitchen load by weekday and hour."""
    return kitchen.weekday_hour_load(read(spark, data_dir, "order_lines"))


def daily_rush_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest 15-minute window."""
    return kitchen.peak_windows(read(spark, data_dir, "order_lines"))


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order line counts and units by ingredient."""
    return kitchen.ingredient_usage(read(spark, data_dir, "order_lines"))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate monthly, yearly and total distinct orders."""
    sketches_df = estimates.daily_order_sketches(read(spark, data_dir, "order_lines"))
    return estimates.distinct_orders(
        write_and_read_back(sketches_df, "gold", "daily_order_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value by channel."""
    return estimates.order_value_quantiles(read(spark, data_dir, "order_lines"))


def dashboard_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 5% sample of orders and return each sampled order's totals."""
    sample_df = estimates.sample_orders(read(spark, data_dir, "order_lines"))
    return estimates.sampled_order_totals(
        write_and_read_back(sample_df, "gold", "order_sample")
    )

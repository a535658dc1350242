"""Gold data marts alongside the star schema: order headers and product price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, row_number

from tillflow.functions import clock, measures


def order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per order with its timestamps, channel, size and revenue.

    Lines are pre-aggregated by order and channel, and by order and product, so a very large order
    is spread over many tasks instead of skewing one. Both aggregates end up partitioned by order,
    so joining them needs no extra shuffle.
    """
    lines = lines.filter("order_id IS NOT NULL")
    ordered_at = clock.timestamp_from_second_of_day(
        clock.second_of_day("order_time"), "order_date"
    )
    channel_totals = lines.groupBy("order_id", "channel").agg(
        F.min(ordered_at).alias("ordered_at"),
        F.max("ingest_time").alias("completed_at"),
        measures.line_count(),
        measures.units(),
        measures.revenue(),
    )
    order_totals = channel_totals.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"),
        measures.top_by_score("channel", "line_count").alias("channel"),
        F.sum("line_count").alias("line_count"),
        measures.units("units"),
        measures.revenue("revenue"),
        F.max("completed_at").alias("completed_at"),
    )
    product_count = count_distinct("pizza_name_id").alias("product_count")
    products_per_order = lines.groupBy("order_id").agg(product_count)
    return order_totals.join(products_per_order, "order_id").select(
        "order_id",
        "ordered_at",
        "channel",
        "line_count",
        "product_count",
        "units",
        "revenue",
        "completed_at",
    )


def priced_sales(lines: DataFrame) -> DataFrame:
    """Filter to lines with a product, an order date and a positive unit price."""
    return lines.filter(
        "pizza_name_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0"
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per product and price period.

    The daily price is the mode, with ties going to the lowest price, so an outlier does not start
    a new version. ``valid_to`` is exclusive and null for the current version. The window functions
    process at most one row per product and day.
    """
    daily_prices = (
        priced_sales(lines)
        .groupBy("pizza_name_id", "order_date", "unit_price")
        .count()
        .groupBy("pizza_name_id", "order_date")
        .agg(measures.top_by_score("unit_price", "count").alias("unit_price"))
    )
    window = Window.partitionBy("pizza_name_id").orderBy("order_date")
    price_changes = daily_prices.withColumn(
        "previous", lag("unit_price").over(window)
    ).filter("unit_price IS DISTINCT FROM previous")
    return price_changes.select(
        "pizza_name_id",
        row_number().over(window).alias("version_no"),
        "unit_price",
        col("order_date").alias("valid_from"),
        lead("order_date").over(window).alias("valid_to"),
    )

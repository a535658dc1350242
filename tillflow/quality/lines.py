"""Audits of the typed order lines: amounts, freshness and product keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, expr, lit, raise_error, when

from tillflow.functions import clock, measures
from tillflow.functions.dates import as_date, month_start
from tillflow.functions.products import surrogate_key, wide_surrogate_key
from tillflow.operators.ranking import exact_percentiles
from tillflow.schemas import MONEY_TYPE
from tillflow.workspace import materialize


def total_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines with a missing amount or a total that is not quantity times unit price."""
    difference = expr("total_price - quantity * unit_price").cast(MONEY_TYPE)
    problem = when(difference.isNull(), "missing_amount").otherwise("total_mismatch")
    return lines.filter(~difference.eqNullSafe(0)).select(
        "order_id",
        "pizza_id",
        "quantity",
        "unit_price",
        "total_price",
        problem.alias("problem"),
        difference.alias("difference"),
    )


def ingest_lag(lines: DataFrame) -> DataFrame:
    """Compute exact order-to-ingestion latency statistics, in seconds, per ingest month."""
    days = datediff(as_date("ingest_time"), "order_date").cast("bigint")
    seconds = clock.clock_second("ingest_time") - clock.second_of_day("order_time")
    histogram = materialize(
        lines.filter(col("order_date").isNotNull() & clock.is_valid_time("order_time"))
        .groupBy(
            month_start("ingest_time").alias("ingest_month"),
            (days * clock.SECONDS_PER_DAY + seconds).alias("lag"),
        )
        .count()
    )
    lag, count = col("lag"), col("count")
    counts = histogram.groupBy("ingest_month").agg(
        F.sum(count).alias("line_count"),
        measures.total(when(lag < 0, count)).alias("early_lines"),
        measures.total(when(lag > 3600, count)).alias("over_hour_lines"),
        measures.total(when(lag > clock.SECONDS_PER_DAY, count)).alias(
            "over_day_lines"
        ),
    )
    percentiles = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    stats = exact_percentiles(
        histogram, "ingest_month", "lag", percentiles, clock.SECONDS_PER_DAY
    )
    return counts.join(stats, "ingest_month")


def key_collisions(lines: DataFrame) -> DataFrame:
    """Return each product with its 32-bit surrogate key, a collision flag and a 64-bit key.

    The job fails on a 64-bit key collision. With 100 million products, the probability of one is
    about 1 in 3,700.
    """
    products = lines.filter("pizza_name_id IS NOT NULL").groupBy("pizza_name_id")
    product_keys = products.agg(
        measures.line_count(),
        surrogate_key("pizza_name_id").alias("pizza_sk"),
        wide_surrogate_key("pizza_name_id").alias("wide_sk"),
    )
    has_collision, has_wide_collision = (
        F.count("*").over(Window.partitionBy(key)) > 1
        for key in ("pizza_sk", "wide_sk")
    )
    error = raise_error(concat(lit("the 64-bit key is not unique: "), "pizza_name_id"))
    return product_keys.select(
        "pizza_name_id",
        "line_count",
        "pizza_sk",
        has_collision.alias("collides"),
        when(has_wide_collision, error).otherwise(col("wide_sk")).alias("wide_sk"),
    )

"""Approximate reports using sketches and sampling, trading a known error for lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tillflow.functions import measures
from tillflow.functions.dates import period_labels


def daily_order_sketches(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch of order ids per day and category.

    With 14 bits a sketch takes at most 16 KiB and has a standard error of about 0.8%.
    """
    return (
        lines.dropna(subset=["order_id", "order_date", "pizza_category"])
        .groupBy("order_date", "pizza_category")
        .agg(hll_sketch_agg("order_id", precision_bits).alias("sketch"))
    )


def distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders per category for each month, year and ``all``."""
    labels = period_labels("order_date")
    periods = explode(array(labels["month"], labels["year"], lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("pizza_category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"))
    )


def order_value_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order value percentiles per channel, within a rank error of ``1 / accuracy``."""
    order_lines = lines.filter("order_id IS NOT NULL")
    order_totals = order_lines.groupBy("channel", "order_id").agg(measures.revenue())
    probabilities = [percentile / 100 for percentile in percentiles]
    stats = order_totals.groupBy("channel").agg(
        count("*").alias("order_count"),
        percentile_approx("revenue", probabilities, accuracy).alias("order_value"),
        lit(list(percentiles)).alias("pct"),
    )
    exploded = stats.select(
        "channel", "order_count", inline(arrays_zip("pct", "order_value"))
    )
    return exploded.select("channel", "pct", "order_count", "order_value")


def sample_orders(lines: DataFrame, modulus: int = 20, seed: int = 0) -> DataFrame:
    """Return all lines of about ``1 / modulus`` of the orders, with ``weight`` set to ``modulus``.

    Sampling by a hash of the order id needs no shuffle, never splits an order, and selects the same
    orders regardless of the other rows in the table.
    """
    is_sampled = pmod(xxhash64(lit(seed), "order_id"), lit(modulus)) == 0
    return lines.filter(col("order_id").isNotNull() & is_sampled).withColumn(
        "weight", lit(modulus)
    )


def sampled_order_totals(sample: DataFrame) -> DataFrame:
    """Return the line count, revenue and weight of each sampled order."""
    return sample.groupBy("order_id").agg(
        measures.line_count(), measures.revenue(), F.max("weight").alias("weight")
    )

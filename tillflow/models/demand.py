"""Demand forecasting and price elasticity estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    lit,
    ln,
    map_contains_key,
    map_from_entries,
    median,
    regr_intercept,
    regr_slope,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tillflow.functions import measures
from tillflow.functions.dates import week_start
from tillflow.functions.products import folded
from tillflow.plans.marts import priced_sales
from tillflow.workspace import materialize

# Lookback windows in days, all whole weeks so that weekdays align.
_YEAR_DAYS = 364
_LEVEL_DAYS = 56
_SHARE_DAYS = 182
_FLAT_DAYS = 28

_EPSILON = 1e-7


def _median_index(min_age: int, max_age: int) -> Column:
    return median(when(col("age").between(min_age, max_age), col("index")))


def _weekday_forecast(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row mapping ``age`` modulo 7 to forecast daily units across all categories.

    Only trading days are used, so an outlier date counts as a single observation and does not imply
    a long closure. The map includes weekdays with sales in at least two of the last four weeks.
    The window functions run on one row per day.
    """
    weekday_window = Window.partitionBy("weekday")
    indexed = (
        history.groupBy("age", (col("age") % 7).alias("weekday"))
        .agg(measures.units("units"))
        .filter("units > 0")
        .withColumn("usual", median("units").over(weekday_window))
        .withColumn(
            "recent_weeks", count_if(col("age") <= _FLAT_DAYS).over(weekday_window)
        )
        .filter("recent_weeks >= 2")
        .withColumn("index", measures.safe_divide("units", "usual"))
    )

    last_year_change = measures.safe_divide(
        _median_index(_YEAR_DAYS - horizon_days + 1, _YEAR_DAYS),
        _median_index(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_DAYS),
    )
    seasonal_factor = when(last_year_change > 0, sqrt(last_year_change)).otherwise(1.0)
    fitted = indexed.agg(
        (_median_index(1, _LEVEL_DAYS) * seasonal_factor).alias("level"),
        map_from_entries(collect_set(struct("weekday", "usual"))).alias("usual"),
    )
    return fitted.selectExpr(
        "transform_values(usual, (weekday, units) -> units * level)"
    )


def forecast(lines: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return predicted and actual units per category for ``horizon_days`` days from ``start``.

    Trains only on dates before ``start``. Each prediction is the product of the weekday's median
    total, the level over the last eight weeks, the square root of last year's seasonal ratio, and
    the category's share over the last 26 weeks. Medians make it robust to demand spikes. Closed
    weekdays are forecast as 0. If no weekday has regular sales, it falls back to the category's
    daily mean over the last four weeks.
    """
    daily = materialize(
        lines.filter("order_date IS NOT NULL AND pizza_category IS NOT NULL")
        .groupBy("pizza_category", datediff(lit(start), "order_date").alias("age"))
        .agg(measures.units())
        .groupBy(folded("pizza_category").alias("category"), "age")
        .agg(measures.units("units"))
    )
    history = daily.filter("age > 0")
    recent_units = measures.total(when(col("age") <= _SHARE_DAYS, col("units")))
    share = measures.safe_divide("recent", history.agg(recent_units).scalar())
    weekday_units = _weekday_forecast(history, horizon_days).scalar()
    weekday = expr("pmod(age, 7)")
    is_closed = (size(weekday_units) > 0) & ~map_contains_key(weekday_units, weekday)
    predicted = when(is_closed, 0.0).otherwise(
        share * try_element_at(weekday_units, weekday)
    )
    fallback_mean = (
        measures.total(when(col("age") <= _FLAT_DAYS, col("units"))) / _FLAT_DAYS
    )
    return (
        history.groupBy("category")
        .agg(recent_units.alias("recent"), fallback_mean.alias("flat"))
        .withColumn("age", expr(f"explode(sequence({1 - horizon_days}, 0))"))
        .join(daily, ["category", "age"], "left")
        .select(
            "category",
            date_sub(lit(start), "age").alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            greatest(coalesce(predicted, "flat"), lit(0.0)).alias("predicted_units"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def price_elasticity(lines: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a per-product log-log OLS regression of weekly units on minimum weekly price."""
    weekly = (
        priced_sales(lines)
        .filter("quantity > 0")
        .groupBy("pizza_name_id", week_start("order_date"))
        .agg(measures.units(), F.min("unit_price").alias("price"))
    )
    log_units = ln("units")
    log_price = ln("price")
    return (
        weekly.groupBy("pizza_name_id")
        .agg(
            count("*").alias("week_count"),
            _zero_if_negligible(regr_slope(log_units, log_price)).alias("elasticity"),
            _zero_if_negligible(regr_intercept(log_units, log_price)).alias(
                "intercept"
            ),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter(col("price_varies") & (col("week_count") >= min_weeks))
        .drop("price_varies")
    )

"""Star schema: date, time and product dimensions and a fact table at order-line grain.

Inputs are typed order lines where ``order_date`` is a date or ISO string and ``order_time`` is an
unvalidated string. Dimension keys are never null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, hour, minute, weekofyear

from tillflow.functions import clock, dates
from tillflow.functions.products import ProductKey, surrogate_key
from tillflow.operators.dedup import first_per_key
from tillflow.operators.joins import lookup_join
from tillflow.plans import silver
from tillflow.schemas import DIM_DATE, FACT
from tillflow.workspace import materialize, run_concurrently


class StarSchema(NamedTuple):
    """The four gold tables, in load order."""

    dim_date: DataFrame
    dim_time: DataFrame
    dim_pizza: DataFrame
    fact_order_item: DataFrame


def order_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null order dates."""
    return (
        lines.select(dates.as_date("order_date").alias("order_date"))
        .distinct()
        .dropna()
    )


def date_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per order date. ``week_of_year`` is the ISO week, ``year`` the calendar year."""
    attributes = {
        "date_id": dates.date_key("order_date"),
        "order_date": dates.start_of_day("order_date"),
        **dates.calendar_parts("order_date"),
        "week_of_year": weekofyear("order_date"),
        "weekday_num": dates.weekday_number("order_date"),
        "weekday_name": dates.weekday_name("order_date"),
    }
    return order_dates(lines).withColumns(attributes).select(*DIM_DATE)


def time_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per observed minute of the day, storing its earliest time on 1970-01-01."""
    times = lines.select(
        clock.time_key("order_time"), clock.second_of_day("order_time")
    )
    return (
        first_per_key(times.toDF("time_id", "second"), ["time_id"])
        .select(
            "time_id",
            clock.timestamp_from_second_of_day(col("second")).alias("order_time"),
        )
        .dropna(subset="order_time")
        .withColumns({"hour": hour("order_time"), "minute": minute("order_time")})
        .withColumn("timeslot", clock.meal_slot("hour"))
    )


def product_dimension(catalog: DataFrame, key: ProductKey = surrogate_key) -> DataFrame:
    """Add each product's surrogate key to the catalog."""
    return catalog.withColumn("pizza_sk", key("pizza_name_id"))


def first_seen_products(lines: DataFrame, key: ProductKey = surrogate_key) -> DataFrame:
    """Build the product dimension from the earliest ingested line for each product."""
    return product_dimension(silver.catalog(lines, seen_order=["ingest_time"]), key)


def is_fact_eligible() -> Column:
    """Return a predicate for lines with a date, a valid time and a product."""
    has_date = dates.as_date("order_date").isNotNull()
    return (
        has_date & col("pizza_name_id").isNotNull() & clock.is_valid_time("order_time")
    )


def fact(
    lines: DataFrame, carry: Sequence[str] = (), key: ProductKey = surrogate_key
) -> DataFrame:
    """Build one fact row per eligible line, passing through the ``carry`` columns.

    All dimension keys are derived from the line itself, so no join or shuffle is needed and
    late-arriving dimension rows never cause a line to be dropped.
    """
    date = dates.as_date("order_date")
    keys = {
        "order_date": dates.start_of_day(date),
        "date_id": dates.date_key(date),
        "time_id": clock.time_key("order_time"),
        "pizza_sk": key("pizza_name_id"),
    }
    return lines.filter(is_fact_eligible()).withColumns(keys).select(*FACT, *carry)


def with_date_key(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Truncate ``order_date`` to midnight and inner join the date dimension to add ``date_id``."""
    truncated = lines.withColumn(
        "order_date", dates.start_of_day(dates.as_date("order_date"))
    )
    # Safe to broadcast: one small row per calendar day, regardless of the number of lines.
    return truncated.join(
        broadcast(dim_date.select("order_date", "date_id")), "order_date"
    )


def with_time_key(
    lines: DataFrame, dim_time: DataFrame, exact_second: bool = False
) -> DataFrame:
    """Inner join the time dimension by minute to add ``time_id``.

    With ``exact_second``, a line must match the exact time stored for its minute. This drops most
    lines and is only meant for reconciling with loads that used that join.
    """
    # Safe to broadcast: at most 1,440 rows.
    minutes = broadcast(dim_time.select("time_id", col("order_time").alias("_time")))
    if exact_second:
        key = "_time"
        value = clock.timestamp_from_second_of_day(clock.second_of_day("order_time"))
    else:
        key = "time_id"
        value = clock.time_key("order_time")
    return lines.withColumn(key, value).join(minutes, key).drop("_time")


def with_product_key(lines: DataFrame, dim_pizza: DataFrame) -> DataFrame:
    """Inner join the product dimension to add ``pizza_sk``."""
    return lookup_join(
        lines, dim_pizza.select("pizza_name_id", "pizza_sk"), "pizza_name_id"
    )


def build_fact_from_dimensions(
    lines: DataFrame,
    dim_date: DataFrame,
    dim_time: DataFrame,
    dim_pizza: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table by looking up keys in dimensions that may be maintained externally.

    Lines without a match in every dimension are dropped.
    """
    keyed = with_time_key(
        with_date_key(with_product_key(lines, dim_pizza), dim_date), dim_time
    )
    return keyed.select(*FACT, *carry)


def exact_second_fact(lines: DataFrame) -> DataFrame:
    """Build fact rows only for lines at the earliest observed second of their minute."""
    return fact(with_time_key(lines, time_dimension(lines), exact_second=True))


def build_star(lines: DataFrame) -> StarSchema:
    """Build the full star schema in one batch from materialized, typed order lines."""
    builders = (date_dimension, time_dimension, first_seen_products)
    dimensions = run_concurrently(
        lines.sparkSession, lambda build: materialize(build(lines)), builders
    )
    return StarSchema(*dimensions, build_fact_from_dimensions(lines, *dimensions))

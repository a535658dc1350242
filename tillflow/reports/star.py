"""Reports built on the star schema's fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillflow.functions import measures
from tillflow.operators.joins import lookup_join
from tillflow.plans.gold import StarSchema
from tillflow.reports.totals import sales_totals


def sales_by_weekday_daypart(
    fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Return line count, order count and revenue by weekday and daypart.

    The fact table must include ``order_id`` and the dimensions must have unique keys. Their sizes
    are then bounded by the calendar and the 1,440 minutes in a day, so they are broadcast.
    """
    weekdays = broadcast(dim_date.select("date_id", "weekday_name"))
    timeslots = broadcast(dim_time.select("time_id", "timeslot"))
    group_cols = ["weekday_name", "timeslot"]
    totals = sales_totals(
        fact.join(weekdays, "date_id").join(timeslots, "time_id"), *group_cols
    )
    return totals.select(*group_cols, "line_count", "order_count", "revenue")


def sales_by_quarter_timeslot_size(star: StarSchema) -> DataFrame:
    """Return line count, units and revenue by year, quarter, time slot and size.

    The star schema need not be valid. Fact rows with unmatched keys are dropped, and dimensions
    are deduplicated by taking the minimum of each attribute per key, so the joins cannot fan out.
    """
    dimension_specs = [
        (star.dim_date, "date_id", ["year", "quarter"]),
        (star.dim_time, "time_id", ["timeslot"]),
        (star.dim_pizza, "pizza_sk", ["pizza_size"]),
    ]
    facts = star.fact_order_item
    for dimension, join_key, attributes in dimension_specs:
        deduped_dim = dimension.groupBy(join_key).agg(
            *(F.min(name).alias(name) for name in attributes)
        )
        facts = lookup_join(facts, deduped_dim, join_key)
    return facts.groupBy("year", "quarter", "timeslot", "pizza_size").agg(
        measures.line_count(), measures.units(), measures.revenue()
    )

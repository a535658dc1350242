"""Audit the impact of surrogate key collisions on an incrementally loaded warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, nth_value, when

from tillflow.functions import measures
from tillflow.functions.products import surrogate_key
from tillflow.plans import gold


def reconcile_key_collisions(
    lines: DataFrame, star: gold.StarSchema, withdrawn: DataFrame
) -> DataFrame:
    """Count loaded, withdrawn and rejected facts per product. ``lines`` must include ``load_no``.

    ``conflict_load`` is the first load by which both the product and another with the same key had
    arrived. Withdrawn facts are attributed to the key's sole product before the collision.
    """
    products = (
        lines.filter("pizza_name_id IS NOT NULL")
        .groupBy("pizza_name_id")
        .agg(
            F.min("load_no").alias("first_load"),
            count_if(gold.is_fact_eligible()).alias("facts"),
        )
        .withColumn("pizza_sk", surrogate_key("pizza_name_id"))
    )
    key_window = Window.partitionBy("pizza_sk").orderBy("first_load")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_collision = nth_value("first_load", 2).over(unbounded_window)
    conflict_load = when(
        first_collision.isNotNull(), greatest("first_load", first_collision)
    )

    loaded_totals = star.fact_order_item.groupBy("pizza_sk").agg(
        count("*").alias("loaded_facts"), measures.revenue().alias("loaded_revenue")
    )
    withdrawn_count = when(
        col("first_load") < col("conflict_load"), col("count")
    ).otherwise(0)
    return (
        products.withColumn("conflict_load", conflict_load)
        .join(loaded_totals, "pizza_sk", "left")
        .join(withdrawn.groupBy("pizza_sk").count(), "pizza_sk", "left")
        .fillna(0, ["loaded_facts", "loaded_revenue", "count"])
        .select(
            *("pizza_name_id", "pizza_sk", "first_load", "conflict_load"),
            withdrawn_count.alias("withdrawn_facts"),
            (col("facts") - withdrawn_count - col("loaded_facts")).alias(
                "refused_facts"
            ),
            *("loaded_facts", "loaded_revenue"),
        )
    )

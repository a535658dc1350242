"""Product and category sales rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, broadcast, col, count, desc, struct, when

from tillflow.functions import measures
from tillflow.functions.dates import month_start
from tillflow.operators.joins import null_safe_lookup_join
from tillflow.operators.ranking import running_total, top_k, top_k_per_group
from tillflow.reports.totals import sales_totals
from tillflow.schemas import MONEY_TYPE
from tillflow.workspace import materialize


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units. The expensive order count runs only for these."""
    sort_order = [desc("units"), "pizza_name_id"]
    sales = lines.filter("pizza_name_id IS NOT NULL")
    top_ids = (
        sales.groupBy("pizza_name_id")
        .agg(measures.units())
        .orderBy(*sort_order)
        .limit(k)
    )
    totals = sales_totals(
        sales.join(broadcast(top_ids), "pizza_name_id", "semi"), "pizza_name_id"
    )
    return top_k(
        totals.select("pizza_name_id", "units", "revenue", "order_count"), k, sort_order
    )


def top_categories(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` categories by units, each with its best-selling product."""
    categories = (
        lines.filter("pizza_category IS NOT NULL")
        .groupBy("pizza_category", "pizza_name_id")
        .agg(measures.units(), measures.revenue())
        .groupBy("pizza_category")
        .agg(
            measures.units("units"),
            measures.revenue("revenue"),
            measures.top_by_score("pizza_name_id", "units").alias("top_product"),
        )
    )
    return top_k(categories, k, [desc("units"), "pizza_category"])


def monthly_top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per month and category, with prior-month rank.

    The prior rank is computed by counting the products that sort at or before each one, which
    avoids sorting a month's entire catalog.
    """
    group_cols = ["order_month", "pizza_category"]
    monthly_revenue = materialize(
        lines.dropna(subset=["order_date", "pizza_category", "pizza_name_id"])
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*group_cols, "pizza_name_id")
        .agg(measures.revenue())
    )
    ranked = top_k_per_group(
        monthly_revenue, k, group_cols, [desc("revenue"), "pizza_name_id"]
    )
    prev_month = monthly_revenue.select(
        add_months("order_month", 1).alias("order_month"),
        "pizza_category",
        "pizza_name_id",
        struct(-col("revenue"), "pizza_name_id").alias("standing"),
    )
    prev_sort_keys = prev_month.select(*group_cols, col("standing").alias("rival"))
    ranked_with_prev = materialize(
        ranked.join(prev_month, [*group_cols, "pizza_name_id"])
    )
    prev_ranks = (
        null_safe_lookup_join(prev_sort_keys, ranked_with_prev, group_cols)
        .filter("rival <= standing")
        .groupBy(*group_cols, "place")
        .agg(count("*").cast("int").alias("prev_place"))
    )
    return ranked.join(prev_ranks, [*group_cols, "place"], "left")


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign class A, B or C.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        lines.filter("pizza_name_id IS NOT NULL")
        .groupBy("pizza_name_id")
        .agg(measures.revenue())
        .filter("revenue > 0")
    )
    ranked = running_total(
        product_revenue, "revenue", [desc("revenue"), "pizza_name_id"]
    )
    cumulative = col("running_total").cast(MONEY_TYPE)
    total = col("grand_total").cast(MONEY_TYPE)
    scaled_preceding_revenue = (cumulative - col("revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < total * a_percent, "A")
        .when(scaled_preceding_revenue < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "pizza_name_id",
        "place",
        "revenue",
        cumulative.alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )

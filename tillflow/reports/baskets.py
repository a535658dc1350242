"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size

from tillflow.functions.measures import safe_divide
from tillflow.operators.itemsets import Baskets, frequent_itemsets, frequent_pairs
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize


def pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_orders`` baskets."""
    baskets = Baskets.of(lines, "order_id", "pizza_name_id")
    pairs = materialize(frequent_pairs(baskets, min_orders))
    pairs = pairs.toDF("product_a", "product_b", "pair_orders")
    for product_col, count_col in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs = lookup_join(
            pairs, baskets.items.toDF(product_col, count_col), product_col
        )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "pair_orders / orders_a AS confidence_ab",
        "pair_orders / orders_b AS confidence_ba",
        f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b) AS lift",
    )


def frequent_product_sets(
    lines: DataFrame, support_divisor: int = 1000, min_orders: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset needs a support of at least ``1 / support_divisor`` and must appear in at least
    ``min_orders`` baskets.
    """
    baskets = Baskets.of(lines, "order_id", "pizza_name_id")
    min_count = max(
        min_orders, (baskets.count + support_divisor - 1) // support_divisor
    )
    return frequent_itemsets(baskets, min_count).select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        safe_divide("baskets", lit(baskets.count)).alias("support"),
    )

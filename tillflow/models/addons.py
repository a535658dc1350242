"""Add-on product recommendations based on basket co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc

from tillflow.operators.itemsets import Baskets, frequent_pairs
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import top_k_per_group
from tillflow.reports.totals import semi_join_orders


def recommend_addons(
    lines: DataFrame,
    train_before: date,
    k: int = 5,
    min_orders: int = 3,
    prior_orders: int = 50,
) -> DataFrame:
    """Recommend ``k`` add-ons for each product in orders that started before ``train_before``.

    Candidates are ranked by co-occurrence count plus a popularity prior: their expected count in
    ``prior_orders`` average baskets. Established products therefore get co-purchased items, while
    new ones fall back to best sellers. Co-occurrence counts below ``min_orders`` are treated as
    noise.
    """
    training = semi_join_orders(lines, lines.filter(col("order_date") < train_before))
    baskets = Baskets.of(training, "order_id", "pizza_name_id")

    cooccurrences = frequent_pairs(baskets, min_orders).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (pizza_name_id, item)",
        "baskets AS shared",
    )
    # Take k + 1, since a best seller cannot be recommended for itself.
    best_sellers = (
        baskets.items.orderBy(desc("baskets"), "item")
        .limit(k + 1)
        .agg(collect_list("item"))
    )
    fallback = baskets.items.withColumn("best", best_sellers.scalar()).selectExpr(
        "item AS pizza_name_id", "explode(best) AS item", "0L AS shared"
    )
    candidates = cooccurrences.union(fallback).filter("item <> pizza_name_id")
    score = col("shared") + col("baskets") * (prior_orders / max(baskets.count, 1))
    scored = lookup_join(candidates, baskets.items, "item").withColumn("score", score)

    # An item can appear as both a best seller and a co-purchase, so the top 2k rows contain the top
    # k distinct items. Each task emits only those rows, and the pairs are never materialized.
    group_cols = ["pizza_name_id"]
    order_by = [desc("score"), "item"]
    top_candidates = top_k_per_group(scored, 2 * k, group_cols, order_by)
    deduplicated = top_candidates.groupBy(*group_cols, "item").agg(
        F.max("score").alias("score")
    )
    ranked = top_k_per_group(deduplicated, k, group_cols, order_by)
    return ranked.selectExpr("pizza_name_id", "place", "item AS suggested_product")

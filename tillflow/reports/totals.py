"""Sales totals with an exact count of distinct orders.

``count(DISTINCT order_id)`` shuffles one row per order and group. This module instead packs each
block of 64 consecutive order IDs into a bitmap. Tills assign IDs sequentially, so the shuffle is
up to 64 times smaller; for sparse IDs it is no larger. Bitmaps can also be merged across groups
or runs without double-counting orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, expr

from tillflow.functions import measures
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize

_ORDER_BUCKET_EXPR = "shiftright(order_id, 6) AS order_block"
_ORDER_BIT_EXPR = "shiftleft(1L, int(order_id & 63))"


def aggregate_order_bitmaps(
    lines: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate lines by ``group_cols`` and ``order_block``.

    Returns the ``order_bits`` bitmap, line count, units, revenue and any ``extra_aggs``.
    """
    return lines.groupBy(*group_cols, expr(_ORDER_BUCKET_EXPR)).agg(
        expr(f"bit_or({_ORDER_BIT_EXPR}) AS order_bits"),
        measures.line_count(),
        measures.units(),
        measures.revenue(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _additive_aggs() -> list[Column]:
    line_count = measures.total("line_count").alias("line_count")
    return [line_count, measures.units("units"), measures.revenue("revenue")]


def bitmap_merge_aggs() -> list[Column]:
    """Return aggregate expressions that merge rows with the same ``order_block``."""
    return [expr("bit_or(order_bits) AS order_bits"), *_additive_aggs()]


def bitmap_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum orders, lines, units and revenue over distinct blocks."""
    return [
        measures.total(bit_count("order_bits")).alias("order_count"),
        *_additive_aggs(),
    ]


def sales_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``order_count``, ``line_count``, ``units`` and ``revenue`` per group."""
    return (
        aggregate_order_bitmaps(lines, *group_cols)
        .groupBy(*group_cols)
        .agg(*bitmap_total_aggs())
    )


def semi_join_orders(lines: DataFrame, selected_lines: DataFrame) -> DataFrame:
    """Return all lines of the orders in ``selected_lines``, using a semi-join on order bitmaps."""
    bitmaps = materialize(
        aggregate_order_bitmaps(selected_lines).select("order_block", "order_bits")
    )
    candidates = lookup_join(
        lines.selectExpr("*", _ORDER_BUCKET_EXPR), bitmaps, "order_block"
    )
    return candidates.filter(f"order_bits & {_ORDER_BIT_EXPR} <> 0").select(
        *lines.columns
    )

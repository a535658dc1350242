"""Gap detection in long integer sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, shiftright, struct

BLOCK_BITS = 16


def sequence_gaps(
    df: DataFrame, group: str, position: str, carry: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return one row per gap between successive ``position`` values in each group.

    ``before`` and ``after`` are structs with the position and ``carry`` column of the rows bounding
    the gap. A group may be too large to sort in one task, so it is split into blocks of
    ``2 ** block_bits`` positions. Gaps are detected within each block, then across the boundaries
    of adjacent blocks.
    """
    block = shiftright(position, block_bits).alias("_block")
    points = df.select(group, block, struct(position, carry).alias("after"))
    block_window = Window.partitionBy(group, "_block").orderBy(f"after.{position}")
    interior = points.withColumn("before", lag("after").over(block_window))

    block_bounds = points.groupBy(group, "_block").agg(
        F.min("after").alias("after"), F.max("after").alias("_last")
    )
    group_window = Window.partitionBy(group).orderBy("_block")
    boundary = block_bounds.withColumn("before", lag("_last").over(group_window))

    pairs = interior.select(group, "before", "after").union(
        boundary.select(group, "before", "after")
    )
    return pairs.filter(col(f"after.{position}") - col(f"before.{position}") > 1)

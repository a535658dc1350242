"""Rankings, running totals and percentiles that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tillflow.functions import ColumnOrName
from tillflow.workspace import materialize


def top_k(df: DataFrame, k: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``k`` rows with a leading ``place`` rank. Each task emits at most ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, k: int, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark applies the limit before the shuffle, so no task receives the whole of a large group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def running_total(
    df: DataFrame, value: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, ``running_total`` and ``grand_total``. The ordering must have no ties.

    Rows are range-partitioned. Each partition is ranked independently and offset by the totals of
    the preceding partitions, so the global window only processes one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("_rows"), F.sum(value).alias("_sum"))
        .select(
            "_range",
            coalesce(F.sum("_rows").over(preceding), lit(0)).alias("_rows_before"),
            coalesce(F.sum("_sum").over(preceding), lit(0)).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    # A sum of sums reaches decimal precision 38, where a further addition would reduce the scale.
    sum_type = partitioned.agg(F.sum(value)).schema[0].dataType
    window = Window.partitionBy("_range").orderBy(*order_by)
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_rows_before") + row_number().over(window)).alias("place"),
        (col("_sum_before").cast(sum_type) + F.sum(value).over(window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def exact_percentiles(
    histogram: DataFrame,
    group: str,
    value: str,
    percentiles: Mapping[str, int],
    block: int,
) -> DataFrame:
    """Compute nearest-rank percentiles of integers per group, at rank ``ceil(n * percent / 100)``.

    ``histogram`` has one row per non-null group and value, with its ``count``, and is read twice.
    ``percentiles`` is keyed by output column name. Each rank is located using counts over blocks of
    width ``block``, so only the blocks containing a target rank are sorted.
    """
    binned = histogram.withColumn("_block", floor(col(value) / block))
    by_block = Window.partitionBy(group).orderBy("_block")
    blocks = (
        binned.groupBy(group, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_before", F.sum("_size").over(by_block) - col("_size"))
        .withColumn("_n", F.sum("_size").over(Window.partitionBy(group)))
    )
    ranks = {
        name: f"(_n * {percent} + 99) div 100" for name, percent in percentiles.items()
    }
    target_blocks = blocks.filter(
        " OR ".join(
            f"{rank} BETWEEN _before + 1 AND _before + _size" for rank in ranks.values()
        )
    )
    by_value = Window.partitionBy(group, "_block").orderBy(value)
    ranked = binned.join(target_blocks, [group, "_block"]).withColumn(
        "_through", col("_before") + F.sum("count").over(by_value)
    )
    return ranked.groupBy(group).agg(
        *(
            F.min(when(expr(f"_through >= {rank}"), col(value))).alias(name)
            for name, rank in ranks.items()
        )
    )
